"""Connected components and reachability in the wallet transfer graph."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from ledgermart import codes
from ledgermart.network.transfers import Transfers
from ledgermart.operators.graphs import connected_components, nearest_origins
from ledgermart.operators.joins import lookup
from ledgermart.sources.catalog import SourceLocation, open_sources
from ledgermart.sources.transactions import has_type


def wallet_transfer_groups(spark: SparkSession, source: SourceLocation) -> DataFrame:
    """Group wallets into weakly connected components, such as households and fraud rings."""
    legs = Transfers.of(open_sources(spark, source)["txn_dim"]).legs
    # All wallets sharing a reference are in the same component, so one edge per leg is enough.
    edges = legs.selectExpr("wallet AS src", "first_sender AS dst")
    members = connected_components(edges).toDF("walletid", "group_id")
    sizes = members.groupBy("group_id").agg(count("*").alias("group_size"))
    members_with_size = lookup(members, sizes, ["group_id"], few_per_key=True)
    return members_with_size.select(*members.columns, "group_size")


def reversal_exposure_hops(spark: SparkSession, source: SourceLocation) -> DataFrame:
    """Count hops to each downstream wallet from the nearest one with a reversed bank payment."""
    txns = open_sources(spark, source)["txn_dim"]
    transfers = Transfers.of(txns)
    hubs = transfers.hub_legs()
    # Wallets and hubs are both nodes, distinguished by prefix. Passing through a hub is one hop.
    edges = (
        transfers.direct()
        .distinct()
        .selectExpr("'w' || src AS src", "'w' || dst AS dst", "1 AS length")
        .union(
            hubs.filter("sends").selectExpr("'w' || wallet", "'h' || reference", "1")
        )
        .union(
            hubs.filter("receives").selectExpr("'h' || reference", "'w' || wallet", "0")
        )
    )
    origins = (
        txns.filter(has_type(codes.SEND_BANK_PAYMENT) & col("isreversedflag"))
        .selectExpr("'w' || walletdetailsid AS node")
        .dropna()
    )
    return (
        nearest_origins(edges, origins)
        .filter("startswith(node, 'w')")
        .selectExpr(
            "substr(node, 2) AS walletid",
            "int(distance) AS hops",
            "substr(origin, 2) AS nearest_origin",
        )
    )
