"""Wallet version history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from ledgermart.operators.joins import lookup
from ledgermart.operators.ordered import (
    NextValue,
    RunningTotal,
    as_of_lookup,
    with_window_columns,
)
from ledgermart.sources.catalog import SourceLocation, open_sources
from ledgermart.sources.transactions import CREATED


def wallet_as_of_lookup(spark: SparkSession, source: SourceLocation) -> DataFrame:
    """Look up each transaction's wallet version as of its creation, alongside the current version.

    The fact table uses the current version; ``profile_changed`` flags rows whose profiles differ.
    """
    sources = open_sources(spark, source)
    wallets = sources["wallet_dim"]
    current_versions = (
        wallets.filter("currentflag")
        .groupBy("walletid")
        .agg(
            expr("max(id) AS current_wallet_key"),
            expr("max_by(profileid, id) AS current_profileid"),
        )
    )
    dated_versions = wallets.filter("validfrom IS NOT NULL").selectExpr(
        "walletid",
        "validfrom AS time",
        "id AS as_of_wallet_key",
        "profileid AS as_of_profileid",
    )
    # Attach the current version's columns to every version, and to a null-timestamp row that sorts
    # first, so that both lookups need only one shuffle of the transactions.
    versions = lookup(
        dated_versions, current_versions, ["walletid"], few_per_key=True
    ).unionByName(current_versions, allowMissingColumns=True)
    txns = sources["txn_dim"].selectExpr(
        "id AS txn_key", "walletdetailsid AS walletid", f"{CREATED} AS time"
    )
    return as_of_lookup(
        txns, versions, ["walletid"], "time", identity="txn_key"
    ).selectExpr(
        "* EXCEPT (walletid, time)",
        "(as_of_profileid <> current_profileid) IS TRUE AS profile_changed",
    )


def wallet_history_repair(spark: SparkSession, source: SourceLocation) -> DataFrame:
    """Rebuild the wallet dimension with gapless validity periods and one current row per wallet."""
    versions = (
        open_sources(spark, source)["wallet_dim"]
        .filter("walletid IS NOT NULL")
        .select("id", "walletid", "validfrom", "currentflag")
    )
    window_columns = {
        "version_no": RunningTotal("1"),
        "successor": NextValue("struct(validfrom)"),
    }
    return with_window_columns(
        versions, ["walletid"], ["validfrom", "id"], window_columns
    ).selectExpr(
        "id AS wallet_key",
        "walletid",
        "int(version_no) AS version_no",
        "validfrom",
        "successor.validfrom AS validto",
        "successor IS NULL AS is_current",
        "currentflag IS DISTINCT FROM (successor IS NULL) AS flag_was_wrong",
    )
