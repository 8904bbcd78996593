"""Sample transactions for a manual fee audit."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, sha2, struct

from ledgermart.functions.timestamps import truncate_to_month
from ledgermart.operators.ranking import top_n_per_group
from ledgermart.sources.catalog import SourceLocation, open_sources
from ledgermart.sources.transactions import CREATED, is_billable


def audit_sample(
    spark: SparkSession, source: SourceLocation, per_stratum: int = 25
) -> DataFrame:
    """Sample billable rows, stratified by month and type, with weights for estimating totals.

    Selects the rows with the lowest SHA-256 hash of their id, so auditors can reproduce the sample.
    """
    stratum = struct(truncate_to_month(CREATED).alias("month_start"), "txntype").alias(
        "stratum"
    )
    txns = open_sources(spark, source)["txn_dim"].filter(is_billable())
    stratum_sizes = txns.groupBy(stratum).agg(count("*").alias("stratum_rows"))
    hashed_txns = txns.select(stratum, "id", "amount", sha2("id", 256).alias("lot"))
    return (
        top_n_per_group(hashed_txns, ["stratum"], ["lot"], per_stratum, "draw")
        .join(stratum_sizes, "stratum")
        .selectExpr(
            "id AS txn_key",
            "stratum.*",
            "amount",
            "stratum_rows",
            f"stratum_rows / least(stratum_rows, {per_stratum}) AS weight",
        )
    )
