"""Amount quantiles and heavy-hitter wallets per transaction type, each in one fixed-memory pass."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, get, isnotnull, percentile_approx

from ledgermart.functions.money import finite
from ledgermart.functions.timestamps import truncate_to_month
from ledgermart.sources.catalog import SourceLocation, open_sources
from ledgermart.sources.transactions import CREATED, is_billable

_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# A quantile's relative rank error is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 2_000

# This many counters keep the frequent-items sketch's error below 0.15% of the row count.
_COUNTERS = 3_000
# Midway between the 1% share that is always reported and the 0.5% share that is never reported.
_MIN_REPORTED_SHARE = 0.0075
# Exceeds the number of wallets whose estimates can reach _MIN_REPORTED_SHARE.
_CANDIDATES = 200


def approx_amount_quantiles(spark: SparkSession, source: SourceLocation) -> DataFrame:
    """Estimate the p50, p90 and p99 of billable amounts per type and month, for fee tiers."""
    quantiles = percentile_approx("amount", list(_QUANTILES.values()), _RANK_ACCURACY)
    return (
        open_sources(spark, source)["txn_dim"]
        .filter(is_billable() & isnotnull(finite("amount")) & isnotnull(CREATED))
        .groupBy("txntype", truncate_to_month(CREATED).alias("month_start"))
        .agg(count("*").alias("txn_rows"), quantiles.alias("quantiles"))
        .withColumns(
            {name: get("quantiles", index) for index, name in enumerate(_QUANTILES)}
        )
        .drop("quantiles")
    )


def approx_heavy_wallets(spark: SparkSession, source: SourceLocation) -> DataFrame:
    """Find heavy-hitter wallets per type: all with at least 1% of its rows, none below 0.5%."""
    return (
        open_sources(spark, source)["txn_dim"]
        .filter("txntype IS NOT NULL AND walletdetailsid IS NOT NULL")
        .groupBy("txntype")
        .agg(
            count("*").alias("type_rows"),
            expr(
                f"approx_top_k(walletdetailsid, {_CANDIDATES}, {_COUNTERS}) AS heaviest"
            ),
        )
        .selectExpr("txntype", "type_rows", "inline(heaviest)")
        .filter(col("count") >= _MIN_REPORTED_SHARE * col("type_rows"))
        .selectExpr(
            "txntype", "item AS walletdetailsid", "type_rows", "count AS estimated_rows"
        )
    )
