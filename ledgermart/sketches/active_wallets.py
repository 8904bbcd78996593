"""Approximate active wallet counts over any period, from stored daily HyperLogLog sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    when,
    xxhash64,
)

from ledgermart.functions.timestamps import date_of
from ledgermart.sources.catalog import SourceLocation, open_sources
from ledgermart.sources.transactions import CREATED, has_wallet_and_time, is_billable
from ledgermart.storage.scratch import new_scratch_path
from ledgermart.storage.table import VersionedTable

# 2**14 registers: 16 KB per day at most, with a standard error of 0.8%.
_REGISTER_BITS = 14


def daily_wallet_sketches(txns_df: DataFrame) -> DataFrame:
    """Return the billable row count and a HyperLogLog sketch of wallet ids per ``active_date``."""
    # Hash the wallet id first, because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("walletdetailsid"), _REGISTER_BITS)
    return (
        txns_df.filter(is_billable() & has_wallet_and_time())
        .groupBy(date_of(CREATED).alias("active_date"))
        .agg(count("*").alias("txn_rows"), sketch.alias("sketch"))
    )


def trailing_active_wallets(sketches_df: DataFrame, days: int) -> DataFrame:
    """Estimate active wallets on each sketch date and over the trailing ``days``, inclusive."""
    is_current_day = expr("days_later = 0")
    return (
        sketches_df.selectExpr("*", f"explode(sequence(0, {days - 1})) AS days_later")
        .groupBy(expr("active_date + days_later AS active_date"))
        .agg(
            F.max(when(is_current_day, col("txn_rows"))).alias("txn_rows"),
            F.max(when(is_current_day, hll_sketch_estimate("sketch"))).alias(
                "wallets_1d"
            ),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("wallets_trailing"),
        )
        .filter("txn_rows IS NOT NULL")
    )


def approx_active_wallets(
    spark: SparkSession, source: SourceLocation, output_dir: str | None = None
) -> DataFrame:
    """Estimate daily and trailing 30-day active wallets, upserting sketches into ``output_dir``."""
    sketch_table = VersionedTable(
        spark, output_dir or new_scratch_path(spark, "sketches"), key="active_date"
    )
    sketch_table.upsert(daily_wallet_sketches(open_sources(spark, source)["txn_dim"]))
    trailing_df = trailing_active_wallets(sketch_table.read(), days=30)
    return trailing_df.withColumnRenamed("wallets_trailing", "wallets_30d")
