"""Load and latency reports for the payment system."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, isnotnull, when

from ledgermart.functions.timestamps import micros_between
from ledgermart.operators.joins import lookup
from ledgermart.operators.ranking import exact_percentiles
from ledgermart.plans.dimension_keys import (
    calendar_dates,
    calendar_minutes,
    calendar_references,
)
from ledgermart.sources.catalog import SourceLocation, open_sources
from ledgermart.sources.transactions import COMMITTED, CREATED, latest_versions

_LATENCY_PERCENTILES = {"p50_us": 50, "p95_us": 95, "p99_us": 99, "max_us": 100}


def weekday_hour_load(spark: SparkSession, source: SourceLocation) -> DataFrame:
    """Count transactions created, modified and committed by weekday and hour, to plan capacity."""
    sources = open_sources(spark, source)
    txns_df = sources["txn_dim"]
    # Deduplicating the calendar keeps ids unique within a group, which avoids a distinct count.
    weekdays_df = calendar_dates(sources).select("day", "weekday_no").distinct()
    hours_df = calendar_minutes(sources).select("minute", "hour_no").distinct()
    total_row_count = txns_df.agg(count("*")).scalar()
    return (
        lookup(
            lookup(calendar_references(txns_df), weekdays_df, ["day"]),
            hours_df,
            ["minute"],
        )
        .groupBy("role_name", "weekday_no", "hour_no")
        .agg(count("*").alias("txns"))
        .withColumn("txn_share", col("txns") / total_row_count)
    )


def commit_latency_percentiles(
    spark: SparkSession, source: SourceLocation
) -> DataFrame:
    """Return exact creation-to-commit latency percentiles in microseconds, per type and domain.

    Negative latencies indicate clock errors, so they are excluded and counted separately.
    """
    group_columns = ["txntype", "transactiondomain"]
    latency = when(
        expr(f"{COMMITTED} >= {CREATED}"), micros_between(CREATED, COMMITTED)
    )
    committed_df = latest_versions(
        open_sources(spark, source)["txn_dim"],
        [*group_columns, latency.alias("latency")],
        isnotnull(CREATED) & isnotnull(COMMITTED),
    )
    return exact_percentiles(
        committed_df, group_columns, "latency", _LATENCY_PERCENTILES
    ).withColumnsRenamed({"counted": "txns", "skipped": "negative_txns"})
