"""Measure ingestion lag between the source systems and the warehouse."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import ceil, col, lit

from ledgermart.functions.timestamps import interval_literal, seconds_between
from ledgermart.operators.ranking import exact_percentiles
from ledgermart.plans.clock import LOCAL_OFFSET
from ledgermart.sources.catalog import SourceLocation, open_sources
from ledgermart.sources.transactions import MODIFIED

# Event time column (in local time) for each source table that has one.
EVENT_TIME_COLUMNS = {
    "txn_dim": MODIFIED,
    "wallet_dim": "validfrom",
    "bank_payment_txns": "createdat",
    "bank_payments": "createdat",
}
_PERCENTILES = {
    "p50_minutes": 50,
    "p95_minutes": 95,
    "p99_minutes": 99,
    "max_minutes": 100,
}


def source_arrival_lag(spark: SparkSession, source: SourceLocation) -> DataFrame:
    """Return exact percentiles of event-to-load lag per source table, in minutes rounded up.

    These show how long to wait for late-arriving data before closing a day or month.
    ``undated_rows`` counts rows that are missing either timestamp.
    """
    sources = open_sources(spark, source)
    load_time = col("loaddate") + interval_literal(LOCAL_OFFSET)
    lag_dfs = (
        sources[table].select(
            lit(table).alias("table_name"),
            ceil(seconds_between(event_time_col, load_time) / 60).alias("minutes"),
        )
        for table, event_time_col in EVENT_TIME_COLUMNS.items()
    )
    lag_stats = exact_percentiles(
        reduce(DataFrame.union, lag_dfs), ["table_name"], "minutes", _PERCENTILES
    )
    return lag_stats.withColumnsRenamed(
        {"counted": "dated_rows", "skipped": "undated_rows"}
    )
