"""Find transactions missed by daily incremental runs of ``run_load``."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, expr, lag, when

from ledgermart.functions.timestamps import (
    interval_literal,
    micros_between,
    timestamp_ntz_literal,
)
from ledgermart.plans.clock import MIN_TIMESTAMP, get_load_timestamp
from ledgermart.sources.catalog import SourceLocation, open_sources

_DAY = timedelta(days=1)
_DAY_MICROS = _DAY // timedelta(microseconds=1)


def late_rows_skipped(
    spark: SparkSession,
    source: SourceLocation,
    first_run: datetime = datetime(2024, 1, 1, 12),
    last_run: datetime = datetime(2025, 2, 1, 12),
) -> DataFrame:
    """Return rows skipped by every daily load from ``first_run`` to ``last_run`` (UTC), and why.

    A run that loads any rows sets the watermark three hours ahead of its run time, so the next run
    skips rows that arrived in that window ('behind_mark'). Rows with a null loaddate are never
    loaded ('no_loaddate').
    """
    txns = open_sources(spark, source)["txn_dim"].selectExpr(
        "id AS txn_key", "loaddate", "amount"
    )
    txns_with_run = (
        txns.withColumn(
            "waited", micros_between(timestamp_ntz_literal(first_run), "loaddate")
        )
        .withColumn(
            "run_no", expr(f"if(waited <= 0, 0, (waited - 1) div {_DAY_MICROS} + 1)")
        )
        .filter(f"loaddate IS NULL OR run_no <= {(last_run - first_run) // _DAY}")
    )
    # Safe to broadcast: at most one row per scheduled run, regardless of transaction volume.
    watermarks = broadcast(_watermarks_by_run(txns_with_run, first_run))
    return (
        txns_with_run.join(watermarks, "run_no", "left")
        .withColumn("mark", coalesce("mark", timestamp_ntz_literal(MIN_TIMESTAMP)))
        .filter("loaddate IS NULL OR loaddate <= mark")
        .selectExpr(
            "txn_key",
            "loaddate",
            "amount",
            "if(loaddate IS NULL, 'no_loaddate', 'behind_mark') AS reason",
            "if(loaddate IS NULL, NULL, mark) AS blocking_mark",
        )
    )


def _watermarks_by_run(txns: DataFrame, first_run: datetime) -> DataFrame:
    """Return the starting watermark (``mark``) of each run whose previous run loaded rows.

    Older watermarks are omitted because they cannot exclude new rows.
    """

    def get_watermark_after(run_no: Column) -> Column:
        return (
            timestamp_ntz_literal(get_load_timestamp(first_run))
            + interval_literal(_DAY) * run_no
        )

    run_no = col("run_no")
    run_window = Window.orderBy("run_no")
    # A run always loads if the previous day had no rows, or if it has a row past that day's
    # watermark. Other runs load exactly when the previous run did not, so they alternate.
    is_guaranteed_load = ~lag("run_no").over(run_window).eqNullSafe(run_no - 1) | (
        col("newest") > get_watermark_after(run_no - 1)
    )
    return (
        txns.filter(col("loaddate") > timestamp_ntz_literal(MIN_TIMESTAMP))
        .groupBy("run_no")
        .agg(F.max("loaddate").alias("newest"))
        .withColumn("sure", is_guaranteed_load)
        .withColumn("last_sure", F.max(when(col("sure"), run_no)).over(run_window))
        .filter("(run_no - last_sure) & 1 = 0")
        .select((run_no + 1).alias("run_no"), get_watermark_after(run_no).alias("mark"))
    )
