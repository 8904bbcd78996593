"""Sessionization of transactions by wallet.

Spark's ``session_window`` needs a watermark to emit anything incrementally, and sorts all rows of
a wallet in one task.
"""

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, lit, when

from ledgermart import codes
from ledgermart.functions.timestamps import (
    interval_literal,
    time_bucket,
    timestamp_ntz_literal,
)
from ledgermart.operators.joins import semi_join
from ledgermart.sources.transactions import CREATED, has_status, has_wallet_and_time
from ledgermart.storage.scratch import checkpoint
from ledgermart.storage.table import VersionedTable, month_partition_expr
from ledgermart.streaming.job import BATCH_ID, StreamJob, is_batch_applied


def wallet_sessions_job(
    txns: DataFrame, folder: str, gap: timedelta = timedelta(minutes=30)
) -> StreamJob:
    """Maintain wallet sessions in ``<folder>/sessions``, split on inactivity longer than ``gap``.

    A late-arriving row can extend a stored session or merge two sessions.
    """
    spark = txns.sparkSession
    key = "struct(walletdetailsid, session_start)"
    table = VersionedTable(
        spark, f"{folder}/sessions", key, month_partition_expr("session_start")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if is_batch_applied(table, batch_id):
            return
        spans = checkpoint(_preaggregate_spans(batch_df, gap), spark).withColumn(
            "is_new", lit(True)
        )
        if table.exists():
            existing = _candidate_sessions(table.located(), spans, gap).withColumn(
                "is_new", lit(False)
            )
            spans = spans.unionByName(existing, allowMissingColumns=True)
        changed_spans = checkpoint(_spans_of_changed_sessions(spans, gap))
        sessions = changed_spans.groupBy("walletdetailsid", "session_no").agg(
            *_span_aggregates()
        )
        stale_sessions = changed_spans.filter("NOT is_new")
        write = partial(table.swap, stale_sessions) if table.exists() else table.replace
        write(sessions.drop("session_no"), {BATCH_ID: batch_id})

    return StreamJob(
        txns.filter(has_wallet_and_time()).select(*_single_event_span()),
        process_batch,
        table,
        folder,
    )


def _single_event_span() -> list[Column]:
    return [
        col("walletdetailsid"),
        col(CREATED).alias("session_start"),
        col(CREATED).alias("session_end"),
        lit(1).alias("txn_rows"),
        when(has_status(codes.FAILED), 1).otherwise(0).alias("failed_rows"),
    ]


def _span_aggregates() -> list[Column]:
    return [
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("txn_rows").alias("txn_rows"),
        F.sum("failed_rows").alias("failed_rows"),
    ]


def _preaggregate_spans(spans: DataFrame, gap: timedelta) -> DataFrame:
    """Aggregate spans by wallet and time bucket of length ``gap``.

    A wallet's rows in one bucket always belong to the same session, so even a hot wallet is left
    with at most one span per bucket to sort.
    """
    bucket = time_bucket("session_start", gap).alias("slot")
    return (
        spans.groupBy("walletdetailsid", bucket).agg(*_span_aggregates()).drop("slot")
    )


def _candidate_sessions(
    sessions: DataFrame, spans: DataFrame, gap: timedelta
) -> DataFrame:
    """Return stored sessions that could merge with ``spans``, pruning the scan by time range."""
    min_start, max_end = spans.agg(F.min("session_start"), F.max("session_end")).first()
    if min_start is not None:
        sessions = sessions.filter(
            (
                col("session_end")
                >= timestamp_ntz_literal(min_start) - interval_literal(gap)
            )
            & (
                col("session_start")
                <= timestamp_ntz_literal(max_end) + interval_literal(gap)
            )
        )
    return semi_join(sessions, spans, ["walletdetailsid"])


def _spans_of_changed_sessions(spans: DataFrame, gap: timedelta) -> DataFrame:
    """Number each wallet's sessions and return all spans of sessions that contain a new span."""
    wallet_window = Window.partitionBy("walletdetailsid").orderBy(
        "session_start", "is_new"
    )
    previous_end = F.max("session_end").over(
        wallet_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    session_window = Window.partitionBy("walletdetailsid", "session_no")
    return (
        spans.withColumn(
            "after_silence", col("session_start") > previous_end + interval_literal(gap)
        )
        .withColumn("session_no", count_if("after_silence").over(wallet_window))
        .withColumn("changed", bool_or("is_new").over(session_window))
        .filter("changed")
        .drop("after_silence", "changed")
    )
