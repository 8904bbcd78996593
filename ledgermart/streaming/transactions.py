"""Streaming jobs that maintain hourly transaction volume and latest transaction status."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, count, count_if, expr, max_by, struct, window

from ledgermart import codes
from ledgermart.functions.money import cents, total
from ledgermart.sources.transactions import CREATED, MODIFIED, has_status, is_billable
from ledgermart.storage.scratch import checkpoint
from ledgermart.storage.table import VersionedTable, month_partition_expr
from ledgermart.streaming.job import BATCH_ID, StreamJob, is_batch_applied


def hourly_volume_job(txns: DataFrame, folder: str) -> StreamJob:
    """Maintain row counts, failure counts and billable amounts in ``<folder>/hourly_volume``.

    The state is one row per hour and domain, small enough to retain indefinitely, so a row
    updates its window no matter how late it arrives.
    """
    spark = txns.sparkSession
    key = "struct(window_start, transactiondomain)"
    path = f"{folder}/hourly_volume"
    table = VersionedTable(spark, path, key, "year(window_start)", keys_never_move=True)
    hourly_metrics = (
        txns.groupBy(window(CREATED, "1 hour"), "transactiondomain")
        .agg(
            count("*").alias("txn_rows"),
            count_if(has_status(codes.FAILED)).alias("failed_rows"),
            total(cents("amount"), where=is_billable()).alias("billable_amount"),
        )
        .selectExpr("window.start AS window_start", "* EXCEPT (window)")
    )

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        table.upsert(batch_df)

    return StreamJob(
        hourly_metrics, process_batch, table, folder, "update", state_partitions=4
    )


def latest_status_job(txns: DataFrame, folder: str) -> StreamJob:
    """Maintain each transaction's status in ``<folder>/latest_status``, handling out-of-order rows."""
    spark = txns.sparkSession
    table = VersionedTable(
        spark, f"{folder}/latest_status", "txndetailsid", month_partition_expr(MODIFIED)
    )
    statuses = txns.filter("txndetailsid IS NOT NULL").select(
        "txndetailsid",
        expr("id AS txn_key"),
        "transactionstatus",
        "isreversedflag",
        MODIFIED,
        expr("1L AS versions"),
        is_billable().eqNullSafe(True).alias("ever_billable"),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not is_batch_applied(table, batch_id):
            table.merge(
                checkpoint(batch_df, spark), _combine_statuses, {BATCH_ID: batch_id}
            )

    return StreamJob(statuses, process_batch, table, folder)


def _combine_statuses(statuses: DataFrame) -> DataFrame:
    version = struct("txn_key", "transactionstatus", "isreversedflag", MODIFIED)
    return (
        statuses.groupBy("txndetailsid")
        .agg(
            max_by(version, struct(MODIFIED, "txn_key")).alias("latest"),
            F.sum("versions").alias("versions"),
            bool_or("ever_billable").alias("ever_billable"),
        )
        .select("txndetailsid", "latest.*", "versions", "ever_billable")
    )
