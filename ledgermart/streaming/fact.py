"""Streaming upserts into the fact table."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame

from ledgermart.loading.batches import fact_rows_of_whole_transactions
from ledgermart.loading.runs import open_validated_target
from ledgermart.loading.target import BY_MONTH, FactTable
from ledgermart.operators.joins import drop_matching, semi_join_sparse
from ledgermart.sources.catalog import Sources
from ledgermart.sources.transactions import CREATED
from ledgermart.storage.positions import FILE, ROW
from ledgermart.storage.scratch import checkpoint
from ledgermart.storage.table import VersionedTable, month_partition_expr
from ledgermart.streaming.job import StreamJob


def fact_upsert_job(
    txns: DataFrame,
    folder: str,
    sources: Callable[[], Sources],
    clock: Callable[[], datetime],
    partition: str = BY_MONTH,
    keys_never_move: bool = False,
) -> StreamJob:
    """Build a job that keeps ``<folder>/fact`` equal to a batch load of all ``txns`` received.

    A new version changes the charges of its transaction's other versions, so the full history is
    stored and each micro-batch rebuilds whole transactions, with all batch load validations. A
    redelivered version replaces its stored copy within its transaction, so replays are idempotent.
    ``sources`` and ``clock`` are called for every micro-batch.
    """
    spark = txns.sparkSession
    layout = {"partition": partition, "keys_never_move": keys_never_move}
    history = VersionedTable(
        spark,
        f"{folder}/versions",
        "txndetailsid",
        month_partition_expr(CREATED),
        in_place=True,
    )

    def process_batch(batch: DataFrame, _batch_id: int) -> None:
        versions = _with_earlier_versions(checkpoint(batch, spark, dense=True), history)
        batch_sources = sources().replacing(txn_dim=versions)
        fact = open_validated_target(batch_sources, folder, **layout)
        rows = fact_rows_of_whole_transactions(versions, batch_sources, clock())
        fact.upsert(rows, ids_follow_keys=True)

    return StreamJob(
        txns, process_batch, FactTable(spark, f"{folder}/fact", **layout), folder
    )


def _with_earlier_versions(incoming: DataFrame, history: VersionedTable) -> DataFrame:
    """Merge ``incoming`` into ``history`` and return all versions of the affected transactions."""
    if not history.exists():
        history.replace(incoming.dropna(subset="txndetailsid"))
        return incoming
    matched = history.rows_with_keys_of(incoming)
    duplicate_ids = checkpoint(semi_join_sparse(incoming.select("id"), matched, "id"))
    prior_versions = drop_matching(matched.drop(FILE, ROW), duplicate_ids, ["id"])
    versions = incoming.unionByName(checkpoint(prior_versions, dense=True))
    history.swap(matched, versions.dropna(subset="txndetailsid"))
    return versions
