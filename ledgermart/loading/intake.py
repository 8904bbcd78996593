"""Ingest externally built fact rows and report constraint violations for rejected batches."""

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import lit, monotonically_increasing_id

from ledgermart.loading.target import FactTable
from ledgermart.operators.concurrency import run_concurrently
from ledgermart.operators.constraints import ConstraintError, primary_key_report
from ledgermart.operators.joins import drop_matching, semi_join, semi_join_sparse
from ledgermart.quality.fact_integrity import (
    OrphanedKeyError,
    Relationship,
    find_orphaned_keys,
    require_foreign_keys,
)
from ledgermart.sources.catalog import Sources
from ledgermart.storage.scratch import checkpoint, short_lived_checkpoints

_NO_VIOLATIONS = {"null_ids": 0, "orphan_rows": 0, "repeated_ids": 0}


@short_lived_checkpoints()
def take_in_batch(batch: DataFrame, sources: Sources, output_dir: str) -> DataFrame:
    """Upsert ``batch`` into the existing ``<output_dir>/fact`` unless it violates a key constraint.

    Returns a single-row report with ``batch_rows``, ``null_ids``, ``orphan_rows`` (rows with a
    foreign key missing from its dimension), ``repeated_ids`` (ids that would be duplicated in the
    table), the ``accepted`` flag, and the table's resulting row count and profit.

    The table's own checks determine whether the batch is accepted. Violations are counted only
    after a rejection, which leaves the table unchanged.
    """
    violated_fks = []

    def check_foreign_keys(written: DataFrame) -> None:
        try:
            require_foreign_keys(written, sources)
        except OrphanedKeyError as exc:
            violated_fks.extend(exc.links)
            raise

    sources.validate()
    target = FactTable(sources.spark, f"{output_dir}/fact", checks=[check_foreign_keys])
    batch = checkpoint(batch, dense=True)
    existing = target.read()
    try:
        target.upsert(batch)
        accepted, violations = True, _NO_VIOLATIONS
    except ConstraintError:
        accepted, violations = False, _count_violations(
            batch, existing, sources, violated_fks
        )
    counts = {"batch_rows": batch.count(), **violations}
    return target.totals().select(
        *(lit(count).cast("long").alias(name) for name, count in counts.items()),
        lit(accepted).alias("accepted"),
        "*",
    )


def _count_violations(
    batch: DataFrame,
    existing: DataFrame,
    sources: Sources,
    violated_fks: list[Relationship],
) -> dict[str, int]:
    def count_pk_violations() -> Row:
        conflicts = checkpoint(
            semi_join_sparse(existing.select("id", "txn_key"), batch, "id")
        )
        replaced = checkpoint(
            semi_join(batch.select("txn_key"), conflicts, ["txn_key"])
        )
        remaining = drop_matching(conflicts, replaced, ["txn_key"])
        return primary_key_report(
            batch.select("id").union(remaining.select("id")), "id"
        ).first()

    def count_orphan_rows() -> int:
        if not violated_fks:
            return 0
        fk_columns = (column for fk in violated_fks for column in fk.columns)
        # Generate unique row ids because the batch's ids may be null or duplicated.
        rows = batch.select(monotonically_increasing_id().alias("id"), *fk_columns)
        orphans = find_orphaned_keys(
            checkpoint(rows, dense=True), sources, violated_fks
        )
        return orphans.select("id").distinct().count()

    pk_report, orphan_count = run_concurrently(
        sources.spark, count_pk_violations, count_orphan_rows
    )
    return {
        "null_ids": pk_report.null_ids,
        "orphan_rows": orphan_count,
        "repeated_ids": pk_report.repeated_ids,
    }
