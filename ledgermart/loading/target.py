"""The stored fact table and the validation applied to every write."""

from collections.abc import Sequence
from dataclasses import astuple
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, inline, lit, struct

from ledgermart.functions.money import total
from ledgermart.operators.constraints import SchemaDriftError
from ledgermart.plans.clock import MIN_TIMESTAMP
from ledgermart.plans.fact import FACT_SCHEMA
from ledgermart.storage.table import Check, Commit, CommitMetadata, VersionedTable

# Date keys are yyyymmdd. Late-arriving changes cluster in recent months, so rewrites do too.
BY_MONTH = "date_txn_created_key div 100"
BY_DAY = "date_txn_created_key"

# Commit metadata key under which a load records the ``loaddate`` of its rows.
WATERMARK = "mark"

_SCHEMA_CHECK_TYPE = "struct<accepted boolean, column_name string, expected_type string, found_type string>"


class FactTable(VersionedTable):
    """The fact table at ``path``, upserted by ``txn_key``.

    Batches whose columns don't match ``FACT_SCHEMA`` exactly are rejected before writing. Batches
    that would introduce a null or duplicate ``id``, or that fail ``checks``, are rejected before
    publishing. Compacting a large partition sorts its rows by creation day.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition: str = BY_MONTH,
        checks: Sequence[Check] = (),
        keys_never_move: bool = False,
    ):
        layout = {
            "keys_never_move": keys_never_move,
            "primary_key": "id",
            "cluster": BY_DAY,
        }
        layout["in_place"] = partition == BY_MONTH
        super().__init__(
            spark, path, "txn_key", partition, FACT_SCHEMA, checks, **layout
        )

    def mark(self) -> datetime:
        """Return the watermark: the latest ``loaddate`` loaded. Restatements don't change it.

        Falls back to a table scan only if no load has recorded a watermark yet.
        """
        if watermark := self.note(WATERMARK):
            return datetime.fromisoformat(watermark)
        return self.read().agg(F.max("loaddate")).first()[0] or MIN_TIMESTAMP

    def replace(self, rows: DataFrame, notes: CommitMetadata | None = None) -> Commit:
        """Overwrite the table with ``rows`` and clear the previous watermark."""
        return super().replace(rows, {WATERMARK: None, **(notes or {})})

    def offer(self, batch: DataFrame) -> DataFrame:
        """Upsert ``batch`` if its schema matches, reporting schema drift instead of raising.

        The report has one row per mismatched column, or a single row if the batch was ``accepted``,
        and includes the target's resulting row count and profit.
        """
        try:
            self.upsert(batch)
            results = [(True, None, None, None)]
        except SchemaDriftError as error:
            results = [(False, *astuple(column)) for column in error.drift]
        report_rows = array(
            *(struct(*map(lit, result)).cast(_SCHEMA_CHECK_TYPE) for result in results)
        )
        return self.totals().select(inline(report_rows), "*")

    def totals(self) -> DataFrame:
        """Return one row with the current ``target_rows`` and ``target_profit``."""
        return self.read().agg(
            count("*").alias("target_rows"),
            total("total_profit").alias("target_profit"),
        )
