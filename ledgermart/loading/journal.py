"""Record accounting closes in an append-only journal.

Late-arriving transactions and fees change the fact table, but reported figures must not change.
Each close therefore posts the delta between the fact table and the existing journal entries.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from ledgermart.functions.money import total
from ledgermart.functions.timestamps import truncate_to_month
from ledgermart.plans.fact import select_fact_columns
from ledgermart.sources.catalog import Sources
from ledgermart.sources.transactions import CREATED
from ledgermart.storage.scratch import short_lived_checkpoints
from ledgermart.storage.table import Commit, VersionedTable

_LAST_CLOSE = "last_close"
_JOURNAL_KEYS = ("txn_key", "month_start", "txntype")
_MEASURES = {
    "revenue": "total_revenue_before_vat",
    "cost": "total_cost_before_vat",
    "profit": "total_profit",
}
_ANY_NONZERO_CONDITION = " OR ".join(f"{name} <> 0" for name in _MEASURES)


class ProfitJournal:
    """Journal at ``path`` with an entry per close for each transaction whose measures changed."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = VersionedTable(
            spark, path, "txn_key", "close_date", cluster="month_start", in_place=True
        )

    def last_close(self) -> date | None:
        """Return the date of the latest close, even if it posted no entries."""
        iso_date = self._table.note(_LAST_CLOSE)
        return date.fromisoformat(iso_date) if iso_date else None

    @short_lived_checkpoints()
    def close(
        self, close_date: date, sources: Sources, fact: DataFrame | None = None
    ) -> Commit | None:
        """Post the delta between ``fact`` and the journal under ``close_date``.

        ``fact`` is built from ``sources`` by default. An entry is an adjustment if its month began
        before the previous close. A transaction that was deleted, or whose month or type changed,
        is reversed under the month and type it was posted to. Each close is a single commit.
        Repeating the latest close is a no-op, and an earlier date raises ``ValueError``.
        """
        self._table.refresh()
        previous_close = self.last_close()
        if previous_close == close_date:
            return None
        if previous_close and previous_close > close_date:
            raise ValueError(f"the books are closed up to {previous_close}")
        measures = (f"{column} AS {name}" for name, column in _MEASURES.items())
        current = select_fact_columns(
            sources, fact, "txn_key", *measures, attributes=(CREATED, "txntype")
        )
        changes = current.withColumn("month_start", truncate_to_month(CREATED)).select(
            *_JOURNAL_KEYS, *_MEASURES
        )
        changes = changes.filter(_ANY_NONZERO_CONDITION)
        if previous_close:
            reversals = self.entries().select(
                *_JOURNAL_KEYS, *(-col(name) for name in _MEASURES)
            )
            changes = changes.union(reversals)
        is_adjustment = (col("month_start") < lit(previous_close)).eqNullSafe(True)
        entries = (
            changes.groupBy(*_JOURNAL_KEYS)
            .agg(*(total(name).alias(name) for name in _MEASURES))
            .filter(_ANY_NONZERO_CONDITION)
            .select(
                lit(close_date).alias("close_date"),
                "*",
                is_adjustment.alias("is_adjustment"),
            )
        )
        return self._table.append(entries, {_LAST_CLOSE: close_date.isoformat()})

    def entries(self) -> DataFrame:
        """Return all journal entries."""
        return self._table.read()

    def statement(self) -> DataFrame:
        """Return entry counts and totals by close date, month and transaction type."""
        return (
            self.entries()
            .groupBy("close_date", "month_start", "txntype", "is_adjustment")
            .agg(
                count("*").alias("entries"),
                *(total(name).alias(name) for name in _MEASURES),
            )
        )
