"""Incremental maintenance of count and sum aggregates from a table's change feed."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ledgermart.storage.scratch import checkpoint
from ledgermart.storage.table import VersionedTable

BASE_VERSION = "base_version"


@dataclass(frozen=True)
class Rollup:
    """A summary table definition: a row ``count`` and ``sums`` of monetary columns per group.

    ``groups`` and ``sums`` map output columns to SQL expressions over the base table. Each stored
    group also has ``base_version``, the latest base table version that affected it.
    """

    groups: Mapping[str, str]
    count: str
    sums: Mapping[str, str]

    def table(self, spark: SparkSession, path: str) -> VersionedTable:
        """Open the summary table at ``path``, with a null-safe key on the grouping columns."""
        return VersionedTable(spark, path, key=f"struct({', '.join(self.groups)})")

    def update(self, summary: VersionedTable, base: VersionedTable) -> None:
        """Apply every commit of ``base`` that ``summary`` doesn't reflect yet.

        The applied version is committed atomically with the aggregates, so each change is applied
        exactly once even if an update is skipped, interrupted or retried.
        """
        head_version = base.head.version
        applied_version = summary.note(BASE_VERSION)
        if applied_version is None:
            aggregates = self._added_up([self._signed(base.read(), 1, head_version)])
            summary.replace(aggregates, {BASE_VERSION: head_version})
        elif applied_version < head_version:
            changes = []
            for version in range(applied_version + 1, head_version + 1):
                removed, added = base.changes(base.commit_at(version))
                changes += [
                    self._signed(removed, -1, version),
                    self._signed(added, 1, version),
                ]
            delta = checkpoint(self._added_up(changes))
            summary.merge(delta, self._still_present, {BASE_VERSION: head_version})

    def _still_present(self, partial_aggs: DataFrame) -> DataFrame:
        return self._added_up([partial_aggs]).filter(col(self.count) > 0)

    def _signed(self, rows: DataFrame, sign: int, version: int) -> DataFrame:
        prefix = "-" if sign < 0 else ""
        return rows.selectExpr(
            *(f"{sql} AS {name}" for name, sql in self.groups.items()),
            f"{sign} AS {self.count}",
            *(f"{prefix}({sql}) AS {name}" for name, sql in self.sums.items()),
            f"{version} AS {BASE_VERSION}",
        )

    def _added_up(self, partial_aggs: list[DataFrame]) -> DataFrame:
        sums = (F.sum(name).alias(name) for name in (self.count, *self.sums))
        return (
            reduce(DataFrame.union, partial_aggs)
            .groupBy(*self.groups)
            .agg(*sums, F.max(BASE_VERSION).alias(BASE_VERSION))
        )
