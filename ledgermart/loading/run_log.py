"""Audit log of scheduled loads, stored separately so no-op runs do not modify the fact table."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, negative

from ledgermart.functions.money import total
from ledgermart.functions.timestamps import timestamp_ntz_literal
from ledgermart.loading.runs import INCREMENTAL, RunResult
from ledgermart.loading.target import FactTable
from ledgermart.storage.table import VersionedTable

_RUNS, _TARGET_VERSION = "runs", "target_version"


class RunLog(VersionedTable):
    """One row per run: mode, watermark, insert and delete counts, and resulting target totals."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, key="run_no")

    def record(self, run: RunResult, target: FactTable) -> None:
        """Append a log entry for ``run``, which has just completed against ``target``."""
        tagged = self._stored(run, target)
        if run.commit:
            deleted, inserted = target.changes(run.commit)
            tagged += [_tag_rows(deleted, "deleted"), _tag_rows(inserted, "inserted")]
            keys = inserted.select("txn_key").dropna().distinct()
            tagged.append(_tag_rows(keys.selectExpr("NULL AS total_profit"), "key"))
        metrics = reduce(DataFrame.union, tagged).agg(
            expr("count_if(state = 'key') AS batch_txns"),
            expr("count_if(state = 'inserted') AS rows_inserted"),
            expr("count_if(state = 'deleted') AS rows_deleted"),
            expr(
                "coalesce(sum(weight) FILTER (WHERE state = 'stored'), 0) AS target_rows"
            ),
            total("total_profit", where=expr("state = 'stored'")).alias(
                "target_profit"
            ),
        )
        run_no = self.note(_RUNS, 0) + 1
        watermark = (
            timestamp_ntz_literal(run.mark)
            if run.mark
            else lit(None).cast("timestamp_ntz")
        )
        entry = metrics.select(
            lit(run_no).alias("run_no"),
            timestamp_ntz_literal(run.clock).alias("clock"),
            lit(run.mode).alias("mode"),
            watermark.alias("mark"),
            "*",
        )
        self.append(entry, {_RUNS: run_no, _TARGET_VERSION: target.head.version})

    def _stored(self, run: RunResult, target: FactTable) -> list[DataFrame]:
        """Return tagged DataFrames that sum to the target's row count and profit.

        Incremental runs use the last logged totals plus later changes to avoid a full scan.
        """
        logged_version = self.note(_TARGET_VERSION)
        if logged_version is None or run.mode != INCREMENTAL:
            return [_tag_rows(target.read(), "stored")]
        _, last_entry = self.changes(self.head)
        totals = last_entry.selectExpr("*", "target_profit AS total_profit")
        tagged = [_tag_rows(totals, "stored", "target_rows")]
        for version in range(logged_version + 1, target.head.version + 1):
            deleted, inserted = target.changes(target.commit_at(version))
            reversals = deleted.withColumn("total_profit", negative("total_profit"))
            tagged += [
                _tag_rows(reversals, "stored", "-1"),
                _tag_rows(inserted, "stored"),
            ]
        return tagged


def _tag_rows(df: DataFrame, state: str, weight: str = "1") -> DataFrame:
    return df.selectExpr(f"'{state}' AS state", f"{weight} AS weight", "total_profit")
