"""Daily profit summary, maintained incrementally from fact table inserts and deletes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ledgermart.loading.target import FactTable
from ledgermart.storage.rollup import BASE_VERSION, Rollup

PROFIT_SUMMARY = Rollup(
    groups={
        "date_txn_created_key": "date_txn_created_key",
        "profile_key": "profile_key",
    },
    count="fact_rows",
    sums={
        "revenue": "total_revenue_before_vat",
        "cost": "total_cost_before_vat",
        "profit": "total_profit",
    },
)


def update_profit_summary(target: FactTable, path: str) -> DataFrame:
    """Incrementally update the summary at ``path`` from ``target`` and return it.

    Only the rows that were deleted or inserted since the last update are read. The ``touched``
    column flags the groups that this update changed.
    """
    summary = PROFIT_SUMMARY.table(target.spark, path)
    last_version = summary.note(BASE_VERSION, 0)
    PROFIT_SUMMARY.update(summary, target)
    return (
        summary.read()
        .withColumn("touched", col(BASE_VERSION) > last_version)
        .drop(BASE_VERSION)
    )
