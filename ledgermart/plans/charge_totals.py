"""Join each transaction version to the distinct cost and revenue totals of its transaction.

Charge lines are pre-aggregated by distinct total, so the joins never produce duplicate pairs.
The number of merged pairs is the product of the cost and revenue line counts. The joins emit
exactly the final rows, with no further aggregation.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode, expr

from ledgermart.operators.hot_keys import HotKeys
from ledgermart.operators.joins import lookup
from ledgermart.operators.sizing import repartition_by_keys
from ledgermart.plans.routing import ChargeRule, charge_lines
from ledgermart.plans.tariff import COST, REVENUE
from ledgermart.sources.catalog import Sources

# Fall back to the version's own id when the transaction id is null, to avoid join key skew.
TRANSACTION_KEY_EXPRS = (
    "coalesce(txndetailsid, id) AS transaction",
    "txndetailsid IS NOT NULL AS identified",
)

_GRAIN = ("transaction", "ledger", "before_vat", "after_vat")
# Assumed number of totals in the other ledger for a transaction that is skewed in one ledger.
_OTHER_LEDGER_TOTALS = 20


class ChargeTotals:
    """Distinct totals per transaction and ledger, with the charge line count for each.

    Attributes:
        skewed: whether any transaction has enough versions or details to be a hot key.
    """

    def __init__(self, sources: Sources, rules: Sequence[ChargeRule], clock: datetime):
        lines_df = _key_by_transaction(charge_lines(sources, rules, clock))
        self._hot = HotKeys(_key_by_transaction(sources["txn_dim"]), ["transaction"])
        self._tasks = sources.tasks_for(sources["txn_dim"])
        self.skewed = bool(self._hot) or any(
            details.hot_references(sources, _OTHER_LEDGER_TOTALS)
            for details in dict.fromkeys(rule.details for rule in rules if rule.details)
        )
        if self.skewed:
            self._counts = sources.stage(lines_df.groupBy(*_GRAIN).count())
        else:
            self._counts = _count_copartitioned(lines_df, self._tasks)

    def attach(self, df: DataFrame) -> DataFrame:
        """Join the totals to ``df``, repeating each row for every pair of cost and revenue totals.

        ``df`` must contain the columns defined by ``TRANSACTION_KEY_EXPRS``. Adds the four
        unrounded totals (null for a ledger with no charge lines) and ``merged_pairs``.
        """
        for ledger in (COST.name, REVENUE.name):
            ledger_totals_df = self._counts.filter(f"ledger = '{ledger}'").selectExpr(
                "transaction",
                f"before_vat AS {ledger}_before_vat",
                f"after_vat AS {ledger}_after_vat",
                f"count AS {ledger}_lines",
            )
            df = lookup(
                df,
                ledger_totals_df,
                ["transaction"],
                where="identified",
                few_per_key=not self.skewed,
                identity=["txn_key"],
                hot=self._hot,
                side_weight=_OTHER_LEDGER_TOTALS,
                tasks=self._tasks if self.skewed else None,
            )
        merged_pairs = expr("coalesce(cost_lines, 1) * coalesce(revenue_lines, 1)")
        return df.withColumn("merged_pairs", merged_pairs)


def _key_by_transaction(df: DataFrame) -> DataFrame:
    return df.filter("txndetailsid IS NOT NULL").withColumnRenamed(
        "txndetailsid", "transaction"
    )


def _count_copartitioned(lines_df: DataFrame, tasks: int | None) -> DataFrame:
    """Count lines per distinct total with a single shuffle by transaction, reused by both joins."""
    # Filters on a generated column are not pushed below the shuffle, so both ledgers can reuse it.
    partitioned_df = repartition_by_keys(lines_df, tasks, "transaction")
    partitioned_df = partitioned_df.withColumn("ledger", explode(array("ledger")))
    return partitioned_df.groupBy(*_GRAIN).count().hint("merge")
