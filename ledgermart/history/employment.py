"""Employment period lookups and overlap checks. A null end date means still employed."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, isnull, lit

from ledgermart.operators.hot_keys import HotKeys
from ledgermart.operators.joins import semi_join, lookup
from ledgermart.operators.ordered import RunningTotal, as_of_lookup, with_window_columns
from ledgermart.operators.periods import (
    BLOCK_COLUMNS,
    join_instants_to_periods,
    assign_blocks,
)
from ledgermart.sources.catalog import SourceLocation, open_sources
from ledgermart.sources.parties import current_wallets, employment_periods
from ledgermart.sources.transactions import CREATED
from ledgermart.storage.scratch import checkpoint, checkpoint_if_large

# Transactions join once per wallet number. Wallets with more numbers than this join by wallet id.
_WALLET_NUMBER_THRESHOLD = 8


def employee_open_period_lookup(
    spark: SparkSession, source: SourceLocation
) -> DataFrame:
    """Match transactions to their wallet holder's employment periods, including open-ended ones.

    The fact table joins closed periods only; ``missed_by_fact`` flags active employees it misses.
    """
    sources = open_sources(spark, source)
    periods = employment_periods(sources)
    holders = _resolve_holders(
        semi_join(current_wallets(sources), periods, ["walletnumber"])
    )
    holder_periods = lookup(
        holders.drop("walletdetailsid").distinct(),
        periods,
        ["walletnumber"],
        required=True,
    )
    txns = sources["txn_dim"].selectExpr(
        "id AS txn_key", "walletdetailsid", f"{CREATED} AS time"
    )
    wallet_holders = holders.drop("walletnumber").distinct()
    txns = lookup(
        txns.dropna(),
        wallet_holders,
        ["walletdetailsid"],
        required=True,
        few_per_key=True,
    )
    timeline = _build_timeline(checkpoint_if_large(holder_periods))
    return (
        as_of_lookup(checkpoint_if_large(txns), timeline, ["holder"], "time", "txn_key")
        .filter("matches > 0")
        .groupBy("txn_key")
        .agg(*_summary_aggregations())
        .select(
            "txn_key",
            "latest.employee_key",
            expr("latest.employer AS clientid"),
            "matches",
            "missed_by_fact",
        )
    )


def _summary_aggregations() -> list[Column]:
    return [
        expr("sum(matches) AS matches"),
        expr("max(latest) AS latest"),
        expr("bool_and(missed_by_fact) AS missed_by_fact"),
    ]


def _resolve_holders(wallets: DataFrame) -> DataFrame:
    """Assign a ``holder`` join key to each ``walletdetailsid`` and ``walletnumber`` pair.

    The key is normally the wallet number, so wallets with the same number share its periods.
    Wallets with more than ``_WALLET_NUMBER_THRESHOLD`` numbers are keyed by wallet id instead.
    """
    wallet_numbers = checkpoint_if_large(
        wallets.select("walletdetailsid", "walletnumber").distinct()
    )
    counts = wallet_numbers.groupBy("walletdetailsid").count()
    holder_expr = f"if(count <= {_WALLET_NUMBER_THRESHOLD}, 'n' || walletnumber, 'w' || walletdetailsid) AS holder"
    with_counts = lookup(
        wallet_numbers, counts, ["walletdetailsid"], required=True, few_per_key=True
    )
    return checkpoint(with_counts.selectExpr(*wallet_numbers.columns, holder_expr))


def _build_timeline(periods: DataFrame) -> DataFrame:
    """Aggregate each holder's active periods at every period boundary.

    The as-of join then matches a transaction to one row, however many periods contain it.
    """
    boundaries = periods.selectExpr(
        "holder",
        "explode(array(employed_from, employed_to + INTERVAL 1 MICROSECOND)) AS time",
    ).distinct()
    boundary_blocks, period_blocks = assign_blocks(
        boundaries, periods, ["holder"], "time", "employed_from", "employed_to"
    )
    block_summaries = period_blocks.groupBy("holder", *BLOCK_COLUMNS).agg(
        expr("count(*) AS matches"),
        expr("max(struct(employed_from, employee_key, employer)) AS latest"),
        expr("bool_and(employed_to IS NULL) AS missed_by_fact"),
    )
    return (
        lookup(
            boundary_blocks,
            block_summaries,
            ["holder", *BLOCK_COLUMNS],
            few_per_key=True,
        )
        .groupBy("holder", "time")
        .agg(*_summary_aggregations())
    )


def employment_overlaps(spark: SparkSession, source: SourceLocation) -> DataFrame:
    """Find pairs of overlapping periods per mobile number, which cause duplicate fact rows.

    Two periods overlap exactly when one starts within the other, so only those pairs are joined.
    """
    periods = employment_periods(open_sources(spark, source))
    period_starts = periods.filter(
        "coalesce(employed_from <= employed_to, true)"
    ).selectExpr(
        "walletnumber",
        "employed_from AS overlap_start",
        "struct(employee_key, employer, employed_to) AS later",
    )
    return (
        join_instants_to_periods(
            period_starts,
            periods,
            ["walletnumber"],
            "overlap_start",
            "employed_from",
            "employed_to",
        )
        .filter("employed_from < overlap_start OR employee_key < later.employee_key")
        .selectExpr(
            "least(employee_key, later.employee_key) AS first_key",
            "greatest(employee_key, later.employee_key) AS second_key",
            "walletnumber AS employee_mobile",
            "overlap_start",
            "least(employed_to, later.employed_to) AS overlap_end",
            "(employer = later.employer) IS TRUE AS same_client",
        )
    )


def employment_overlap_counts(spark: SparkSession, source: SourceLocation) -> DataFrame:
    """For each period, count the overlapping periods with the same mobile number.

    The count is the other periods that start by its end, minus those that end before its start.
    Both are running counts, which avoids a self-join. A period with a null number or start, or
    one that ends before it starts, overlaps nothing and has a null count.
    """
    periods = employment_periods(open_sources(spark, source))
    has_valid_range = "employed_from <= coalesce(employed_to, employed_from)"
    is_valid = f"walletnumber IS NOT NULL AND ({has_valid_range}) IS TRUE"
    boundaries = periods.filter(is_valid).selectExpr(
        "walletnumber",
        "employee_key",
        "stack(2, employed_from, false, employed_to, true) AS (time, is_end)",
    )
    running_counts = with_window_columns(
        boundaries.withColumn("never", isnull("time")),
        ["walletnumber"],
        ["never", "time", "is_end", "employee_key"],
        {
            "started": RunningTotal("int(NOT is_end)"),
            "ended": RunningTotal("int(is_end)"),
        },
        HotKeys(boundaries, ["walletnumber"]),
    )
    return (
        running_counts.groupBy("employee_key", "walletnumber")
        .agg(expr("sum(if(is_end, started, -ended)) - 1 AS overlap_count"))
        .union(
            periods.filter(f"NOT ({is_valid})").select(
                "employee_key", "walletnumber", lit(None)
            )
        )
        .withColumnRenamed("walletnumber", "employee_mobile")
    )
