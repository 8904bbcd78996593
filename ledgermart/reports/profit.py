"""Profit and VAT by time, transaction type, partner and wallet."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    count,
    explode,
    expr,
    grouping_id,
    lag,
    lead,
    row_number,
    sequence,
    trunc,
    when,
    year,
)

from ledgermart.functions.money import zero_if_null
from ledgermart.functions.timestamps import truncate_to_month
from ledgermart.operators.ranking import top_n_per_group
from ledgermart.plans.fact import select_fact_columns
from ledgermart.reports.dimensions import with_date, with_profile
from ledgermart.sources.catalog import SourceLocation, open_sources
from ledgermart.storage.scratch import checkpoint_if_large

CREATED_KEY = "date_txn_created_key"
REVENUE = "total_revenue_before_vat AS revenue"
COST = "total_cost_before_vat AS cost"
PROFIT = "total_profit AS profit"


def sums(*measures: str) -> list[Column]:
    """Return a sum expression for each measure, aliased to its column name."""
    return [F.sum(name).alias(name) for name in measures]


def daily_profit_by_type(
    spark: SparkSession, source: SourceLocation, fact: DataFrame | None = None
) -> DataFrame:
    """Return revenue, cost, profit and margin per creation date and transaction type."""
    sources = open_sources(spark, source)
    fact_df = select_fact_columns(
        sources,
        fact,
        "txn_key",
        CREATED_KEY,
        REVENUE,
        COST,
        PROFIT,
        attributes=["txntype"],
    )
    return (
        with_date(fact_df, sources, CREATED_KEY)
        .groupBy("full_date", "txntype")
        .agg(
            expr("count(*) AS fact_rows"),
            expr("count(DISTINCT txn_key) AS txns"),
            *sums("revenue", "cost", "profit"),
            expr("count_if(profit < 0) AS loss_rows"),
        )
        .selectExpr("*", "try_divide(double(profit), double(revenue)) AS margin")
    )


def rolling_profit_trend(
    spark: SparkSession, source: SourceLocation, fact: DataFrame | None = None
) -> DataFrame:
    """Return gap-filled daily profit per domain, with rolling sums and week-over-week change."""
    sources = open_sources(spark, source)
    fact_df = select_fact_columns(
        sources, fact, CREATED_KEY, PROFIT, attributes=["transactiondomain"]
    )
    daily_df = (
        with_date(fact_df, sources, CREATED_KEY)
        .filter("full_date IS NOT NULL")
        .groupBy("transactiondomain", "full_date")
        .agg(*sums("profit"))
    )
    domain_window = Window.partitionBy("transactiondomain").orderBy("profit_date")
    return _fill_missing_dates(daily_df).withColumns(
        {
            "profit_7d": F.sum("profit").over(domain_window.rowsBetween(-6, 0)),
            "profit_28d": F.sum("profit").over(domain_window.rowsBetween(-27, 0)),
            "week_change": col("profit") - lag("profit", 7).over(domain_window),
        }
    )


def _fill_missing_dates(daily_df: DataFrame) -> DataFrame:
    """Fill each domain's missing dates with zero profit, over the date range of all domains."""
    domain_window = Window.partitionBy("transactiondomain").orderBy("full_date")
    global_window = Window.partitionBy()
    day = col("full_date")
    # Each row expands to the dates up to its domain's next row; the first also covers earlier dates.
    start = when(
        lag(day).over(domain_window).isNull(), F.min(day).over(global_window)
    ).otherwise(day)
    end = coalesce(lead(day).over(domain_window) - 1, F.max(day).over(global_window))
    return (
        daily_df.withColumn("days", sequence(start, end))
        .withColumn("profit_date", explode("days"))
        .select(
            "transactiondomain",
            "profit_date",
            zero_if_null(expr("if(profit_date = full_date, profit, NULL)")).alias(
                "profit"
            ),
        )
    )


def partner_profile_rollup(
    spark: SparkSession, source: SourceLocation, fact: DataFrame | None = None
) -> DataFrame:
    """Roll up profit by partner, profile and quarter; ``depth`` separates subtotals from null keys."""
    sources = open_sources(spark, source)
    levels = ["partnerid", "profile_name", "quarter_start"]
    fact_df = select_fact_columns(
        sources,
        fact,
        "txn_key",
        "wallet_key",
        "profile_key",
        CREATED_KEY,
        REVENUE,
        PROFIT,
    )
    fact_df = with_date(
        with_profile(fact_df, sources, "partnerid", "profile_name"),
        sources,
        CREATED_KEY,
    )
    fact_df = fact_df.withColumn("quarter_start", trunc("full_date", "quarter"))
    depth = len(levels) - bit_count(grouping_id())
    # A rollup with two distinct counts would expand each fact row into twelve. Flagging each
    # transaction's first row turns one count into a sum, which can be pre-aggregated per wallet.
    rollup_df = (
        fact_df.groupBy("txn_key", *levels, "wallet_key")
        .agg(*sums("revenue", "profit"))
        .withColumn("counts_from", _first_occurrence_level(levels))
        .groupBy(*levels, "wallet_key", "counts_from")
        .agg(count("*").alias("txns"), *sums("revenue", "profit"))
        .rollup(*levels)
        .agg(
            depth.alias("depth"),
            F.sum(when(col("counts_from") <= depth, col("txns"))).alias("txns"),
            expr("count(DISTINCT wallet_key) AS wallets"),
            *sums("revenue", "profit"),
        )
    )
    default_grand_total_df = spark.sql("SELECT 0 AS depth, 0 AS txns, 0 AS wallets")
    return (
        rollup_df.unionByName(default_grand_total_df, allowMissingColumns=True)
        .groupBy("depth", *levels)
        .agg(*sums("txns", "wallets", "revenue", "profit"))
    )


def _first_occurrence_level(levels: list[str]) -> Column:
    """Return the minimum depth at which a row is its transaction's first in the group, or null."""
    txn_window = Window.partitionBy("txn_key").orderBy(*levels)
    depth = when(row_number().over(txn_window) == 1, 0)
    for level_depth, level in enumerate(levels, 1):
        depth = depth.when(
            ~lag(level).over(txn_window).eqNullSafe(col(level)), level_depth
        )
    return depth


def top_wallets_by_profit(
    spark: SparkSession,
    source: SourceLocation,
    fact: DataFrame | None = None,
    top: int = 10,
) -> DataFrame:
    """Return the ``top`` most and least profitable wallets for each month."""
    sources = open_sources(spark, source)
    fact_df = select_fact_columns(
        sources, fact, "txn_key", "wallet_key", CREATED_KEY, PROFIT
    )
    monthly_df = (
        with_date(
            fact_df.dropna(subset=["wallet_key", CREATED_KEY]), sources, CREATED_KEY
        )
        .groupBy(truncate_to_month("full_date").alias("month_start"), "wallet_key")
        .agg(expr("count(DISTINCT txn_key) AS txns"), *sums("profit"))
        .selectExpr("*", "explode(array('top', 'bottom')) AS side")
    )
    order_by = [expr("if(side = 'top', -profit, profit)"), "wallet_key"]
    wallets_df = sources["wallet_dim"].selectExpr("id AS wallet_key", "walletid")
    # Checkpointing gives Spark the size of the small ranked result, so it can be broadcast.
    return (
        checkpoint_if_large(
            top_n_per_group(
                monthly_df, ["month_start", "side"], order_by, top, "wallet_rank"
            )
        )
        .join(wallets_df, "wallet_key")
        .select(
            "month_start",
            "side",
            "wallet_rank",
            "wallet_key",
            "walletid",
            "txns",
            "profit",
        )
    )


def monthly_vat_statement(
    spark: SparkSession, source: SourceLocation, fact: DataFrame | None = None
) -> DataFrame:
    """Return VAT on revenue and on cost per commit month, with the year-to-date net balance."""
    sources = open_sources(spark, source)
    fact_df = select_fact_columns(
        sources,
        fact,
        "date_txn_commit_key",
        "total_revenue_after_vat - total_revenue_before_vat AS output_vat",
        "total_cost_after_vat - total_cost_before_vat AS input_vat",
    ).filter("date_txn_commit_key IS NOT NULL")
    ytd_window = Window.partitionBy(year("month_start")).orderBy("month_start")
    net_vat = expr("output_vat - input_vat")
    return (
        with_date(fact_df, sources, "date_txn_commit_key")
        .groupBy(truncate_to_month("full_date").alias("month_start"))
        .agg(
            *sums("output_vat", "input_vat"),
            expr("count_if(output_vat < 0 OR input_vat < 0) AS negative_rows"),
        )
        .select(
            "month_start",
            "output_vat",
            "input_vat",
            net_vat.alias("net_vat"),
            F.sum(net_vat).over(ytd_window).alias("year_to_date_vat"),
            "negative_rows",
        )
    )
