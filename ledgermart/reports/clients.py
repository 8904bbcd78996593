"""Reports on business clients and their employees, using current client versions only."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from ledgermart.functions.money import total
from ledgermart.functions.timestamps import truncate_to_month
from ledgermart.operators.ranking import with_rank
from ledgermart.plans.fact import select_fact_columns
from ledgermart.reports.dimensions import join_current_clients, with_date
from ledgermart.reports.profit import COST, CREATED_KEY, PROFIT, REVENUE, sums
from ledgermart.sources.catalog import SourceLocation, open_sources
from ledgermart.storage.scratch import checkpoint


def client_monthly_profit(
    spark: SparkSession, source: SourceLocation, fact: DataFrame | None = None
) -> DataFrame:
    """Return monthly totals per client, ranked by profit within each month."""
    sources = open_sources(spark, source)
    fact_df = select_fact_columns(
        sources,
        fact,
        "client_key",
        "txn_key",
        "wallet_key",
        CREATED_KEY,
        REVENUE,
        COST,
        PROFIT,
    )
    monthly_df = checkpoint(
        with_date(fact_df.filter("client_key IS NOT NULL"), sources, CREATED_KEY)
        .filter("full_date IS NOT NULL")
        .groupBy("client_key", truncate_to_month("full_date").alias("month_start"))
        .agg(
            expr("count(DISTINCT txn_key) AS txns"),
            expr("count(DISTINCT wallet_key) AS wallets"),
            *sums("revenue", "cost", "profit"),
        )
    )
    enriched_df = join_current_clients(monthly_df, sources, "clientid", "clientname")
    dimension_columns = ["client_key", "month_start", "clientid", "clientname"]
    return with_rank(enriched_df, ["month_start"], "profit", "profit_rank").select(
        *dimension_columns,
        "txns",
        "wallets",
        "revenue",
        "cost",
        "profit",
        "profit_rank",
    )


def employee_activity_share(
    spark: SparkSession, source: SourceLocation, fact: DataFrame | None = None
) -> DataFrame:
    """Return the transaction share and revenue attributed to known employees, per industry."""
    sources = open_sources(spark, source)
    fact_df = select_fact_columns(
        sources, fact, "client_key", "txn_key", "employee_key", "is_employee", REVENUE
    )
    return (
        join_current_clients(
            fact_df.filter("client_key IS NOT NULL"), sources, "industry"
        )
        .groupBy("industry")
        .agg(
            expr("count(DISTINCT txn_key) AS txns"),
            expr("count(DISTINCT txn_key) FILTER (WHERE is_employee) AS employee_txns"),
            expr("count(DISTINCT employee_key) AS employees"),
            *sums("revenue"),
            total("revenue", where=col("is_employee")).alias("employee_revenue"),
        )
        .selectExpr(
            "* EXCEPT (revenue, employee_revenue)",
            "employee_txns / txns AS employee_share",
            "revenue",
            "employee_revenue",
        )
    )
