"""Wallet activity reports: cohort retention, running totals and velocity alerts."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, inline, lit, struct

from ledgermart.functions.money import cents, zero_if_null
from ledgermart.functions.timestamps import date_of, interval_literal, truncate_to_month
from ledgermart.operators.hot_keys import HotKeys
from ledgermart.operators.ordered import RunningTotal, with_window_columns
from ledgermart.sources.catalog import SourceLocation, open_sources
from ledgermart.sources.transactions import (
    CREATED,
    has_wallet_and_time,
    is_billable,
    latest_versions,
)


def wallet_cohort_retention(spark: SparkSession, source: SourceLocation) -> DataFrame:
    """Return monthly wallet retention, with cohorts defined by first active month."""
    active_months_df = (
        open_sources(spark, source)["txn_dim"]
        .filter(is_billable() & has_wallet_and_time())
        .select("walletdetailsid", truncate_to_month(CREATED).alias("month"))
        .distinct()
    )
    # Both windows have at most one row per month in each partition, so neither is prone to skew.
    cohort_month = F.min("month").over(Window.partitionBy("walletdetailsid"))
    cohort_size = F.max("active_wallets").over(Window.partitionBy("cohort_month"))
    return (
        active_months_df.withColumn("cohort_month", cohort_month)
        .groupBy(
            "cohort_month",
            expr("int(months_between(month, cohort_month)) AS months_since"),
        )
        .agg(count("*").alias("active_wallets"))
        .withColumn("cohort_wallets", cohort_size)
        .selectExpr("*", "active_wallets / cohort_wallets AS retention")
    )


def wallet_month_to_date(spark: SparkSession, source: SourceLocation) -> DataFrame:
    """Return the wallet's month-to-date count, amount and fees as of each transaction."""
    partition_columns = ["walletdetailsid", "month_start"]
    money_columns = ["amount", "service_fees"]
    versions_df = open_sources(spark, source)["txn_dim"].withColumn(
        "month_start", truncate_to_month(CREATED)
    )
    txns_df = latest_versions(
        versions_df,
        [expr("id AS txn_key"), *partition_columns, CREATED, *money_columns],
        is_billable() & has_wallet_and_time(),
    ).withColumns({name: zero_if_null(cents(name)) for name in money_columns})
    totals = {
        "txn_no": RunningTotal("1"),
        "amount_to_date": RunningTotal("amount"),
        "fees_to_date": RunningTotal("service_fees"),
    }
    hot_keys = HotKeys(versions_df.filter(has_wallet_and_time()), partition_columns)
    totals_df = with_window_columns(
        txns_df, partition_columns, [CREATED, "txn_key"], totals, hot_keys
    )
    return totals_df.select("txn_key", *partition_columns, *totals)


def wallet_velocity_alerts(
    spark: SparkSession,
    source: SourceLocation,
    span: timedelta = timedelta(minutes=60),
    threshold: int = 6,
) -> DataFrame:
    """Return the days on which a wallet made at least ``threshold`` attempts within ``span``.

    Each attempt emits a +1 event at creation and a -1 event ``span`` later. Their running sum gives
    the velocity in linear time, whereas a sliding window frame is rescanned for every row.
    """
    attempts_df = latest_versions(
        open_sources(spark, source)["txn_dim"],
        ["walletdetailsid", CREATED],
        has_wallet_and_time(),
    )
    start_event = struct(col(CREATED).alias("time"), lit(1).alias("change"))
    expiry_event = struct(
        (col(CREATED) + interval_literal(span)).alias("time"), lit(-1).alias("change")
    )
    deltas_df = (
        attempts_df.select("walletdetailsid", inline(array(start_event, expiry_event)))
        .groupBy("walletdetailsid", "time")
        .agg(expr("sum(change) AS change"), expr("count_if(change > 0) AS made"))
    )
    return (
        with_window_columns(
            deltas_df,
            ["walletdetailsid"],
            ["time"],
            {"velocity": RunningTotal("change")},
        )
        .filter(f"made > 0 AND velocity >= {threshold}")
        .groupBy("walletdetailsid", date_of("time").alias("alert_date"))
        .agg(
            expr("max(velocity) AS peak_txns"),
            expr("min_by(time, struct(-velocity, time)) AS peak_at"),
            expr("sum(made) AS alert_txns"),
        )
    )
