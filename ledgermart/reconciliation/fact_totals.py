"""Reconcile the fact table with its source transactions."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, struct

from ledgermart.functions.money import cents, total
from ledgermart.functions.timestamps import date_of, truncate_to_month
from ledgermart.plans.clock import DEFAULT_CLOCK
from ledgermart.plans.fact import (
    BOOKED_PROFIT,
    MARGIN,
    UNROUNDED_TOTALS,
    select_fact_columns,
    unrounded_fact,
)
from ledgermart.sources.catalog import SourceLocation, open_sources
from ledgermart.sources.transactions import CREATED, MODIFIED, latest_version_value


def fact_source_reconciliation(
    spark: SparkSession, source: SourceLocation, fact: DataFrame | None = None
) -> DataFrame:
    """Compare source and fact row counts and amounts by creation date, showing fan-out excess."""
    sources = open_sources(spark, source)
    fact_totals = (
        select_fact_columns(sources, fact, "txn_key AS id", "amount")
        .groupBy("id")
        .agg(count("*").alias("fact_rows"), F.sum(cents("amount")).alias("fact_amount"))
    )
    # Both sides have one row per id, so this join can't be skewed.
    return (
        sources["txn_dim"]
        .join(fact_totals, "id", "left")
        .groupBy(date_of(CREATED).alias("created_date"))
        .agg(
            expr("count(*) AS source_rows"),
            total(cents("amount")).alias("source_amount"),
            expr("coalesce(sum(fact_rows), 0) AS fact_rows"),
            expr("count(fact_rows) AS fact_txns"),
            total("fact_amount").alias("fact_amount"),
        )
        .selectExpr("*", "fact_amount - source_amount AS excess_amount")
    )


def profit_overstatement_causes(
    spark: SparkSession, source: SourceLocation, clock: datetime = DEFAULT_CLOCK
) -> DataFrame:
    """Break down monthly booked profit into each source of duplication and the remaining profit.

    ``from_repeated_lines`` comes from merged pairs of charge lines, ``from_repeated_keys`` from
    lookup fan-out, and ``from_old_versions`` from superseded versions. Each transaction is
    attributed to the creation month of its latest version.
    """
    txn_keys = ["transaction", "identified"]
    version_keys = [*txn_keys, "id", MODIFIED, "month_start"]
    sources = open_sources(spark, source)
    return (
        unrounded_fact(sources, clock, attributes=[MODIFIED], by_transaction=True)
        .withColumns({"id": col("txn_key"), "month_start": truncate_to_month(CREATED)})
        .groupBy(*version_keys, *UNROUNDED_TOTALS, "merged_pairs")
        .agg(count("*").alias("key_sets"))
        .groupBy(*version_keys)
        .agg(
            F.sum(cents(BOOKED_PROFIT) * col("key_sets")).alias("booked"),
            F.sum(cents(MARGIN) * col("key_sets")).alias("lines_once"),
            F.sum(cents(MARGIN)).alias("keys_once"),
        )
        .groupBy(*txn_keys)
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("booked", "lines_once", "keys_once")
            ),
            latest_version_value(struct("month_start", "keys_once")).alias("latest"),
        )
        .groupBy("latest.month_start")
        .agg(
            expr("count(*) AS txns"),
            expr("sum(booked) AS booked_profit"),
            expr("sum(booked - lines_once) AS from_repeated_lines"),
            expr("sum(lines_once - keys_once) AS from_repeated_keys"),
            expr("sum(keys_once - latest.keys_once) AS from_old_versions"),
            expr("sum(latest.keys_once) AS remaining_profit"),
        )
    )
