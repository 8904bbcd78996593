"""Calculate amounts owed to other networks, processors and banks from deduplicated transactions."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    expr,
    isnotnull,
    lower,
    struct,
)

from ledgermart import codes
from ledgermart.functions.money import cents, finite, total
from ledgermart.functions.timestamps import (
    date_of,
    truncate_to_month,
    timestamp_ntz_literal,
)
from ledgermart.operators.hot_keys import HotKeys
from ledgermart.operators.joins import lookup
from ledgermart.plans.charge_inputs import read_typed_fees
from ledgermart.plans.clock import DEFAULT_CLOCK
from ledgermart.sources.catalog import SourceLocation, open_sources
from ledgermart.sources.declarations import BANK_PAYMENT_TXNS, BANK_PAYMENTS
from ledgermart.sources.transactions import (
    COMMITTED,
    CREATED,
    has_type,
    in_domain,
    is_billable,
    latest_versions,
)


def interchange_settlement(spark: SparkSession, source: SourceLocation) -> DataFrame:
    """Return daily interchange paid to and earned from other networks, with month-to-date net."""
    action = lower("interchangeaction")
    interchange_txns = latest_versions(
        open_sources(spark, source)["txn_dim"],
        [
            date_of(COMMITTED).alias("commit_date"),
            (action == "debit").alias("is_debit"),
            "interchange_amount",
        ],
        is_billable()
        & in_domain(codes.OFF_US)
        & action.isin("debit", "credit")
        & isnotnull(COMMITTED),
    )
    is_debit = col("is_debit")
    month_to_date_window = Window.partitionBy(truncate_to_month("commit_date")).orderBy(
        "commit_date"
    )
    return (
        interchange_txns.groupBy("commit_date")
        .agg(
            count_if(is_debit).alias("debits"),
            count_if(~is_debit).alias("credits"),
            total(cents("interchange_amount"), where=is_debit).alias("paid"),
            total(cents("interchange_amount"), where=~is_debit).alias("earned"),
        )
        .selectExpr("*", "earned - paid AS net")
        .withColumn("month_to_date_net", F.sum("net").over(month_to_date_window))
    )


def processing_cost_by_entity(
    spark: SparkSession, source: SourceLocation, clock: datetime = DEFAULT_CLOCK
) -> DataFrame:
    """Calculate monthly cost per processor from the effective-dated price list.

    The fact table does not include these costs. Gaps in the price list appear as rows with
    ``priced`` set to false, and overlaps are counted in ``overlapping_charges``.
    """
    sources = open_sources(spark, source)
    price_period = struct(
        "entity",
        "protocol",
        finite("price").alias("price"),
        "createdat",
        coalesce("endedat", timestamp_ntz_literal(clock)).alias("endedat"),
    )
    # The price list is maintained manually and doesn't grow with transaction volume. Collecting
    # each type's few periods into an array lets us count matches per row without another shuffle.
    price_lists = (
        sources["processing_prices"]
        .distinct()
        .groupBy(expr("transactiontype AS txntype"))
        .agg(collect_list(price_period).alias("periods"))
    )
    txns = latest_versions(
        sources["txn_dim"], ["txntype", CREATED], is_billable() & isnotnull(CREATED)
    )
    effective_periods_expr = (
        f"filter(periods, p -> {CREATED} BETWEEN p.createdat AND p.endedat)"
    )
    return (
        lookup(txns, price_lists, ["txntype"], required=True, few_per_key=True)
        .withColumns(
            {
                "month_start": truncate_to_month(CREATED),
                "in_force": expr(effective_periods_expr),
            }
        )
        .selectExpr(
            "*", "size(in_force) > 1 AS overlaps", "explode_outer(in_force) AS period"
        )
        .groupBy(
            "month_start",
            "txntype",
            expr("period IS NOT NULL AS priced"),
            "period.entity",
            "period.protocol",
        )
        .agg(
            expr("count(*) AS charges"),
            expr("coalesce(sum(period.price), 0) AS cost"),
            expr("count_if(overlaps) AS overlapping_charges"),
        )
    )


def reversed_payment_losses(spark: SparkSession, source: SourceLocation) -> DataFrame:
    """Return monthly cost and forgone revenue for reversed or possibly reversed bank payments."""
    sources = open_sources(spark, source)
    discounts = (
        read_typed_fees(sources, BANK_PAYMENTS, "bankpaymentid")
        .groupBy("bankpaymentid")
        .agg(expr("max(coalesce(discount, 0)) AS discount"))
    )
    # Per join key, the maximum sum is the sum of the maxima, so pre-aggregate each side.
    attempts = (
        read_typed_fees(
            sources, BANK_PAYMENT_TXNS, "originaltransactionid", "bankpaymentid"
        )
        .groupBy("originaltransactionid", "bankpaymentid")
        .agg(
            expr("max(coalesce(corepayfees, 0)) AS corepayfees"),
            expr("max(coalesce(platformfees, 0)) AS platformfees"),
        )
    )
    max_losses = (
        lookup(attempts, discounts, ["bankpaymentid"], few_per_key=True)
        .groupBy(expr("originaltransactionid AS txndetailsid"))
        .agg(
            expr("max(corepayfees + coalesce(discount, 0)) AS cost"),
            expr("max(platformfees) AS forgone_revenue"),
        )
    )
    payments = latest_versions(
        sources["txn_dim"],
        [
            "id",
            "txndetailsid",
            truncate_to_month(CREATED).alias("month_start"),
            expr("if(isreversedflag, 'reversed', 'unknown') AS flag_state"),
        ],
        is_billable()
        & has_type(codes.SEND_BANK_PAYMENT)
        & expr("isreversedflag IS NOT FALSE"),
        few=True,
    )
    hot_keys = HotKeys(sources["txn_dim"], ["txndetailsid"])
    return (
        lookup(
            payments,
            max_losses,
            hot_keys.keys,
            few_per_key=True,
            identity=["id"],
            hot=hot_keys,
        )
        .groupBy("month_start", "flag_state")
        .agg(
            count("*").alias("txns"),
            total(cents("cost")).alias("cost"),
            total(cents("forgone_revenue")).alias("forgone_revenue"),
        )
    )
