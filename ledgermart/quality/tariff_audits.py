"""Audit the tariff for uncharged or incorrectly booked transactions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, expr

from ledgermart.functions.money import cents, parse_fee, total
from ledgermart.functions.timestamps import truncate_to_month
from ledgermart.operators.joins import lookup
from ledgermart.operators.versions import get_latest_rows
from ledgermart.plans import tariff
from ledgermart.plans.charge_inputs import NETWORK_FEES
from ledgermart.plans.routing import prepare_rule_inputs
from ledgermart.sources.catalog import SourceLocation, Sources, open_sources
from ledgermart.sources.declarations import DISBURSEMENT_TXNS
from ledgermart.sources.transactions import has_type, is_billable

_FEE_KEYS = ["txntype", "transactiondomain"]


def _fee_schedule(sources: Sources) -> DataFrame:
    return sources["network_fees"].withColumnRenamed("transactiontype", "txntype")


def fee_schedule_gaps(spark: SparkSession, source: SourceLocation) -> DataFrame:
    """Report fee schedule status and row count for each type and domain subject to network fees."""
    sources = open_sources(spark, source)
    network_fee_types = (
        txn_type
        for rule in tariff.TARIFF
        if rule.schedule is NETWORK_FEES
        for txn_type in rule.types
    )
    txn_counts = (
        sources["txn_dim"]
        .filter(is_billable() & has_type(*network_fee_types))
        .groupBy(*_FEE_KEYS)
        .agg(count("*").alias("txn_rows"))
    )
    fee_stats = (
        _fee_schedule(sources)
        .groupBy(*_FEE_KEYS)
        .agg(
            expr("count(*) AS fee_rows"),
            expr("count(DISTINCT struct(amount, vat)) AS distinct_fees"),
            expr("bool_or(amount IS NULL OR vat IS NULL) AS incomplete"),
        )
    )
    return (
        txn_counts.join(fee_stats, _FEE_KEYS, "left")
        .fillna(0, ["fee_rows", "distinct_fees"])
        .selectExpr(
            "* EXCEPT (incomplete)",
            """CASE WHEN fee_rows = 0 THEN 'missing'
                    WHEN distinct_fees > 1 THEN 'conflicting'
                    WHEN incomplete THEN 'incomplete'
                    WHEN fee_rows > 1 THEN 'repeated'
                    ELSE 'ok' END AS finding""",
        )
    )


def rule_coverage(spark: SparkSession, source: SourceLocation) -> DataFrame:
    """Count billable rows per type that match no tariff rule, to catch new types going uncharged.

    Rule matching does not depend on detail records, so no charge lines are generated.
    """
    sources = open_sources(spark, source)
    scheduled_keys = (
        _fee_schedule(sources).selectExpr(*_FEE_KEYS, "true AS scheduled").distinct()
    )
    has_cost, has_revenue = (
        expr(f"({' OR '.join(rule.applies for rule in rules)}) IS TRUE")
        for rules in (tariff.COST_RULES, tariff.REVENUE_RULES)
    )
    is_uncharged = ~has_cost & ~has_revenue
    billable_txns = prepare_rule_inputs(sources["txn_dim"])
    return (
        lookup(
            billable_txns, scheduled_keys, _FEE_KEYS, few_per_key=True, identity=["id"]
        )
        .groupBy("txntype")
        .agg(
            count("*").alias("txn_rows"),
            count_if(has_cost).alias("with_cost"),
            count_if(has_revenue).alias("with_revenue"),
            count_if(is_uncharged).alias("uncharged"),
            total(cents("amount"), where=is_uncharged).alias("uncharged_amount"),
        )
    )


def vat_multiplier_audit(spark: SparkSession, source: SourceLocation) -> DataFrame:
    """Measure the overstatement from summing a payout's two VAT multipliers versus per-fee VAT."""
    payouts = get_latest_rows(
        open_sources(spark, source)["disbursement_txns"], "disbursementtxnid"
    )
    itemised = """coalesce(employeefees, 0) * coalesce(employeefeesvat, 1)
                  + coalesce(transactionfees, 0) * coalesce(transactionfeesvat, 1)"""
    missing_vat_count = expr(
        "int(isnull(employeefeesvat)) + int(isnull(transactionfeesvat))"
    )
    return (
        payouts.withColumns(
            {name: parse_fee(name) for name in DISBURSEMENT_TXNS.fee_columns}
        )
        .groupBy(
            truncate_to_month("loaddate").alias("month_start"),
            missing_vat_count.alias("missing_vats"),
        )
        .agg(
            count("*").alias("detail_rows"),
            total(cents(tariff.PAYOUT_FEES_WITH_VAT)).alias("booked"),
            total(cents(itemised)).alias("itemised"),
        )
        .selectExpr("*", "booked - itemised AS overstated")
    )
