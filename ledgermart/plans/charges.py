"""Build the cost and revenue lines that feed the fact table, per rule and per ledger.

Each billable transaction version that matches a rule produces a line. Amounts are unrounded.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ledgermart.plans import tariff
from ledgermart.plans.clock import DEFAULT_CLOCK
from ledgermart.plans.routing import TOTALS, ChargeRule, charge_lines
from ledgermart.sources.catalog import SourceLocation, Sources, open_sources

_NETWORK_FEES = (
    "network_processing_fees",
    "total_fees_cost_before_vat",
    "total_fees_cost_after_vat",
)


def _ledger_lines(
    sources: Sources,
    rules: Sequence[ChargeRule],
    measures: Sequence[str],
    clock: datetime,
) -> DataFrame:
    total_exprs = (f"{name} AS total_{rules[0].ledger.name}_{name}" for name in TOTALS)
    lines = charge_lines(sources, rules, clock, measures)
    return lines.selectExpr(
        "rule_name", "txn_key", "txndetailsid", *measures, *total_exprs
    )


def _rule_lines(
    sources: Sources,
    rules: Sequence[ChargeRule],
    measures: Sequence[str] = (),
    clock: datetime = DEFAULT_CLOCK,
) -> DataFrame:
    return _ledger_lines(sources, rules, measures, clock).drop("rule_name")


def charge_cost_table(
    spark: SparkSession, source: SourceLocation, clock: datetime = DEFAULT_CLOCK
) -> DataFrame:
    """Return the lines for all cost rules, with the ledger's full set of measures."""
    measures = list(tariff.COST.measures)
    return _ledger_lines(
        open_sources(spark, source), tariff.COST_RULES, measures, clock
    )


def charge_revenue_table(spark: SparkSession, source: SourceLocation) -> DataFrame:
    """Return the lines for all revenue rules, with the ledger's full set of measures."""
    measures = list(tariff.REVENUE.measures)
    return _ledger_lines(
        open_sources(spark, source), tariff.REVENUE_RULES, measures, DEFAULT_CLOCK
    )


def cost_network_fees(spark: SparkSession, source: SourceLocation) -> DataFrame:
    """Return incoming transfer, deposit and ATM costs: scheduled network fee plus interchange."""
    return _rule_lines(
        open_sources(spark, source), [tariff.NETWORK_FEE_COST], _NETWORK_FEES
    )


def cost_bill_topup(spark: SparkSession, source: SourceLocation) -> DataFrame:
    """Return bill payment and top-up costs: half the service fee, paid to the other network."""
    return _rule_lines(open_sources(spark, source), [tariff.BILL_TOPUP_COST])


def cost_bank_payment(
    spark: SparkSession, source: SourceLocation, clock: datetime = DEFAULT_CLOCK
) -> DataFrame:
    """Return bank payment costs: processor fee plus batch discount, with the effective price."""
    measures = ["corepay_fees", "discount", "entity", "protocol", "price"]
    return _rule_lines(
        open_sources(spark, source), [tariff.BANK_PAYMENT_COST], measures, clock
    )


def cost_sme_deposit(spark: SparkSession, source: SourceLocation) -> DataFrame:
    """Return SME deposit costs: the scheduled network fee plus payout discounts."""
    measures = [*_NETWORK_FEES, "employee_discount", "transaction_discount", "discount"]
    return _rule_lines(open_sources(spark, source), [tariff.SME_DEPOSIT_COST], measures)


def revenue_bank_payment(spark: SparkSession, source: SourceLocation) -> DataFrame:
    """Return platform fee revenue on unreversed bank payments, before and after the batch's VAT."""
    measures = ["bank_vat", "bank_fees"]
    return _rule_lines(
        open_sources(spark, source), [tariff.BANK_PAYMENT_REVENUE], measures
    )


def revenue_disbursement(spark: SparkSession, source: SourceLocation) -> DataFrame:
    """Return SME and payroll deposit revenue: employee and transaction fees on their payouts."""
    measures = [
        "employee_vat",
        "transaction_vat",
        "total_vat",
        "employee_fees",
        "transaction_fees",
    ]
    return _rule_lines(
        open_sources(spark, source), [tariff.DISBURSEMENT_REVENUE], measures
    )


def revenue_atm(spark: SparkSession, source: SourceLocation) -> DataFrame:
    """Return revenue on ATM transactions and reversals: service fees plus interchange earned."""
    return _rule_lines(open_sources(spark, source), [tariff.ATM_REVENUE])


def revenue_direct_fees(spark: SparkSession, source: SourceLocation) -> DataFrame:
    """Return revenue from fees stored directly on the transaction row.

    Covers subscriptions, transfers, bills, top-ups, virtual cards and advances.
    """
    return _rule_lines(open_sources(spark, source), tariff.DIRECT_FEE_REVENUE)
