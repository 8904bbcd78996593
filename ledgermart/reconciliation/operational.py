"""Two-way reconciliation between the wallet ledger and the operational system.

Both sides are unioned and aggregated by key, so duplicate keys are counted without join fan-out.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from ledgermart import codes
from ledgermart.functions.money import cents, total
from ledgermart.operators.versions import get_latest_rows
from ledgermart.sources.catalog import SourceLocation, open_sources
from ledgermart.sources.transactions import has_type, is_billable, latest_versions


def bank_payment_reconciliation(
    spark: SparkSession, source: SourceLocation
) -> DataFrame:
    """Return the reconciliation outcome for every bank payment in the ledger or bank records."""
    sources = open_sources(spark, source)
    ledger_txns = latest_versions(
        sources["txn_dim"],
        ["txndetailsid", expr("id AS txn_key"), cents("amount").alias("ledger_amount")],
        is_billable() & has_type(codes.SEND_BANK_PAYMENT),
        few=True,
    )
    bank_txns = get_latest_rows(sources["bank_payment_txns"], "banktxnid").select(
        expr("originaltransactionid AS txndetailsid"),
        "banktxnid",
        cents("amount").alias("bank_amount"),
    )
    return (
        ledger_txns.unionByName(bank_txns, allowMissingColumns=True)
        .filter("txndetailsid IS NOT NULL")
        .groupBy("txndetailsid")
        .agg(
            expr("max(txn_key) AS txn_key"),
            expr("max(ledger_amount) AS ledger_amount"),
            expr("count(banktxnid) AS attempts"),
            expr("sum(bank_amount) AS bank_amount"),
        )
        .selectExpr(
            "*",
            """CASE WHEN txn_key IS NULL THEN 'no_txn'
                    WHEN attempts = 0 THEN 'no_attempt'
                    WHEN attempts > 1 THEN 'several_attempts'
                    WHEN ledger_amount = bank_amount THEN 'matched'
                    ELSE 'amount_differs' END AS outcome""",
        )
    )


def disbursement_reconciliation(
    spark: SparkSession, source: SourceLocation
) -> DataFrame:
    """Find references with mismatched deposits and payouts, which cause lost or duplicate fees."""
    sources = open_sources(spark, source)
    ledger_txns = latest_versions(
        sources["txn_dim"],
        ["transactionreference", cents("amount").alias("ledger_amount")],
        is_billable()
        & has_type(codes.SEND_SME_DEPOSIT, codes.SEND_SME_PAYROLL_DEPOSIT),
        few=True,
    )
    payouts = get_latest_rows(sources["disbursement_txns"], "disbursementtxnid").select(
        expr("wallettransactionreference AS transactionreference"),
        "disbursementtxnid",
        cents("amount").alias("payout_amount"),
    )
    return (
        ledger_txns.unionByName(payouts, allowMissingColumns=True)
        .filter("transactionreference IS NOT NULL")
        .groupBy("transactionreference")
        .agg(
            expr("count_if(disbursementtxnid IS NULL) AS txns"),
            expr("count(disbursementtxnid) AS payouts"),
            total("ledger_amount").alias("ledger_amount"),
            total("payout_amount").alias("payout_amount"),
        )
        .selectExpr(
            "*",
            """CASE WHEN txns = 0 THEN 'no_txn'
                    WHEN payouts = 0 THEN 'no_payout'
                    WHEN txns > 1 OR payouts > 1 THEN 'several'
                    WHEN ledger_amount <> payout_amount THEN 'amount_differs' END AS outcome""",
        )
        .filter("outcome IS NOT NULL")
    )
