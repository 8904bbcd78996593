"""Match related transactions: transfer legs, reversals and duplicate submissions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, expr, isnotnull

from ledgermart import codes
from ledgermart.functions.money import cents, finite, total
from ledgermart.functions.timestamps import seconds_between
from ledgermart.operators.hot_keys import HotKeys
from ledgermart.operators.ordered import PreviousValue, with_window_columns
from ledgermart.sources.catalog import SourceLocation, open_sources
from ledgermart.sources.transactions import (
    CREATED,
    has_type,
    in_domain,
    is_billable,
    latest_versions,
)


def p2p_leg_matching(spark: SparkSession, source: SourceLocation) -> DataFrame:
    """Check that each on-us transfer has one send leg and one receive leg of equal amount."""
    legs = latest_versions(
        open_sources(spark, source)["txn_dim"],
        ["transactionreference", has_type(codes.SEND_P2P).alias("is_send"), "amount"],
        is_billable()
        & in_domain(codes.ON_US)
        & has_type(codes.SEND_P2P, codes.RECEIVE_P2P)
        & isnotnull("transactionreference"),
    )
    is_send = col("is_send")
    return (
        legs.groupBy("transactionreference")
        .agg(
            count_if(is_send).alias("sends"),
            count_if(~is_send).alias("receives"),
            total(cents("amount"), where=is_send).alias("sent"),
            total(cents("amount"), where=~is_send).alias("received"),
        )
        .selectExpr(
            "*",
            """CASE WHEN sends = 0 THEN 'no_send'
                    WHEN receives = 0 THEN 'no_receive'
                    WHEN sends > 1 OR receives > 1 THEN 'several'
                    WHEN sent <> received THEN 'amount_differs'
                    ELSE 'balanced' END AS outcome""",
        )
    )


def atm_reversal_matching(spark: SparkSession, source: SourceLocation) -> DataFrame:
    """Match ATM reversals to their originals, flagging orphaned, duplicate and partial reversals.

    The original is the latest transaction with the same reference and direction (cash-in or
    cash-out) created at or before the reversal.
    """
    is_reversal = has_type(codes.ATM_CASH_OUT_REVERSAL, codes.ATM_CASH_IN_REVERSAL)
    is_original = has_type(codes.ATM_CASH_OUT, codes.ATM_CASH_IN) & expr(
        f"transactionreference IS NOT NULL AND {CREATED} IS NOT NULL"
    )
    atm_txns = latest_versions(
        open_sources(spark, source)["txn_dim"],
        [
            "id",
            "transactionreference",
            CREATED,
            finite("amount").alias("amount"),
            is_reversal.alias("is_reversal"),
            has_type(codes.ATM_CASH_OUT, codes.ATM_CASH_OUT_REVERSAL).alias(
                "is_cash_out"
            ),
        ],
        is_billable() & (is_reversal | is_original),
        few=True,
    )
    matched_txns = with_window_columns(
        atm_txns,
        ["transactionreference", "is_cash_out"],
        [CREATED, "is_reversal", "id"],
        {
            "original": PreviousValue(
                f"if(is_reversal, NULL, struct(id, amount, {CREATED}))"
            ),
            "follows_reversal": PreviousValue("is_reversal"),
        },
    )
    return matched_txns.filter("is_reversal").select(
        expr("id AS reversal_key"),
        expr("original.id AS original_key"),
        seconds_between(f"original.{CREATED}", CREATED).alias("delay_seconds"),
        expr("""CASE WHEN original IS NULL THEN 'no_original'
                       WHEN follows_reversal THEN 'repeated'
                       WHEN amount = original.amount THEN 'full'
                       ELSE 'amount_differs' END AS outcome"""),
    )


def double_submission_suspects(
    spark: SparkSession, source: SourceLocation, within_seconds: int = 60
) -> DataFrame:
    """Find likely duplicate payments: same wallet, type and amount in quick succession."""
    match_keys = ["walletdetailsid", "txntype", "amount"]
    txns = open_sources(spark, source)["txn_dim"]
    is_payment = is_billable() & (finite("amount") > 0)
    payments = latest_versions(txns, ["id", CREATED, *match_keys], is_payment).dropna()
    window_columns = {"previous": PreviousValue(f"struct(id, {CREATED})")}
    return (
        with_window_columns(
            payments,
            match_keys,
            [CREATED, "id"],
            window_columns,
            HotKeys(txns, match_keys),
        )
        .select(
            expr("id AS txn_key"),
            expr("previous.id AS previous_key"),
            "walletdetailsid",
            "amount",
            seconds_between(f"previous.{CREATED}", CREATED).alias("gap_seconds"),
        )
        .filter(col("gap_seconds") <= within_seconds)
    )
