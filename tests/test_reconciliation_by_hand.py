"""Check each reconciliation on a small synthetic dataset with hand-computed results."""

from ledgermart import codes
from tests.by_hand import (
    DAY,
    JUNE,
    MINUTE,
    SECOND,
    BASE_TIME,
    assert_rows,
    created_after,
    records,
    time_columns,
)
from tests.comparison import final_plan
from tests.made_up import txn

BANK_PAYMENT_TYPE = codes.SEND_BANK_PAYMENT
DUPLICATE_WALLET_ROWS = records(
    "id walletid currentflag", ("1", "w", True), ("2", "w", True)
)


def test_fact_source_reconciliation(job):
    txns = [
        txn("doubled", walletdetailsid="w", amount=2.345),
        txn("single", amount=1.0),
    ]
    result = job(
        "fact_source_reconciliation", txn_dim=txns, wallet_dim=DUPLICATE_WALLET_ROWS
    )
    assert_rows(result, (BASE_TIME.date(), 2, 3.35, 3, 2, 5.70, 2.35))


def test_profit_overstatement_causes(job):
    # A single fee of 1 fans out across two lines, two wallet rows and two versions.
    txns = [txn(key, txndetailsid="t", walletdetailsid="w", amount=1.0) for key in "ab"]
    result = job(
        "profit_overstatement_causes", txn_dim=txns, wallet_dim=DUPLICATE_WALLET_ROWS
    )
    assert_rows(result, (JUNE, 1, 8, 4, 2, 1, 1))


def test_bank_payment_reconciliation(job, configure):
    configure({"spark.sql.maxMetadataStringLength": 1_000})
    attempts = [
        (1, "ok", 5.004, BASE_TIME),
        (1, "ok", 9.0),
        (2, "off", 6.0),
        (3, "stray", 1.0),
    ]
    attempts += [(4, "retried", 5.0), (5, "retried", 5.0), (5, "retried", 5.0)]
    result = job(
        "bank_payment_reconciliation",
        txn_dim=[
            txn(key, BANK_PAYMENT_TYPE, amount=5.0)
            for key in ("ok", "off", "retried", "unsent")
        ],
        bank_payment_txns=records(
            "banktxnid originaltransactionid amount loaddate", *attempts
        ),
    )
    assert_rows(
        result,
        ("ok", "ok", 5, 1, 5, "matched"),
        ("off", "off", 5, 1, 6, "amount_differs"),
        ("retried", "retried", 5, 2, 10, "several_attempts"),
        ("unsent", "unsent", 5, 0, None, "no_attempt"),
        ("stray", None, None, 1, 1, "no_txn"),
    )
    assert f"EqualTo(txntype,{BANK_PAYMENT_TYPE})" in final_plan(result)


def test_disbursement_reconciliation(job):
    payouts = [(1, "ok", 5.0), (2, "off", None), (3, "split", 2.0), (4, "split", 3.0)]
    payouts.append((5, "stray", 1.0))
    txn_keys = ("ok", "off", "split", "due")
    result = job(
        "disbursement_reconciliation",
        txn_dim=[txn(key, codes.SEND_SME_DEPOSIT, amount=5.0) for key in txn_keys],
        disbursement_txns=records(
            "disbursementtxnid wallettransactionreference amount", *payouts
        ),
    )
    assert_rows(
        result,
        ("off", 1, 1, 5, 0, "amount_differs"),
        ("split", 1, 2, 5, 5, "several"),
        ("due", 1, 0, 5, 0, "no_payout"),
        ("stray", 0, 1, 0, 1, "no_txn"),
    )


def test_p2p_leg_matching(job):
    amounts_by_status = {
        "balanced": ([5.0], [5.0]),
        "amount_differs": ([5.0], [4.0]),
        "several": ([5.0], [2.0, 3.0]),
        "no_send": ([], [1.0]),
        "no_receive": ([1.0, 1.0], []),
    }
    txns = [
        txn(
            f"{status}{txn_type}{i}",
            txn_type,
            transactionreference=status,
            amount=amount,
        )
        for status, sides in amounts_by_status.items()
        for txn_type, side in zip((codes.SEND_P2P, codes.RECEIVE_P2P), sides)
        for i, amount in enumerate(side)
    ]
    expected = (
        (status, *map(len, sides), *map(sum, sides), status)
        for status, sides in amounts_by_status.items()
    )
    assert_rows(job("p2p_leg_matching", txn_dim=txns), *expected)


def test_atm_reversal_matching(job):
    cash_out = codes.ATM_CASH_OUT
    reversal = codes.ATM_CASH_OUT_REVERSAL
    events = [
        (reversal, 9.0),
        (cash_out, 9.0),
        (reversal, 9.0),
        (reversal, 9.0),
        (cash_out, 9.0),
        (reversal, 4.0),
    ]
    txns = [
        txn(
            str(i),
            txn_type,
            transactionreference="r",
            amount=amount,
            **created_after(i * MINUTE),
        )
        for i, (txn_type, amount) in enumerate(events)
    ]
    assert_rows(
        job("atm_reversal_matching", txn_dim=txns),
        ("0", None, None, "no_original"),
        ("2", "1", 60, "full"),
        ("3", "1", 120, "repeated"),
        ("5", "4", 60, "amount_differs"),
    )


def test_double_submission_suspects(job):
    offset_seconds = {"a": 0, "b": 0, "c": 60, "d": 120.5}
    txns = [
        txn(key, walletdetailsid="w", amount=7.0, **created_after(offset * SECOND))
        for key, offset in offset_seconds.items()
    ]
    txns.append(txn("other amount", walletdetailsid="w", amount=8.0))
    result = job("double_submission_suspects", txn_dim=txns)
    assert_rows(result, ("b", "a", "w", 7, 0), ("c", "b", "w", 7, 60))


def test_interchange_settlement(job):
    entries = [
        (0, "DEBIT", 0.125),
        (0, "credit", 1.0),
        (0, " debit", 9.0),
        (1, "debit", 2.0),
    ]
    txns = [
        txn(
            str(i),
            transactiondomain=codes.OFF_US,
            **time_columns(committed=BASE_TIME + days * DAY),
        )
        | {"interchangeaction": action, "interchange_amount": amount}
        for i, (days, action, amount) in enumerate([*entries, (16, "credit", 3.0)])
    ]
    assert_rows(
        job("interchange_settlement", txn_dim=txns),
        (BASE_TIME.date(), 1, 1, 0.13, 1, 0.87, 0.87),
        (BASE_TIME.date() + DAY, 1, 0, 2, 0, -2, -1.13),
        (BASE_TIME.date() + 16 * DAY, 0, 1, 0, 3, 3, 3),
    )


def test_processing_cost_by_entity(job):
    prices = [
        (BANK_PAYMENT_TYPE, "old", 0.5, BASE_TIME - DAY, BASE_TIME),
        *[(BANK_PAYMENT_TYPE, "new", 0.25, BASE_TIME)] * 2,
    ]
    result = job(
        "processing_cost_by_entity",
        txn_dim=[
            txn(str(offset), BANK_PAYMENT_TYPE, **created_after(offset * DAY))
            for offset in (-2, 0, 1)
        ],
        processing_prices=records(
            "transactiontype entity price createdat endedat", *prices
        ),
    )
    assert_rows(
        result,
        (JUNE, BANK_PAYMENT_TYPE, False, None, None, 1, 0, 0),
        (JUNE, BANK_PAYMENT_TYPE, True, "old", None, 1, 0.5, 1),
        (JUNE, BANK_PAYMENT_TYPE, True, "new", None, 2, 0.5, 1),
    )


def test_reversed_payment_losses(job):
    flags = {"reversed": True, "unknown": None, "kept": False}
    attempts = [("reversed", "b", "1", "3"), ("reversed", None, "1.2", "N/A")]
    attempts.append(("kept", "b", "9", "9"))
    columns = "originaltransactionid bankpaymentid corepayfees platformfees"
    result = job(
        "reversed_payment_losses",
        txn_dim=[
            txn(key, BANK_PAYMENT_TYPE, isreversedflag=flag)
            for key, flag in flags.items()
        ],
        bank_payment_txns=records(columns, *attempts),
        bank_payments=records("bankpaymentid discount", ("b", "0.5")),
    )
    assert_rows(result, (JUNE, "reversed", 1, 1.5, 3), (JUNE, "unknown", 1, 0, 0))
