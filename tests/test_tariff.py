"""Test the tariff rules against hand-calculated expected values."""

import math
from collections import defaultdict
from datetime import datetime
from decimal import Decimal

import pytest

from ledgermart import codes
from ledgermart.plans.charge_inputs import PAYOUTS
from ledgermart.plans.clock import DEFAULT_CLOCK
from ledgermart.plans.fact import transaction_fact
from ledgermart.plans.routing import ChargeRule, charge_lines
from ledgermart.plans.tariff import REVENUE, TARIFF
from ledgermart.sources.catalog import open_sources
from ledgermart.sources.transactions import CREATED
from tests.comparison import assert_same_rows
from tests.made_up import txn, write_sources

OFF_US = {"transactiondomain": codes.OFF_US}
DEBIT = {"interchangeaction": "DeBiT", "interchange_amount": 1.005}
CREDIT = {"interchangeaction": "CREDIT", "interchange_amount": 0.125}
FEES = {"hasservicefees": True, "service_fees": 3.0}
NULL, ZERO = (None, None), (0.0, 0.0)


def flat(amount):
    return amount, amount


# Each case is (transaction, cost lines, revenue lines); each line is (before VAT, after VAT).
CASES = [
    (txn("fee alone has no VAT", codes.RECEIVE_P2P), [flat(0.13)], []),
    (
        txn("debit adds interchange and VAT", codes.RECEIVE_P2P, **DEBIT),
        [(1.14, 1.15)],
        [],
    ),
    (txn("debit of nothing", codes.RECEIVE_P2P, interchangeaction="debit"), [NULL], []),
    (
        txn("padded action", codes.RECEIVE_P2P, interchangeaction="debit "),
        [flat(0.13)],
        [],
    ),
    (txn("no scheduled fee", codes.RECEIVE_P2P, **OFF_US), [], []),
    (txn("conflicting fees", codes.RECEIVE_DEPOSIT), [flat(1.0), flat(2.0)], []),
    (txn("failed", codes.RECEIVE_P2P, transactionstatus=codes.FAILED), [], []),
    (
        txn("advice", transactionstatus=codes.PENDING_ADVICE, amount=7.0),
        [],
        [flat(7.0)],
    ),
    (txn("unknown type", "TransactionTypes_BALANCE_INQUIRY", **FEES), [], []),
    (
        txn("bill off us", codes.BILL_PAYMENT, **OFF_US, **FEES),
        [flat(1.5)],
        [flat(3.0)],
    ),
    (txn("top-up on us", codes.TOP_UP), [ZERO], [NULL]),
    (
        txn("top-up of NaN", codes.TOP_UP, **OFF_US, service_fees=math.nan),
        [NULL],
        [NULL],
    ),
    (
        txn("ATM credit", codes.ATM_CASH_IN_REVERSAL, **CREDIT, **FEES),
        [],
        [flat(3.125)],
    ),
    (txn("ATM without flag", codes.ATM_CASH_OUT, **CREDIT), [], [ZERO]),
    (
        txn("ATM without fee", codes.ATM_CASH_OUT, **CREDIT, hasservicefees=True),
        [],
        [NULL],
    ),
    (txn("transfer off us", codes.SEND_P2P, **CREDIT, **OFF_US), [], [flat(0.125)]),
    (txn("transfer on us", codes.SEND_P2P, **CREDIT), [], [ZERO]),
    (txn("subscription", codes.SEND_SME_SUBSCRIPTION_PAYMENT), [], [ZERO]),
    (
        txn("maybe reversed", codes.SEND_SME_SUBSCRIPTION_PAYMENT, isreversedflag=None),
        [],
        [],
    ),
    (txn("advance", codes.SEND_REDEEM_SME_INADVANCE_DEPOSIT, **FEES), [], [flat(3.0)]),
    (
        txn("free advance", codes.SEND_REDEEM_SME_INADVANCE_DEPOSIT, service_fees=3.0),
        [],
        [ZERO],
    ),
    (txn("paid", codes.SEND_BANK_PAYMENT), [flat(2.5)], [(10.0, 11.4)]),
    (txn("reversed", codes.SEND_BANK_PAYMENT, isreversedflag=True), [flat(2.0)], []),
    (txn("no attempt", codes.SEND_BANK_PAYMENT), [ZERO], [ZERO]),
    (
        txn("two prices", codes.SEND_BANK_PAYMENT, **{CREATED: DEFAULT_CLOCK}),
        [ZERO] * 2,
        [ZERO],
    ),
    (txn("deposit", codes.SEND_SME_DEPOSIT), [(2.75, 3.03)], [(5.0, 11.4)]),
    (txn("unscheduled deposit", codes.SEND_SME_DEPOSIT, **OFF_US), [NULL], [ZERO]),
    (txn("payroll", codes.SEND_SME_PAYROLL_DEPOSIT), [], [(4.0, 8.0)] * 2),
]


def make_network_fee(txn_type, amount):
    fee = {"amount": Decimal(amount), "vat": Decimal("1.14")}
    return {"transactiontype": txn_type, "transactiondomain": codes.ON_US, **fee}


def make_processing_price(entity, month):
    created_at = datetime(2024, month, 1)
    return {
        "transactiontype": codes.SEND_BANK_PAYMENT,
        "entity": entity,
        "createdat": created_at,
    }


def make_payout(reference, **fees):
    return {"disbursementtxnid": 1, "wallettransactionreference": reference, **fees}


@pytest.fixture(scope="module")
def sources(spark, tmp_path_factory):
    attempt = {"banktxnid": 1, "corepayfees": "2", "platformfees": "1e1"}
    batched_attempt = {
        **attempt,
        "originaltransactionid": "paid",
        "bankpaymentid": "batch",
    }
    vat_multipliers = {"employeefeesvat": "1.14", "transactionfeesvat": "1.14"}
    discounts = {"employeefeesdiscount": "0.5", "transactionfeesdiscount": "0.25"}
    source_dir = write_sources(
        tmp_path_factory.mktemp("tariff"),
        txn_dim=[row for row, _, _ in CASES],
        network_fees=[
            *[make_network_fee(codes.RECEIVE_P2P, "0.125")] * 2,
            make_network_fee(codes.RECEIVE_DEPOSIT, "1"),
            make_network_fee(codes.RECEIVE_DEPOSIT, "2"),
            make_network_fee(codes.SEND_SME_DEPOSIT, "2"),
        ],
        processing_prices=[
            make_processing_price("first", 1),
            make_processing_price("first", 2),
            make_processing_price("second", 12),
        ],
        bank_payment_txns=[
            batched_attempt,
            {**batched_attempt, "corepayfees": "2.000"},
            {**attempt, "originaltransactionid": "reversed"},
        ],
        bank_payments=[{"bankpaymentid": "batch", "discount": "0.5", "vat": "1.14"}]
        * 2,
        disbursement_txns=[
            make_payout(
                "deposit",
                employeefees="2",
                transactionfees="3",
                **vat_multipliers,
                **discounts
            ),
            # Payroll treats a missing fee as distinct from 0, so these rows produce two lines.
            make_payout("payroll", transactionfees="4"),
            make_payout("payroll", transactionfees="4", employeefees="N/A"),
            make_payout("payroll", transactionfees="4", employeefees="0"),
        ],
    )
    return open_sources(spark, source_dir)


@pytest.fixture(scope="module")
def lines(sources):
    lines_by_key = defaultdict(list)
    for line in charge_lines(sources, TARIFF, DEFAULT_CLOCK).collect():
        lines_by_key[line.txn_key, line.ledger].append(
            (line.before_vat, line.after_vat)
        )
    return lines_by_key


@pytest.mark.parametrize(
    "row, cost, revenue", CASES, ids=[row["id"] for row, _, _ in CASES]
)
def test_charge_lines_match_expected_cost_and_revenue(lines, row, cost, revenue):
    assert_same_rows(lines[row["id"], "cost"], cost)
    assert_same_rows(lines[row["id"], "revenue"], revenue)


def test_transaction_fact_applies_custom_charge_rule(sources):
    txn_types = ("TransactionTypes_BALANCE_INQUIRY",)
    rule = ChargeRule(
        "inquiries", REVENUE, txn_types, "service_fees", "service_fees * 1.14"
    )
    fact_df = transaction_fact(sources, rules=[*TARIFF, rule])
    row = fact_df.filter("txn_key = 'unknown type'").first()
    assert (row.total_profit, row.total_revenue_after_vat) == (
        Decimal("3"),
        Decimal("3.42"),
    )


def test_rejects_invalid_charge_rules(sources):
    with pytest.raises(ValueError, match="no such revenue measures"):
        ChargeRule(
            "misspelt", REVENUE, (codes.TOP_UP,), "1", measures={"bank_fee": "1"}
        )
    conflicting_rule = ChargeRule(
        "torn", REVENUE, (codes.SEND_BANK_PAYMENT,), "1", details=PAYOUTS
    )
    with pytest.raises(ValueError, match="same details"):
        charge_lines(sources, [*TARIFF, conflicting_rule], DEFAULT_CLOCK)
