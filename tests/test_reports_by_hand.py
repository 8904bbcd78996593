"""Check each report on a small synthetic dataset with hand-computed results."""

from datetime import date
from decimal import Decimal
from functools import partial

import pytest

from ledgermart import codes
from ledgermart.jobs import JOBS
from ledgermart.plans.fact import transaction_fact
from ledgermart.sources.catalog import open_sources
from ledgermart.storage.scratch import checkpoint
from tests.by_hand import (
    DAY,
    JULY,
    JUNE,
    MINUTE,
    SECOND,
    BASE_TIME,
    assert_rows,
    created_after,
    records,
    time_columns,
)
from tests.made_up import txn, write_sources

CARD = codes.CREATE_VCN_FEES
LATER = BASE_TIME + 16 * DAY


@pytest.fixture(scope="module")
def report(spark, tmp_path_factory):
    """Return a report runner over two June card fees (10 and 4) and a 1 July transfer costing 2."""

    def txn_factory(party_id, timestamp):
        client_json = f'{{"clientId": "{party_id}"}}'
        timestamps = time_columns(created=timestamp, committed=timestamp)
        return partial(
            txn, walletdetailsid=party_id, clientdetails=client_json, **timestamps
        )

    debit_fields = {"interchangeaction": "debit", "interchange_amount": 0.0}
    folder = write_sources(
        tmp_path_factory.mktemp("books"),
        txn_dim=[
            txn_factory("a", BASE_TIME)("ten", amount=10.0),
            txn_factory("b", BASE_TIME)("four", amount=4.0),
            txn_factory("a", LATER)("transfer", codes.RECEIVE_P2P, **debit_fields),
        ],
        network_fees=records(
            "transactiontype transactiondomain amount vat",
            (codes.RECEIVE_P2P, codes.ON_US, Decimal(2), Decimal("1.5")),
        ),
        wallet_dim=records(
            "id walletid currentflag walletnumber profileid partnerid",
            ("A", "a", True, "m", "p", "partner"),
            ("B", "b", True),
        ),
        profile_dim=records(
            "id walletprofileid partnerid profile_name", ("P", "p", "partner", "gold")
        ),
        client_dim=records(
            "id clientid currentflag industry",
            ("CA", "a", True, "farming"),
            ("CB", "b", True),
        ),
        employee_dim=records(
            "id employee_mobile employee_createdat_local employee_deletedat_local",
            ("E", "m", BASE_TIME, BASE_TIME),
        ),
        date_dim=records("date_id full_date", (1, BASE_TIME.date()), (2, LATER.date())),
    )
    fact_df = checkpoint(transaction_fact(open_sources(spark, folder)))
    return lambda name: JOBS[name](spark, folder, fact=fact_df)


def test_daily_profit_by_type(report):
    assert_rows(
        report("daily_profit_by_type"),
        (BASE_TIME.date(), CARD, 2, 2, 14, 0, 14, 0, 1),
        (JULY, codes.RECEIVE_P2P, 1, 1, 0, 2, -2, 1, None),
    )


def test_rolling_profit_trend(report):
    first_week = [(14, 14, 14, None), *[(0, 14, 14, None)] * 6]
    daily_metrics = [
        *first_week,
        (0, 0, 14, -14),
        *[(0, 0, 14, 0)] * 8,
        (-2, -2, 12, -2),
    ]
    expected = (
        (codes.ON_US, BASE_TIME.date() + i * DAY, *metrics)
        for i, metrics in enumerate(daily_metrics)
    )
    assert_rows(report("rolling_profit_trend"), *expected)


def test_partner_profile_rollup(report):
    april = date(2024, 4, 1)
    assert_rows(
        report("partner_profile_rollup"),
        (0, None, None, None, 3, 2, 14, 12),
        (1, "partner", None, None, 2, 1, 10, 8),
        (2, "partner", "gold", None, 2, 1, 10, 8),
        (3, "partner", "gold", april, 1, 1, 10, 10),
        (3, "partner", "gold", JULY, 1, 1, 0, -2),
        (1, None, None, None, 1, 1, 4, 4),
        (2, None, None, None, 1, 1, 4, 4),
        (3, None, None, april, 1, 1, 4, 4),
    )


def test_top_wallets_by_profit(report):
    assert_rows(
        report("top_wallets_by_profit"),
        (JUNE, "top", 1, "A", "a", 1, 10),
        (JUNE, "top", 2, "B", "b", 1, 4),
        (JUNE, "bottom", 1, "B", "b", 1, 4),
        (JUNE, "bottom", 2, "A", "a", 1, 10),
        *((JULY, side, 1, "A", "a", 1, -2) for side in ("top", "bottom")),
    )


def test_monthly_vat_statement(report):
    assert_rows(
        report("monthly_vat_statement"), (JUNE, 0, 0, 0, 0, 0), (JULY, 0, 1, -1, -1, 0)
    )


def test_client_monthly_profit(report):
    assert_rows(
        report("client_monthly_profit").drop("clientname"),
        ("CA", JUNE, "a", 1, 1, 10, 0, 10, 1),
        ("CB", JUNE, "b", 1, 1, 4, 0, 4, 2),
        ("CA", JULY, "a", 1, 1, 0, 2, -2, 1),
    )


def test_employee_activity_share(report):
    result = report("employee_activity_share")
    assert_rows(result, ("farming", 2, 1, 1, 0.5, 10, 10), (None, 1, 0, 0, 0, 4, 0))


def test_weekday_hour_load(job):
    result = job(
        "weekday_hour_load",
        txn_dim=[txn("a"), txn("b", **time_columns(modified=BASE_TIME + MINUTE))],
        date_dim=records("full_date weekday_no", (BASE_TIME.date(), 6)),
        time_dim=records("full_time hour_no", ("10:30:00", 10)),
    )
    assert_rows(
        result,
        ("created", 6, 10, 2, 1),
        ("modified", 6, None, 1, 0.5),
        ("modified", None, None, 1, 0.5),
        ("commit", None, None, 2, 1),
    )


def test_commit_latency_percentiles(job):
    txns = [
        txn(str(latency), **time_columns(committed=BASE_TIME + latency * SECOND))
        for latency in (-1, *range(1, 21))
    ]
    result = job("commit_latency_percentiles", txn_dim=txns)
    assert_rows(result, (CARD, codes.ON_US, 20, 1, 10e6, 19e6, 20e6, 20e6))


def test_wallet_cohort_retention(job):
    activity = [("a", 0), ("a", 1), ("b", 0), ("a", 60), ("c", 30)]
    txns = [
        txn(f"{wallet}{day}", walletdetailsid=wallet, **created_after(day * DAY))
        for wallet, day in activity
    ]
    result = job("wallet_cohort_retention", txn_dim=txns)
    assert_rows(result, (JUNE, 0, 2, 2, 1), (JUNE, 2, 1, 2, 0.5), (JULY, 0, 1, 1, 1))


def test_wallet_month_to_date(job):
    txns = [
        txn("a", walletdetailsid="w", amount=1.005, service_fees=0.5),
        txn("b", walletdetailsid="w", amount=-3.0),
        txn("c", walletdetailsid="w", amount=7.0, **time_columns(created=LATER)),
    ]
    result = job("wallet_month_to_date", txn_dim=txns).drop("walletdetailsid")
    assert_rows(
        result,
        ("a", JUNE, 1, 1.01, 0.5),
        ("b", JUNE, 2, -1.99, 0.5),
        ("c", JULY, 1, 7, 0),
    )


def test_wallet_velocity_alerts(job):
    offset_minutes = [0, 10, 20, 30, 40, 59, 60, 60, 200]
    txns = [
        txn(str(i), walletdetailsid="w", **created_after(offset * MINUTE))
        for i, offset in enumerate(offset_minutes)
    ]
    result = job("wallet_velocity_alerts", txn_dim=txns)
    assert_rows(result, ("w", BASE_TIME.date(), 7, BASE_TIME + 60 * MINUTE, 3))
