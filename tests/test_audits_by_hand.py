"""Test each audit and history job on small synthetic inputs with hand-computed results."""

from datetime import datetime
from decimal import Decimal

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
from tests.made_up import txn

CARD_FEE_TYPE = codes.CREATE_VCN_FEES
WALLET_COLUMNS = "id walletid currentflag validfrom profileid walletnumber"
PERIOD_COLUMNS = (
    "id employee_mobile clientid employee_createdat_local employee_deletedat_local"
)
FEE_COLUMNS = "transactiontype transactiondomain amount vat"
ONE, TWO = Decimal(1), Decimal(2)


def test_foreign_keys_and_relationships(job):
    tables = {
        "txn_dim": [
            txn("a", walletdetailsid="w"),
            txn("b", walletdetailsid="w"),
            txn("c"),
        ],
        "wallet_dim": records(
            "id walletid currentflag loaddate", ("k", "w", True, BASE_TIME), ("x",)
        ),
    }
    foreign_keys = job("fact_foreign_key_check", **tables).filter(
        "column_name = 'wallet_key'"
    )
    assert_rows(
        foreign_keys.drop("column_name"),
        ("present", 1, 0, 0, None),
        ("restored", 1, 2, 1, "k"),
    )
    relationships = job("fact_relationship_check", **tables).filter(
        "relationship IN ('wallets', 'txns')"
    )
    assert_rows(
        relationships,
        ("wallets", 2, 1, 1, 2, 0, 0, True),
        ("txns", 3, 3, 0, 1, 0, 0, True),
    )


def test_source_catalog_load(job):
    batches = records(
        "bankpaymentid loaddate",
        ("a", BASE_TIME),
        ("a", BASE_TIME),
        ("a",),
        ("a",),
        ("b",),
    )
    result = job("source_catalog_load", bank_payments=batches).filter("row_count > 0")
    assert_rows(result, ("bank_payments", "operational", 5, 2, BASE_TIME, 3))


def test_source_reference_check(job):
    wallet_ids = [None, "old", "once", "twice", "twice"]
    wallets = [
        ("1", "old", False),
        ("2", "once", True),
        ("3", "twice", True),
        ("4", "twice", True),
    ]
    result = job(
        "source_reference_check",
        txn_dim=[
            txn(str(i), walletdetailsid=wallet_id)
            for i, wallet_id in enumerate(wallet_ids)
        ],
        wallet_dim=records(WALLET_COLUMNS, *wallets),
    )
    assert_rows(
        result.filter("link_name = 'txn_wallet'"), ("txn_wallet", 5, 1, 1, 1, 2, 2)
    )


def test_source_key_profile(job):
    txns = [
        txn(str(i), walletdetailsid=wallet_id)
        for i, wallet_id in enumerate([*"zzba", None])
    ]
    result = job("source_key_profile", txn_dim=txns).filter(
        "column_name = 'walletdetailsid'"
    )
    ranked_keys = [(1, "z", 2, 0.4), (2, "a", 1, 0.2), (3, "b", 1, 0.2)]
    assert_rows(result.drop("column_name"), *((*row, 1, 3, 1) for row in ranked_keys))


def test_source_arrival_lag(job):
    timestamps = time_columns(modified=BASE_TIME + 180 * MINUTE)
    lags = [SECOND, 5 * MINUTE, DAY]
    txns = [txn(str(lag), loaddate=BASE_TIME + lag, **timestamps) for lag in lags] + [
        txn("undated")
    ]
    assert_rows(
        job("source_arrival_lag", txn_dim=txns), ("txn_dim", 3, 1, 5, 1440, 1440, 1440)
    )


def test_fanout_cause_audit(job):
    result = job(
        "fanout_cause_audit",
        txn_dim=[txn("a"), txn("a2", txndetailsid="a"), txn("b"), txn("plain")],
        disbursement_txns=records(
            "wallettransactionreference", ("b",), ("b",), ("plain",)
        ),
    )
    assert_rows(
        result,
        ("a", 2, 0, 0, 0, 0, 0),
        ("a2", 2, 0, 0, 0, 0, 0),
        ("b", 1, 0, 0, 0, 0, 2),
    )


def test_client_json_audit(job):
    outcomes = {
        None: "absent",
        "{": "invalid",
        "[7]": "not_object",
        '{"clientID":7}': "no_key",
        '{"clientId":{"a":1,"a":2}}': "unusable",
        '{"clientId":7.0}': "unknown",
        '{"clientId":7}': "matched",
    }
    txns = [txn(outcome, clientdetails=text) for text, outcome in outcomes.items()]
    result = job(
        "client_json_audit",
        txn_dim=txns,
        client_dim=records("clientid", ("7",), ("7",)),
    )
    assert_rows(
        result,
        *(
            (CARD_FEE_TYPE, outcome, 1, text and len(text))
            for text, outcome in outcomes.items()
        )
    )


def test_fee_text_quarantine(job):
    batches = records(
        "bankpaymentid discount vat",
        ("a", "1,5", " 1e0 "),
        ("a", "1,5"),
        ("b", "2", ""),
    )
    result = job("fee_text_quarantine", bank_payments=batches).drop("table_name")
    assert_rows(result, ("a", "discount", "1,5", 2), ("b", "vat", "", 1))


def test_calendar_gaps(job):
    result = job(
        "calendar_gaps",
        txn_dim=[
            txn(
                "a",
                **time_columns(
                    modified=BASE_TIME + 59 * SECOND, committed=BASE_TIME + DAY + MINUTE
                )
            )
        ],
        date_dim=records("full_date", (BASE_TIME.date(),)),
        time_dim=records("full_time", ("10:30:00",), ("10:31:59",)),
    )
    assert_rows(
        result,
        ("date_dim", "commit", "2024-06-16", 1),
        ("time_dim", "commit", "10:31:00", 1),
    )


def test_fee_schedule_gaps(job):
    cases = {
        codes.RECEIVE_P2P: ([], 0, "missing"),
        codes.ATM_CASH_IN: ([(ONE, ONE), (TWO, None)], 2, "conflicting"),
        codes.ATM_CASH_OUT: ([(ONE, None)] * 2, 1, "incomplete"),
        codes.RECEIVE_DEPOSIT: ([(ONE, ONE)] * 2, 1, "repeated"),
        codes.SEND_SME_DEPOSIT: ([(ONE, ONE)], 1, "ok"),
    }
    fees = [
        (txn_type, codes.ON_US, *fee)
        for txn_type, (fee_rows, *_) in cases.items()
        for fee in fee_rows
    ]
    txns = [txn(txn_type, txn_type) for txn_type in (*cases, CARD_FEE_TYPE)]
    result = job(
        "fee_schedule_gaps", txn_dim=txns, network_fees=records(FEE_COLUMNS, *fees)
    )
    expected = (
        (txn_type, 1, len(fee_rows), *rest)
        for txn_type, (fee_rows, *rest) in cases.items()
    )
    assert_rows(result.drop("transactiondomain"), *expected)


def test_rule_coverage(job):
    txns = [
        txn("card"),
        txn("bill", codes.TOP_UP),
        txn("failed", transactionstatus=codes.FAILED),
    ]
    txns += [txn("untyped", None, amount=1.005), txn("unscheduled", codes.RECEIVE_P2P)]
    assert_rows(
        job("rule_coverage", txn_dim=txns),
        (CARD_FEE_TYPE, 1, 0, 1, 0, 0),
        (codes.TOP_UP, 1, 1, 1, 0, 0),
        (None, 1, 0, 0, 1, 1.01),
        (codes.RECEIVE_P2P, 1, 0, 0, 1, 0),
    )


def test_vat_multiplier_audit(job):
    columns = "disbursementtxnid loaddate employeefees transactionfees employeefeesvat"
    disbursements = records(
        columns,
        (1, BASE_TIME, "10", "20", "1.5"),
        (1, BASE_TIME - DAY, "99"),
        (2, None, "4"),
    )
    result = job("vat_multiplier_audit", disbursement_txns=disbursements)
    assert_rows(result, (JUNE, 1, 1, 30 * 2.5, 15 + 20, 40), (None, 2, 1, 8, 4, 4))


def test_late_rows_skipped(job):
    load_times = {
        "loaded": (15, 11),
        "behind": (15, 15),
        "after": (15, 16),
        "after idling": (20, 13),
    }
    txns = [
        txn(key, loaddate=datetime(2024, 6, *day_hour))
        for key, day_hour in load_times.items()
    ]
    txns.append(txn("blank"))
    watermark = datetime(2024, 6, 15, 15)
    result = job("late_rows_skipped", txn_dim=txns).drop("amount")
    assert_rows(
        result,
        ("behind", watermark, "behind_mark", watermark),
        ("blank", None, "no_loaddate", None),
    )


def test_audit_sample(job):
    txns = [txn(str(i)) for i in range(50)] + [txn("rare", None)]
    result = job("audit_sample", txn_dim=txns).drop("txn_key", "amount")
    assert_rows(result, *[(JUNE, CARD_FEE_TYPE, 50, 2)] * 25, (JUNE, None, 1, 1))


def test_latest_versions_and_transitions(job):
    txns = [
        txn("z", txndetailsid="t", transactionstatus=None, loaddate=BASE_TIME),
        txn("a", txndetailsid="t", **time_columns(modified=BASE_TIME)),
        txn("b", txndetailsid="t", **time_columns(modified=BASE_TIME + MINUTE)),
        txn("c", txndetailsid="t", **time_columns(modified=BASE_TIME + MINUTE)),
        txn("alone", txndetailsid=None),
    ]
    latest = job("txn_latest_version", txn_dim=txns).select(
        "txn_key", "versions", "first_loaddate"
    )
    assert_rows(latest, ("c", 4, BASE_TIME), ("alone", 1, None))
    transitions = job("status_transitions", txn_dim=txns).drop("txntype")
    assert_rows(
        transitions,
        (None, codes.POSTED, 1, None, None),
        (codes.POSTED, codes.POSTED, 2, 30, 60),
    )


def test_wallet_as_of_lookup_and_history_repair(job):
    versions = [("1", "w", None, None, "x"), ("2", "w", False, BASE_TIME, "a")]
    wallets = records(WALLET_COLUMNS, *versions, ("3", "w", True, BASE_TIME + DAY, "b"))
    txns = [
        txn(str(days), walletdetailsid="w", **created_after(days * DAY))
        for days in (-1, 0, 1)
    ]
    assert_rows(
        job("wallet_as_of_lookup", txn_dim=txns, wallet_dim=wallets),
        ("-1", None, None, "3", "b", False),
        ("0", "2", "a", "3", "b", True),
        ("1", "3", "b", "3", "b", False),
    )
    assert_rows(
        job("wallet_history_repair", wallet_dim=wallets),
        ("1", "w", 1, None, BASE_TIME, False, True),
        ("2", "w", 2, BASE_TIME, BASE_TIME + DAY, False, False),
        ("3", "w", 3, BASE_TIME + DAY, None, True, False),
    )


def test_employment_period_lookup_and_overlaps(job):
    periods = records(
        PERIOD_COLUMNS,
        ("ended", "m", "a", BASE_TIME - DAY, BASE_TIME),
        ("open", "m", "b", BASE_TIME),
    )
    txns = [
        txn(str(days), walletdetailsid="w", **created_after(days * DAY))
        for days in (-2, 0, 1)
    ]
    wallets = records(WALLET_COLUMNS, ("k", "w", True, None, None, "m"))
    matches = job(
        "employee_open_period_lookup",
        txn_dim=txns,
        wallet_dim=wallets,
        employee_dim=periods,
    )
    assert_rows(matches, ("0", "open", "b", 2, False), ("1", "open", "b", 1, True))
    overlaps = job("employment_overlaps", employee_dim=periods)
    assert_rows(overlaps, ("ended", "open", "m", BASE_TIME, BASE_TIME, False))


def test_counts_overlaps_for_adjacent_duplicate_and_open_ended_periods(
    job, at_any_size
):
    periods = records(
        "id employee_mobile employee_createdat_local employee_deletedat_local",
        ("first", "1", BASE_TIME, BASE_TIME + DAY),
        ("twin", "1", BASE_TIME, BASE_TIME + DAY),
        ("touching", "1", BASE_TIME + DAY),
        ("instant", "1", BASE_TIME + 2 * DAY, BASE_TIME + 2 * DAY),
        ("inverted", "1", BASE_TIME + DAY, BASE_TIME),
        ("unstarted", "1", None, BASE_TIME),
        ("alone", "2", BASE_TIME),
        ("unnumbered", None, BASE_TIME),
    )
    assert_rows(
        job("employment_overlap_counts", employee_dim=periods),
        ("first", "1", 2),
        ("twin", "1", 2),
        ("touching", "1", 3),
        ("instant", "1", 1),
        ("inverted", "1", None),
        ("unstarted", "1", None),
        ("alone", "2", 0),
        ("unnumbered", None, None),
    )
