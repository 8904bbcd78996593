import re
from datetime import datetime, timedelta
from decimal import Decimal

import pytest

from ledgermart import codes
from ledgermart.history.current_records import (
    CURRENT_RECORDS_SQL,
    fact_from_current_records,
)
from ledgermart.jobs import JOBS
from ledgermart.operators.sizing import HOT_KEY_ROWS
from ledgermart.plain_sql import plain_sql
from ledgermart.plans.fact import FACT_SCHEMA, transaction_fact
from ledgermart.sources.catalog import open_sources
from ledgermart.sources.declarations import SOURCE_TABLES
from ledgermart.sources.transactions import CREATED
from tests.comparison import (
    assert_matches_fact,
    assert_matches_sql,
    assert_same_frames,
    assert_same_rows,
    final_plan,
)
from tests.made_up import txn, write_sources


def test_stored_fact_has_expected_schema_load_date_and_rows(odd, odd_fact):
    assert odd_fact.schema == FACT_SCHEMA
    assert odd_fact.select("loaddate").distinct().collect() == [
        (datetime(2025, 2, 1, 3),)
    ]
    assert_matches_fact(odd_fact, odd)


def test_hot_key_splitting_preserves_rows_and_ids(spark, odd, odd_fact, as_if_large):
    assert_same_frames(transaction_fact(open_sources(spark, odd)), odd_fact)


def test_versions_share_charges_and_duplicate_pairs_multiply_profit(spark, tmp_path):
    bill = {
        "txndetailsid": "bill",
        "transactiondomain": codes.OFF_US,
        "service_fees": 3.0,
    }
    versions = [
        txn("first", codes.BILL_PAYMENT, **bill),
        txn("second", codes.BILL_PAYMENT, **bill),
        txn("failed", codes.BILL_PAYMENT, **bill, transactionstatus=codes.FAILED),
        txn("bill", codes.BILL_PAYMENT, **bill | {"txndetailsid": None}),
    ]
    fact_df = transaction_fact(
        open_sources(spark, write_sources(tmp_path, txn_dim=versions))
    )
    amount_columns = [
        "total_cost_before_vat",
        "total_revenue_before_vat",
        "total_profit",
    ]
    # Two cost lines and two revenue lines fan out to four identical pairs, each with a 1.50 margin.
    totals = (Decimal("1.5"), Decimal("3"), Decimal("6"))
    expected = [
        ("first", *totals),
        ("second", *totals),
        ("failed", *totals),
        ("bill", 0, 0, 0),
    ]
    assert_same_rows(fact_df.select("txn_key", *amount_columns).collect(), expected)


@pytest.mark.parametrize("name", ["txn_dimension_keys", "employee_open_period_lookup"])
def test_employee_lookup_handles_skewed_mobile_numbers_and_wallets(
    spark, tmp_path, as_if_huge, name
):
    def make_ts(hours):
        return datetime(2024, 1, 1) + timedelta(hours=hours)

    wallet_numbers = [
        ("a", "crowded"),
        ("b", "crowded"),
        ("b", "m1"),
        ("c", "m1"),
        ("many", "crowded"),
    ]
    wallet_numbers += [("many", f"m{i}") for i in range(12)]
    source_dir = write_sources(
        tmp_path,
        txn_dim=[
            txn(
                f"{wallet}{i}",
                walletdetailsid=wallet,
                **{CREATED: make_ts(i) if i else None},
            )
            for wallet in ("a", "b", "c", "many", None)
            for i in range(0, 420, 7)
        ],
        wallet_dim=[
            {
                "id": f"w{i}",
                "walletid": wallet,
                "walletnumber": number,
                "currentflag": True,
            }
            for i, (wallet, number) in enumerate(wallet_numbers + wallet_numbers[:1])
        ],
        employee_dim=[
            {
                "id": f"e{i}",
                "employee_mobile": "crowded" if i >= 12 else f"m{i}",
                "employee_createdat_local": make_ts(i),
                "employee_deletedat_local": (
                    make_ts(i + 20 // (1 + i % 9) - 3) if i % 50 else None
                ),
            }
            for i in range(500)
        ],
    )
    assert_matches_sql(JOBS[name](spark, source_dir), source_dir, plain_sql(name))


def test_transaction_with_many_distinct_payouts_is_split_across_tasks(
    spark, tmp_path, as_if_huge, configure
):
    configure(
        {HOT_KEY_ROWS: 1_000, "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    fee = {"transactiontype": codes.SEND_SME_DEPOSIT, "transactiondomain": codes.ON_US}
    source_dir = write_sources(
        tmp_path,
        txn_dim=[
            txn("busy", codes.SEND_SME_DEPOSIT, txndetailsid="t"),
            txn("quiet", codes.SEND_SME_DEPOSIT),
            txn("t", txndetailsid=None),
        ],
        network_fees=[fee | {"amount": Decimal(1)}],
        disbursement_txns=[
            {
                "disbursementtxnid": i,
                "wallettransactionreference": "busy",
                "employeefees": str(i),
                "employeefeesdiscount": str(i % 10),
            }
            for i in range(600)
        ],
    )
    fact_df = transaction_fact(open_sources(spark, source_dir))
    assert (
        "_side_part" in final_plan(fact_df) and len(fact_df.collect()) == 600 * 10 + 2
    )
    assert_matches_fact(fact_df, source_dir)


def test_fact_from_current_records_excludes_history(spark, odd):
    assert_matches_fact(
        fact_from_current_records(spark, odd), odd, **CURRENT_RECORDS_SQL
    )


def test_plan_limits_scans_and_avoids_expensive_operators(spark, generated, configure):
    configure({"spark.sql.maxMetadataStringLength": 1_000})
    fact_df = transaction_fact(open_sources(spark, generated))
    plan = final_plan(fact_df)
    scans = re.findall(r"FileScan .*/(\w+)\.parquet", plan)
    expected = dict.fromkeys(SOURCE_TABLES, 1) | {"txn_dim": 3, "network_fees": 2}
    assert {name: scans.count(name) for name in SOURCE_TABLES} == expected
    assert len(re.findall(r"PushedFilters: \[.*In\(transactionstatus", plan)) == 2
    assert not re.search("CartesianProduct|NestedLoop|Python|SinglePartition", plan)
    assert_matches_fact(fact_df, generated)
