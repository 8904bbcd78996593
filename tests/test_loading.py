"""Loads and restatements of the stored fact table."""

from datetime import date, datetime, timedelta
from functools import partial

import pytest
from pyspark.sql.functions import col, expr

from ledgermart import codes
from ledgermart.loading import restatements
from ledgermart.loading.profit_summary import update_profit_summary
from ledgermart.loading.run_log import RunLog
from ledgermart.loading.runs import SOURCE_WATERMARK, run_load, run_lookback_load
from ledgermart.loading.target import FactTable
from ledgermart.loading.views import daily_totals, publish_fact_view
from ledgermart.operators.constraints import ConstraintError
from ledgermart.plain_sql import plain_sql
from ledgermart.plans.clock import DEFAULT_CLOCK, get_load_timestamp
from ledgermart.quality.fact_integrity import require_foreign_keys
from ledgermart.quality.values import report_unreadable_fees
from ledgermart.sources.catalog import open_sources
from ledgermart.sources.transactions import CREATED
from tests.comparison import (
    assert_matches_fact,
    assert_matches_sql,
    assert_same_frames,
    assert_same_rows,
    final_plan,
    run_sql,
)
from tests.made_up import txn, write_sources

NOON = datetime(2024, 7, 1, 12)
HOUR = timedelta(hours=1)
NEXT_DAY = DEFAULT_CLOCK + timedelta(days=1)
RESTATED_FILTER = f"loaddate = TIMESTAMP_NTZ '{get_load_timestamp(NEXT_DAY)}'"


@pytest.fixture
def target(spark, tmp_path):
    return FactTable(spark, f"{tmp_path}/fact")


@pytest.fixture(scope="module")
def two_days(spark, tmp_path_factory):
    """Return source snapshots for a run at noon and for the next day's run."""
    unchanged_txn = txn("kept", amount=1.0, loaddate=NOON - 100 * HOUR)
    first_version = txn(
        "first version", txndetailsid="twice", amount=2.0, loaddate=NOON - 100 * HOUR
    )
    day1_txns = [
        unchanged_txn,
        first_version,
        txn("reloaded", amount=4.0, loaddate=NOON),
    ]
    day2_txns = [
        unchanged_txn,
        first_version,
        txn(
            "second version", txndetailsid="twice", amount=2.0, loaddate=NOON + 4 * HOUR
        ),
        txn("reloaded", amount=8.0, loaddate=NOON + 4 * HOUR),
        txn("on the mark", amount=16.0, loaddate=NOON + 3 * HOUR),
        txn("undated", amount=32.0),
    ]
    folders = (
        write_sources(tmp_path_factory.mktemp("day"), txn_dim=txns)
        for txns in (day1_txns, day2_txns)
    )
    return [open_sources(spark, folder) for folder in folders]


def read_profits(target):
    return {row.txn_key: row.total_profit for row in target.read().collect()}


def sources_as_of(sources, as_of, *tables):
    predicate = f"loaddate <= TIMESTAMP_NTZ '{as_of}'"
    return sources.replacing(
        **{name: sources[name].filter(predicate) for name in tables}
    )


def test_incremental_load_reads_only_rows_after_watermark(
    spark, tmp_path, target, two_days
):
    log = RunLog(spark, f"{tmp_path}/runs")
    next_run_time = NOON + 24 * HOUR
    for sources, run_time in (
        (two_days[0], NOON),
        (two_days[1], next_run_time),
        (two_days[1], next_run_time),
    ):
        log.record(run_load(target, sources, run_time), target)
    assert read_profits(target) == {
        "kept": 1,
        "first version": 2,
        "second version": 4,
        "reloaded": 8,
    }
    assert target.head.version == 2
    assert sorted(log.read().collect()) == [
        (1, NOON, "create", None, 3, 3, 0, 3, 7),
        (2, next_run_time, "incremental", NOON + 3 * HOUR, 2, 2, 1, 4, 15),
        (3, next_run_time, "incremental", next_run_time + 3 * HOUR, 0, 0, 0, 4, 15),
    ]


def test_restatement_does_not_advance_watermark(target, two_days):
    run_load(target, two_days[0], NOON)
    unchanged_df = two_days[1]["txn_dim"].filter("id = 'kept'")
    restatements.reload_transactions(
        target, two_days[1], unchanged_df, NOON + 10 * HOUR
    )
    assert run_load(target, two_days[1], NOON + 24 * HOUR).mark == get_load_timestamp(
        NOON
    )
    assert read_profits(target)[
        "reloaded"
    ] == 8 and target.mark() == get_load_timestamp(NOON + 24 * HOUR)


def test_interrupted_load_does_not_commit_and_restart_skips_no_rows(
    spark, target, two_days
):
    def interrupt_load(_written_df):
        raise InterruptedError

    first_run = run_lookback_load(target, two_days[0], NOON)
    with pytest.raises(InterruptedError):
        run_lookback_load(
            FactTable(spark, target.path, checks=[interrupt_load]),
            two_days[1],
            DEFAULT_CLOCK,
        )
    reopened_table = FactTable(spark, target.path)
    assert reopened_table.head == first_run.commit and reopened_table.unused_folders(1)

    assert run_lookback_load(reopened_table, two_days[1], DEFAULT_CLOCK).mark == NOON
    assert reopened_table.note(SOURCE_WATERMARK) == (NOON + 4 * HOUR).isoformat()
    version_profits = {"first version": 4, "second version": 4}
    other_profits = {"kept": 1, "reloaded": 8, "on the mark": 16, "undated": 32}
    assert (
        read_profits(reopened_table) == version_profits | other_profits
        and reopened_table.read().count() == 6
    )
    assert reopened_table.read().filter(
        "txn_key = 'kept'"
    ).first().loaddate == get_load_timestamp(NOON)


def test_future_dated_row_does_not_advance_watermark_or_cause_skipped_rows(
    spark, tmp_path, target
):
    day1_txns = [
        txn("today", loaddate=NOON - HOUR),
        txn("future", loaddate=datetime(2099, 1, 1)),
    ]
    day2_txns = [*day1_txns, txn("tomorrow", loaddate=NOON + 20 * HOUR)]
    for day, txns in enumerate([day1_txns, day2_txns]):
        sources = open_sources(
            spark, write_sources(tmp_path / f"day{day}", txn_dim=txns)
        )
        run = run_lookback_load(target, sources, NOON + 24 * day * HOUR)
        assert datetime.fromisoformat(target.note(SOURCE_WATERMARK)) <= run.clock
    assert read_profits(target).keys() == {"today", "tomorrow"}


def test_incremental_watermark_and_run_log_do_not_scan_fact_table(
    spark, tmp_path, target, two_days, monkeypatch
):
    log = RunLog(spark, f"{tmp_path}/runs")
    log.record(run_load(target, two_days[0], NOON), target)
    undated_df = two_days[1]["txn_dim"].filter("id = 'undated'")
    restatements.reload_transactions(target, two_days[1], undated_df, NOON)
    monkeypatch.setattr(target, "read", pytest.fail)
    log.record(run_load(target, two_days[1], NOON + 24 * HOUR), target)
    assert max(log.read().collect())[-2:] == (5, 15 + 32)


def test_incremental_load_validates_fees_only_for_current_batch(
    spark, tmp_path, target, as_if_large
):
    def make_payment(key, fee, loaddate):
        attempt = {
            "banktxnid": len(key),
            "originaltransactionid": key,
            "platformfees": fee,
        }
        return txn(key, codes.SEND_BANK_PAYMENT, loaddate=loaddate), attempt

    txns, attempts = zip(
        make_payment("older", "N/A", None), make_payment("new", "1,5", NOON)
    )
    sources = open_sources(
        spark, write_sources(tmp_path, txn_dim=txns, bank_payment_txns=attempts)
    )
    run_load(target, sources.replacing(txn_dim=sources["txn_dim"].limit(0)), NOON)
    strict_fee_check = partial(
        report_unreadable_fees, output_dir=f"{tmp_path}/fees", strict=True
    )
    with pytest.raises(ValueError, match="^1 fee values"):
        run_load(target, sources, NOON, inspect=strict_fee_check)
    assert target.head.version == 1


def test_full_refresh_reports_changes(target, two_days):
    run_load(target, two_days[0], NOON)
    remaining_df = two_days[1]["txn_dim"].filter(
        "id IN ('first version', 'reloaded', 'undated')"
    )
    purged_sources = two_days[1].replacing(txn_dim=remaining_df)
    changes_df = restatements.refresh_and_compare(target, purged_sources, NOON)
    expected = [
        ("kept", "removed", 1, 0, 1, 0),
        ("reloaded", "restated", 1, 1, 4, 8),
        ("undated", "added", 0, 1, 0, 32),
    ]
    assert_same_rows(changes_df.collect(), expected)


def test_lookback_loads_and_profit_summary_match_full_build(
    spark, odd, tmp_path, target, as_if_large
):
    sources = open_sources(spark, odd)
    for snapshot in (sources_as_of(sources, NOON, "txn_dim"), sources):
        run_lookback_load(target, snapshot, DEFAULT_CLOCK)
        summary_df = update_profit_summary(target, f"{tmp_path}/summary")
    assert_matches_fact(target.read(), odd)
    rebuilt_df = update_profit_summary(target, f"{tmp_path}/fresh")
    assert_same_frames(summary_df.drop("touched"), rebuilt_df.drop("touched"))
    assert {row.touched for row in summary_df.collect()} == {True, False}


@pytest.mark.parametrize(
    "refresh, tables",
    [
        (
            restatements.refresh_late_details,
            "bank_payment_txns bank_payments disbursement_txns",
        ),
        (restatements.refresh_changed_dimensions, "wallet_dim employee_dim client_dim"),
    ],
)
def test_refresh_after_late_arriving_rows_matches_full_build(
    spark, odd, target, as_if_large, refresh, tables
):
    sources = open_sources(spark, odd)
    since = datetime(2024, 12, 1)
    run_load(target, sources_as_of(sources, since, *tables.split()), DEFAULT_CLOCK)
    refresh(target, sources, since, NEXT_DAY)
    assert_matches_fact(target.read(), odd)
    assert 0 < target.read().filter(RESTATED_FILTER).count() < target.read().count()


def test_backfill_restates_only_target_month(spark, odd, odd_fact, target):
    sources = open_sources(spark, odd)
    target.replace(odd_fact)
    no_fee_sources = sources.replacing(
        network_fees=sources["network_fees"].filter("false")
    )
    restatements.backfill_month(target, no_fee_sources, date(2024, 6, 17), NEXT_DAY)

    june_ids_sql = "SELECT id FROM txn_dim WHERE strftime(transaction_createdat_local, '%Y%m') = '202406'"
    corrected_sql = plain_sql(
        "transaction_fact", network_fees="FROM {rows} WHERE false"
    )
    expected_sql = f"SELECT * EXCLUDE (id, loaddate) FROM ({corrected_sql}) WHERE txn_key IN ({june_ids_sql})"
    assert_matches_sql(
        target.read().filter(RESTATED_FILTER).drop("id", "loaddate"), odd, expected_sql
    )
    unchanged_df = odd_fact.filter(
        ~col("txn_key").isin([key for (key,) in run_sql(odd, june_ids_sql)[1]])
    )
    assert_same_frames(target.read().filter(f"NOT ({RESTATED_FILTER})"), unchanged_df)


def test_dropping_outdated_clients_preserves_all_transactions(
    spark, odd, odd_fact, tmp_path, target
):
    target.replace(odd_fact)
    cleaned_df = restatements.fact_key_upsert(spark, odd, str(tmp_path))
    assert_matches_sql(
        cleaned_df.drop("id"), odd, plain_sql("fact_with_current_clients")
    )
    target.refresh()
    assert (
        restatements.drop_outdated_clients(target, open_sources(spark, odd), NEXT_DAY)
        is None
    )


@pytest.mark.parametrize(
    "column, value, complaint",
    [
        ("id", "string(NULL)", "id is null"),
        ("id", "txn_key", "[1-9][0-9]* repeated values"),
        ("wallet_key", "'lost'", "wallet_dim lacks lost"),
        ("time_txn_commit_key", "-1L", "time_dim lacks -1"),
    ],
)
def test_key_constraint_violations_block_publishing(
    spark, odd, odd_fact, tmp_path, column, value, complaint
):
    foreign_key_check = partial(require_foreign_keys, sources=open_sources(spark, odd))
    with pytest.raises(ConstraintError, match=complaint):
        invalid_df = odd_fact.withColumn(column, expr(value))
        FactTable(spark, str(tmp_path), checks=[foreign_key_check]).replace(invalid_df)
    assert not FactTable(spark, str(tmp_path)).exists()


def test_schema_drift_rejects_batch_and_reports_all_differences(odd_fact, target):
    target.replace(odd_fact.filter("false"))
    report_df = target.offer(odd_fact.withColumnRenamed("amount", "sum"))
    expected = [
        (False, "amount", "double", None, 0, 0),
        (False, "sum", None, "double", 0, 0),
    ]
    assert_same_rows(report_df.collect(), expected)


def test_view_reflects_source_inserts_without_load(spark, odd):
    sources = open_sources(spark, odd)
    txns_df = sources["txn_dim"]
    txns_df.filter("id < 'v5'").write.saveAsTable("growing")
    publish_fact_view(sources.replacing(txn_dim=spark.table("growing")), "live_fact")
    assert not daily_totals(spark.table("live_fact")).isEmpty()
    txns_df.filter("id >= 'v5'").write.insertInto("growing")
    assert_matches_fact(spark.table("live_fact"), odd)


def test_view_does_not_force_broadcast_of_growing_tables(spark, tmp_path, configure):
    hours = [
        datetime(year, 1, 1) + i * HOUR for year in (1, 2024, 9000) for i in range(100)
    ]
    folder = write_sources(
        tmp_path,
        txn_dim=[
            txn(str(hour), walletdetailsid="w", **{CREATED: hour})
            for hour in hours[::7]
        ],
        wallet_dim=[
            {"id": "w", "walletid": "w", "walletnumber": "crowded", "currentflag": True}
        ],
        employee_dim=[
            {
                "id": str(start),
                "employee_mobile": "crowded",
                "employee_createdat_local": start,
                "employee_deletedat_local": end,
            }
            for start, end in zip(hours, hours[30:])
        ],
    )
    publish_fact_view(open_sources(spark, folder), "small_fact")
    assert_matches_fact(spark.table("small_fact"), folder)
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.enabled": "false",
        }
    )
    # Expected broadcasts: date and time dimensions (3 roles each), profiles, prices, fee schedule (twice).
    assert final_plan(spark.table("small_fact")).count("BroadcastHashJoin") == 10
