"""Tests for the shuffle and write behavior of fact table jobs on large inputs."""

import re
from datetime import date, datetime
from hashlib import md5
from itertools import product
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import length, lit

from ledgermart import codes
from ledgermart.functions.packing import pack_text, unpack_text
from ledgermart.loading import restatements
from ledgermart.loading.intake import take_in_batch
from ledgermart.loading.journal import ProfitJournal
from ledgermart.loading.run_log import RunLog
from ledgermart.loading.runs import run_load, run_lookback_load
from ledgermart.loading.target import FactTable
from ledgermart.operators.constraints import primary_key_report
from ledgermart.operators.joins import semi_join_sparse
from ledgermart.operators.key_filter import prefilter_by_key
from ledgermart.operators.sizing import (
    ALWAYS_BROADCAST_BYTES,
    SMALL_INPUT_BYTES,
    TASK_BYTES,
)
from ledgermart.plain_sql import plain_sql
from ledgermart.plans.clock import DEFAULT_CLOCK
from ledgermart.plans.fact import transaction_fact
from ledgermart.quality.fact_integrity import OrphanedKeyError, require_foreign_keys
from ledgermart.reconciliation.fact_totals import profit_overstatement_causes
from ledgermart.reports.wide_table import fact_reporting_table
from ledgermart.sources.catalog import open_sources
from ledgermart.sources.transactions import CREATED, TIME_ROLES
from ledgermart.storage.table import VersionedTable
from ledgermart.storage.writers import OPEN_FILES_CONF
from tests.comparison import (
    assert_matches_sql,
    assert_same_frames,
    assert_same_rows,
    final_plan,
)
from tests.made_up import make_df, txn, write_sources


@pytest.fixture
def shuffles(spark, odd_fact, configure, monkeypatch):
    """Record the column names of each subsequently planned shuffle; broadcast only tiny tables."""
    configure({SMALL_INPUT_BYTES: -1, "spark.sql.autoBroadcastJoinThreshold": -1})
    shuffle_columns = []

    def spy_on_action(cls, method_name, get_df):
        action = getattr(cls, method_name)

        def wrapper(self, *args, **kwargs):
            execution = get_df(self)._jdf.queryExecution()
            plan = spark._jvm.PythonSQLUtils.explainString(execution, "formatted")
            for columns in re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan):
                shuffle_columns.append(set(re.findall(r"(\w+)#", columns)))
            return action(self, *args, **kwargs)

        monkeypatch.setattr(cls, method_name, wrapper)

    spy_on_action(DataFrameWriter, "parquet", lambda writer: writer._df)
    spy_on_action(type(odd_fact), "collect", lambda df: df)
    return shuffle_columns


@pytest.fixture
def no_broadcasts(configure):
    configure({ALWAYS_BROADCAST_BYTES: -1})


@pytest.fixture
def target(spark, odd_fact, tmp_path, shuffles):
    fact_table = FactTable(spark, f"{tmp_path}/fact")
    fact_table.replace(odd_fact)
    return fact_table


def count_shuffles_with_columns(shuffles, *columns):
    return sum(names.issuperset(columns) for names in shuffles)


def test_validated_writes_shuffle_only_keys(
    spark, odd, odd_fact, tmp_path, target, shuffles, no_broadcasts
):
    sources = open_sources(spark, odd)
    batch_df = odd_fact.filter("pmod(hash(txn_key), 3) = 0")
    orphans_df = batch_df.withColumn("wallet_key", lit("unknown"))
    reports = [
        take_in_batch(df, sources, str(tmp_path)).first()[:5]
        for df in (orphans_df, batch_df)
    ]
    row_count = batch_df.count()
    assert reports == [(row_count, 0, row_count, 0, False), (row_count, 0, 0, 0, True)]
    assert shuffles and not count_shuffles_with_columns(shuffles, "amount")
    target.refresh()
    assert_same_frames(target.read(), odd_fact)
    footers = map(pq.read_metadata, Path(target.path).glob("data/*/*/*.parquet"))
    assert {footer.row_group(0).column(0).compression for footer in footers} == {"ZSTD"}


def test_upsert_removes_replaced_rows_from_large_files_in_batches(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("ledgermart.storage.positions._BLOCKS_AT_ONCE", 4)
    table = VersionedTable(spark, str(tmp_path), "id", "id div 3000")
    table.replace(spark.range(9_000).selectExpr("id", "false AS is_new"))
    commit = table.upsert(spark.range(0, 9_000, 7).selectExpr("id", "true AS is_new"))
    assert_same_rows(table.read().collect(), [(i, i % 7 == 0) for i in range(9_000)])
    assert_same_rows(
        table.changes(commit)[0].collect(), [(i, False) for i in range(0, 9_000, 7)]
    )


def test_sparse_semi_join_does_not_match_on_hash_collision(
    spark, as_if_huge, monkeypatch
):
    monkeypatch.setattr(F, "xxhash64", length)
    left_df, right_df = (
        make_df(spark, "k string", zip(["a", key, None])) for key in "bc"
    )
    assert semi_join_sparse(left_df, right_df, "k").collect() == [("a",)]


def test_large_restatement_does_not_shuffle_full_transaction_rows(
    spark, odd, target, shuffles, no_broadcasts
):
    target.upsert = lambda *args, **kwargs: None
    since = datetime(2024, 1, 1)
    restatements.refresh_changed_dimensions(
        target, open_sources(spark, odd), since, DEFAULT_CLOCK
    )
    assert count_shuffles_with_columns(
        shuffles, "amount"
    ) and not count_shuffles_with_columns(shuffles, "transactionstatus")


def test_key_lookup_does_not_shuffle_stored_rows(
    odd_fact, target, shuffles, no_broadcasts
):
    batch_df = odd_fact.filter("pmod(hash(txn_key), 3) = 0")
    assert_same_frames(
        target.rows_with_keys_of(batch_df).select(*batch_df.columns), batch_df
    )
    assert target.rows_with_keys_of(batch_df.filter("false")).isEmpty()
    assert count_shuffles_with_columns(
        shuffles, "_key"
    ) and not count_shuffles_with_columns(shuffles, "amount")


def test_fact_build_adds_calendar_keys_after_shuffles(spark, odd, odd_fact, shuffles):
    assert_same_frames(transaction_fact(open_sources(spark, odd)), odd_fact)
    assert count_shuffles_with_columns(
        shuffles, "txn_key"
    ) and not count_shuffles_with_columns(shuffles, "date_txn_commit_key")


def test_late_payout_join_shuffles_only_transaction_keys(
    spark, odd, target, shuffles, no_broadcasts
):
    target.upsert = lambda *args, **kwargs: None
    since = datetime(2024, 1, 1)
    restatements.refresh_late_details(
        target, open_sources(spark, odd), since, DEFAULT_CLOCK
    )
    assert {"txndetailsid", "transactionreference"} in shuffles
    assert not count_shuffles_with_columns(shuffles, "transactionstatus")


def test_wide_table_looks_up_parties_once(spark, odd, shuffles, no_broadcasts):
    assert_matches_sql(
        fact_reporting_table(spark, odd), odd, plain_sql("fact_reporting_table")
    )
    assert not count_shuffles_with_columns(shuffles, "wallet_key", "total_profit")


def test_run_log_shuffles_only_keys(spark, odd, odd_fact, tmp_path, target, shuffles):
    run = run_load(target, open_sources(spark, odd), DEFAULT_CLOCK, full_refresh=True)
    log = RunLog(spark, f"{tmp_path}/runs")
    shuffles.clear()
    log.record(run, target)
    assert [names for names in shuffles if "txn_key" in names] == [{"txn_key"}]
    assert (
        log.read().first().batch_txns == odd_fact.select("txn_key").distinct().count()
    )


def test_journal_close_writes_aggregates_without_reshuffle(
    spark, odd, odd_fact, tmp_path, shuffles
):
    journal = ProfitJournal(spark, str(tmp_path))
    journal.close(date(2025, 2, 1), open_sources(spark, odd), odd_fact)
    assert not count_shuffles_with_columns(shuffles, "close_date")
    booked_profit = journal.entries().agg(F.sum("profit")).first()
    assert booked_profit == odd_fact.agg(F.sum("total_profit")).first()


def test_overstatement_aggregation_reuses_charge_partitioning(
    spark, odd, shuffles, no_broadcasts
):
    causes_df = profit_overstatement_causes(spark, odd)
    assert_matches_sql(causes_df, odd, plain_sql("profit_overstatement_causes"))
    assert not count_shuffles_with_columns(shuffles, "merged_pairs")


def test_primary_key_check_uses_hashes_and_handles_collisions(
    spark, odd_fact, shuffles, monkeypatch
):
    assert primary_key_report(odd_fact, "id").first().passed
    assert shuffles and not count_shuffles_with_columns(shuffles, "id")
    monkeypatch.setattr(F, "xxhash64", length)
    colliding_df = make_df(spark, "id string", zip(["a", "b", "b", "b", None, None]))
    assert primary_key_report(colliding_df, "id").first() == (6, 2, 1, 2, False)


LARGE_ROW_COUNT = 4_000


def digest(no):
    return md5(str(no).encode()).hexdigest()


def make_large_sources(spark, base_dir, get_overrides=lambda no: {}, **tables):
    txns = [txn(digest(i), **get_overrides(i)) for i in range(LARGE_ROW_COUNT)]
    return open_sources(
        spark, write_sources(base_dir / "sources", txn_dim=txns, **tables)
    )


@pytest.fixture
def shuffled_bytes(spark, configure):
    """Return a function that measures an action's shuffle write bytes, treating inputs as large."""
    jvm_context = spark.sparkContext._jsc.sc()

    def get_total_shuffle_bytes():
        jvm_context.listenerBus().waitUntilEmpty()
        return jvm_context.statusStore().executorList(True).head().totalShuffleWrite()

    def measure(action):
        configure({SMALL_INPUT_BYTES: -1, ALWAYS_BROADCAST_BYTES: -1})
        configure({"spark.sql.autoBroadcastJoinThreshold": -1})
        bytes_before = get_total_shuffle_bytes()
        action()
        return get_total_shuffle_bytes() - bytes_before

    return measure


def test_dropping_few_outdated_clients_does_not_shuffle_history(
    spark, tmp_path, shuffled_bytes
):
    sources = make_large_sources(
        spark,
        tmp_path,
        lambda no: {} if no % 100 else {"clientdetails": '{"clientId": "1"}'},
        client_dim=[{"id": "outdated", "clientid": "1", "currentflag": False}],
    )
    target = FactTable(spark, f"{tmp_path}/fact")
    batches = []
    run_load(target, sources, DEFAULT_CLOCK)
    target.upsert = lambda batch, *args, **kwargs: batches.append(batch.collect())
    drop_clients = restatements.drop_outdated_clients
    assert (
        shuffled_bytes(lambda: drop_clients(target, sources, DEFAULT_CLOCK))
        < 16 * LARGE_ROW_COUNT
    )
    assert sorted(row.txn_key for row in batches[0]) == sorted(
        map(digest, range(0, LARGE_ROW_COUNT, 100))
    )


def test_small_batch_foreign_key_check_does_not_shuffle_dimension(
    spark, tmp_path, shuffled_bytes
):
    sources = make_large_sources(spark, tmp_path)
    target = FactTable(spark, f"{tmp_path}/fact")
    target.replace(transaction_fact(sources).filter("txn_key LIKE '%00'"))
    assert (
        shuffled_bytes(lambda: require_foreign_keys(target.read(), sources))
        < 8 * LARGE_ROW_COUNT
    )
    with pytest.raises(OrphanedKeyError, match=f"txn_dim lacks {digest(-1)}$"):
        require_foreign_keys(
            target.read().withColumn("txn_key", lit(digest(-1))), sources
        )


@pytest.mark.parametrize("words, most", [(2**21, 1_500), (100, 3_500), (1, 10_000)])
def test_key_filter_has_no_false_negatives_at_any_size(spark, monkeypatch, words, most):
    monkeypatch.setattr("ledgermart.operators.key_filter._MOST_WORDS", words)
    candidates = prefilter_by_key(
        spark.range(10_000), spark.range(0, 10_000, 10), "id"
    ).collect()
    assert {key for (key,) in candidates}.issuperset(range(0, 10_000, 10)) and len(
        candidates
    ) <= most


def test_large_incremental_load_reads_source_files_directly(spark, tmp_path, configure):
    sources = make_large_sources(
        spark, tmp_path, lambda no: {"loaddate": DEFAULT_CLOCK}
    )
    target = FactTable(spark, f"{tmp_path}/fact")
    input_files = []
    run_load(target, sources, datetime(2024, 1, 1))
    configure({SMALL_INPUT_BYTES: -1, ALWAYS_BROADCAST_BYTES: -1})
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})

    def record_input_files(batch, *args, **kwargs):
        files = (file.removeprefix("file://") for file in batch.inputFiles())
        input_files.extend(
            file for file in files if "clientdetails" in pq.read_schema(file).names
        )

    target.upsert = record_input_files
    run_load(target, sources, DEFAULT_CLOCK)
    assert input_files and all("txn_dim.parquet" in file for file in input_files)


def test_pack_text_halves_digests_and_round_trips_without_collisions(spark):
    texts = [
        digest(1),
        digest(1).upper(),
        "",
        "0",
        "00",
        "\x00",
        "61",
        "a",
        "é",
        "abc\n",
        None,
    ]
    packed_df = make_df(spark, "k string", zip(texts)).withColumn(
        "short", pack_text("k")
    )
    rows = packed_df.withColumn("back", unpack_text("short")).collect()
    assert all(row.back == row.k for row in rows)
    encodings = {row.k: bytes(row.short) for row in rows if row.k is not None}
    assert (
        len(set(encodings.values())) == len(texts) - 1
        and len(encodings[digest(1)]) == 17
    )


def test_compact_timestamps_resolve_to_same_calendar_keys(spark, tmp_path, configure):
    timestamps = [datetime(year, 12, 31, 23, 59, 59) for year in (1, 1969, 2023, 9999)]
    timestamps += [datetime(2024, 1, 1), datetime(2024, 3, 10, 2, 30, 1)]
    source_dir = write_sources(
        tmp_path,
        txn_dim=[
            txn(digest(i), **dict(zip(TIME_ROLES.values(), role_timestamps)))
            for i, role_timestamps in enumerate(product([*timestamps, None], repeat=3))
        ],
        date_dim=[
            {"date_id": i, "full_date": ts.date()} for i, ts in enumerate(timestamps)
        ],
        time_dim=[
            {"time_id": i, "full_time": f"{ts:%H:%M}:00"}
            for i, ts in enumerate(timestamps[3:])
        ],
    )
    expected = transaction_fact(open_sources(spark, source_dir)).collect()
    configure({SMALL_INPUT_BYTES: -1})
    assert_same_rows(
        transaction_fact(open_sources(spark, source_dir)).collect(), expected
    )
    assert {row.date_txn_commit_key for row in expected} == {
        *range(len(timestamps)),
        None,
    }


def test_batch_writes_and_file_rewrites_do_not_sort(spark, tmp_path, as_if_large):
    table = VersionedTable(spark, str(tmp_path), "id", "id % 30", in_place=True)
    table.replace(spark.range(300, numPartitions=1).selectExpr("id", "false AS is_new"))
    table.upsert(spark.range(0, 300, 7, 1).selectExpr("id", "true AS is_new"))
    assert_same_rows(table.read().collect(), [(i, i % 7 == 0) for i in range(300)])
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    executions = (
        spark._jsparkSession.sharedState().statusStore().executionsList().takeRight(50)
    )
    plans = (
        executions.apply(i).physicalPlanDescription() for i in range(executions.size())
    )
    write_plans = [
        plan for plan in plans if f"Arguments: file:{table.path}/data/" in plan
    ]
    assert len(write_plans) == 3 and not any(") Sort" in plan for plan in write_plans)
    assert spark.conf.get(OPEN_FILES_CONF, None) is None


def test_lookback_load_shuffles_only_required_older_versions(
    spark, tmp_path, shuffled_bytes, monkeypatch
):
    def get_overrides(no):
        txn_id = digest(no - 1 if no % 100 == 1 else no)
        return {
            "txndetailsid": txn_id,
            "loaddate": datetime(2024, 1 if no % 4 else 6, 1),
        }

    sources = make_large_sources(spark, tmp_path, get_overrides)
    rebuilt_ids = []
    target = FactTable(spark, f"{tmp_path}/fact")
    run_lookback_load(target, sources, DEFAULT_CLOCK)
    target.upsert = lambda *args, **kwargs: None
    monkeypatch.setattr(
        "ledgermart.loading.batches.fact_rows_of_whole_transactions",
        lambda versions, *args: rebuilt_ids.extend(
            row.id for row in versions.collect()
        ),
    )
    assert (
        shuffled_bytes(lambda: run_lookback_load(target, sources, DEFAULT_CLOCK))
        < 16 * LARGE_ROW_COUNT
    )
    expected_indices = (i for i in range(LARGE_ROW_COUNT) if i % 4 == 0 or i % 100 == 1)
    assert sorted(rebuilt_ids) == sorted(map(digest, expected_indices))


def test_upsert_shuffles_few_unmatched_keys(spark, tmp_path, shuffled_bytes):
    def make_batch(step):
        return spark.range(0, 5 * LARGE_ROW_COUNT, step, 1).selectExpr(
            "md5(string(id)) AS k", f"{step} AS x"
        )

    table = VersionedTable(spark, str(tmp_path), "k", in_place=True)
    table.replace(make_batch(1))
    assert (
        shuffled_bytes(lambda: table.upsert(make_batch(20))) < 8 * 5 * LARGE_ROW_COUNT
    )
    expected = [(digest(i), 1 if i % 20 else 20) for i in range(5 * LARGE_ROW_COUNT)]
    assert_same_rows(table.read().collect(), expected)


def test_compare_facts_shuffles_less_than_raw_key_size(spark, shuffled_bytes):
    def make_fact(start_id, profit):
        columns = (
            "md5(string(id)) AS txn_key",
            f"CAST({profit} AS decimal(38,2)) AS total_profit",
        )
        return spark.range(start_id, start_id + LARGE_ROW_COUNT, 1, 2).selectExpr(
            *columns
        )

    changes_df = restatements.compare_facts(
        make_fact(0, "1"), make_fact(1, "if(id = 7, 2, 1)")
    )
    actual = []
    assert (
        shuffled_bytes(lambda: actual.extend(changes_df.collect()))
        < 32 * 2 * LARGE_ROW_COUNT
    )
    expected = [
        (digest(0), "removed"),
        (digest(7), "restated"),
        (digest(LARGE_ROW_COUNT), "added"),
    ]
    assert_same_rows([row[:2] for row in actual], expected)


def get_shuffle_partition_counts(df, key):
    exchange_pattern = rf"hashpartitioning\({key}#.*?(\d+)\), [A-Z_]+, "
    return set(map(int, re.findall(exchange_pattern, final_plan(df))))


def test_charge_join_partition_count_scales_with_input_size(
    spark, odd, odd_fact, configure
):
    input_bytes = Path(odd, "txn_dim.parquet").stat().st_size
    configure(
        {TASK_BYTES: input_bytes // 11 + 1, "spark.sql.autoBroadcastJoinThreshold": -1}
    )
    fact_df = transaction_fact(open_sources(spark, odd))
    assert get_shuffle_partition_counts(fact_df, "transaction") == {11}
    assert_same_frames(fact_df, odd_fact)


@pytest.mark.parametrize("hot_keys", [False, True])
def test_party_join_partition_count_scales_with_input_size(
    spark, odd, odd_fact, configure, no_broadcasts, request, hot_keys
):
    if hot_keys:
        request.getfixturevalue("as_if_large")
    input_bytes = Path(odd, "txn_dim.parquet").stat().st_size
    configure(
        {TASK_BYTES: input_bytes // 11 + 1, "spark.sql.autoBroadcastJoinThreshold": -1}
    )
    fact_df = transaction_fact(open_sources(spark, odd))
    assert get_shuffle_partition_counts(fact_df, "(?:walletdetailsid|clientid)") == {11}
    assert_same_frames(fact_df, odd_fact)


def test_foreign_key_check_shuffles_less_than_raw_key_size(
    spark, tmp_path, shuffled_bytes
):
    sources = make_large_sources(spark, tmp_path)
    target = FactTable(spark, f"{tmp_path}/fact")
    run_load(target, sources, DEFAULT_CLOCK)
    assert (
        shuffled_bytes(lambda: require_foreign_keys(target.read(), sources))
        < 30 * 2 * LARGE_ROW_COUNT
    )


def test_backfill_computes_few_charges_outside_target_month(
    spark, tmp_path, as_if_huge, monkeypatch
):
    def get_overrides(no):
        return {"txntype": codes.BILL_PAYMENT, CREATED: datetime(2024, 1 + no % 12, 1)}

    sources = make_large_sources(spark, tmp_path, get_overrides)
    processed_ids = set()
    target = FactTable(spark, f"{tmp_path}/fact")
    target.mark, target.upsert = lambda: DEFAULT_CLOCK, lambda *args, **kwargs: None
    monkeypatch.setattr(
        "ledgermart.loading.batches.transaction_fact",
        lambda tables, *args, **kwargs: processed_ids.update(
            row.id for row in tables["txn_dim"].collect()
        ),
    )
    restatements.backfill_month(target, sources, date(2024, 6, 1), DEFAULT_CLOCK)
    assert (
        processed_ids.issuperset(map(digest, range(5, LARGE_ROW_COUNT, 12)))
        and len(processed_ids) < LARGE_ROW_COUNT / 8
    )
