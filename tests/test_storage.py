from decimal import Decimal
from pathlib import Path
from urllib.parse import urlparse

import pytest

from ledgermart.operators.concurrency import run_concurrently
from ledgermart.operators.constraints import (
    ConstraintError,
    SchemaDriftError,
    require_primary_key,
)
from ledgermart.operators.sizing import FILE_ROWS
from ledgermart.storage.rollup import BASE_VERSION, Rollup
from ledgermart.storage.scratch import (
    CHECKPOINT_DIR,
    RollingCheckpoint,
    checkpoint,
    short_lived_checkpoints,
)
from ledgermart.storage.table import ConcurrentWriteError, VersionedTable
from tests.comparison import assert_same_rows
from tests.made_up import make_df

INITIAL_ROWS = [
    ("a", 1, 1),
    ("a", 1, 2),
    ("b", 1, 3),
    ("c", 2, 4),
    ("d", None, 5),
    (None, 2, 6),
]


@pytest.fixture
def rows(spark):
    return lambda *values: make_df(spark, "k string, month int, x int", values)


@pytest.fixture
def reopen(spark, tmp_path):
    return lambda **options: VersionedTable(
        spark, f"{tmp_path}/my table", "k", "month", **options
    )


@pytest.fixture
def table(reopen, rows):
    seeded_table = reopen()
    seeded_table.replace(rows(*INITIAL_ROWS))
    return seeded_table


def test_read_raises_for_missing_table_but_not_empty_table(reopen, rows):
    with pytest.raises(FileNotFoundError):
        reopen().read()
    reopen().replace(rows())
    assert reopen().exists() and reopen().read().collect() == []


def test_upsert_replaces_all_rows_for_key_across_partitions(table, rows, at_any_size):
    batch = [("a", 3, 7), ("d", 1, 8), ("d", 1, 8), ("new", 1, 9), (None, 2, 6)]
    removed_df, added_df = table.changes(table.upsert(rows(*batch)))
    assert_same_rows(
        table.read().collect(), [("b", 1, 3), ("c", 2, 4), (None, 2, 6), *batch]
    )
    assert_same_rows(removed_df.collect(), [("a", 1, 1), ("a", 1, 2), ("d", None, 5)])
    assert_same_rows(added_df.collect(), batch)
    assert_same_rows(table.read(table.commit_at(1)).collect(), INITIAL_ROWS)


@pytest.mark.parametrize("keys_never_move", [False, True])
def test_upsert_rewrites_only_affected_partitions(table, reopen, rows, keys_never_move):
    commit = reopen(keys_never_move=keys_never_move).upsert(rows(("a", 1, 7)))
    assert len(set(table.head.segments) - set(commit.segments)) == 1
    assert_same_rows(reopen().read().collect(), [("a", 1, 7), *INITIAL_ROWS[2:]])


def test_upsert_drops_fully_replaced_partition_without_rewrite(table, rows):
    old_files = set(table.read().inputFiles())
    commit = table.upsert(rows(("a", 1, 7), ("b", 1, 8)))
    assert set(table.changes(commit)[0].inputFiles()) == old_files - set(
        table.read().inputFiles()
    )
    assert_same_rows(table.changes(commit)[0].collect(), INITIAL_ROWS[:3])


def test_empty_batch_commits_only_when_deleting_rows(table, rows):
    assert table.upsert(rows()) is None
    table.merge(rows(("a", None, None)), lambda combined_df: combined_df.limit(0))
    assert table.head.version == 2
    assert_same_rows(table.read().collect(), INITIAL_ROWS[2:])


def test_upsert_skips_files_without_matching_keys(reopen, rows, as_if_large, configure):
    configure({FILE_ROWS: 10})
    table = reopen()
    expected = {f"k{i:02}": i for i in reversed(range(50))}
    table.replace(rows(*((key, 1, x) for key, x in expected.items())))
    old_files = set(table.read().inputFiles())
    for key, unchanged_count in (("k07", 4), ("k03", 4), ("k42", 3)):
        table.upsert(rows((key, 1, -1)))
        expected[key] = -1
        assert len(old_files & set(table.read().inputFiles())) == unchanged_count
    table.publish_view("thinned")
    assert dict(table.spark.table("thinned").select("k", "x").collect()) == expected
    unused = tuple(folder.replace(" ", "%20") for folder in table.unused_folders(1))
    assert not any(
        urlparse(file).path.startswith(unused) for file in table.read().inputFiles()
    )


def test_primary_key_is_enforced_across_partitions(table, reopen, rows, at_any_size):
    pk_table = reopen(primary_key="x")
    for write, batch in (
        (pk_table.upsert, [("a", 1, 3)]),
        (pk_table.upsert, [("new", 1, 6)]),
        (pk_table.append, [("b", 1, 3)]),
    ):
        with pytest.raises(ConstraintError, match="belongs to a stored row"):
            write(rows(*batch))
    assert reopen().head.version == 1
    swapped_pk_rows = [("a", 1, 3), ("b", 1, 1)]
    pk_table.upsert(rows(*swapped_pk_rows))
    assert_same_rows(pk_table.read().collect(), swapped_pk_rows + INITIAL_ROWS[3:])


def test_merge_scans_full_table_once(table, rows, monkeypatch):
    scans, located = [], table.located
    monkeypatch.setattr(
        table, "located", lambda *files: scans.append(files) or located(*files)
    )
    table.merge(rows(("a", 1, 7)), lambda combined_df: combined_df.filter("x > 1"))
    assert scans.count(()) == 1 and all(len(files) == 1 for (files,) in scans[1:])
    assert_same_rows(table.read().collect(), [("a", 1, 7), *INITIAL_ROWS[1:]])


def test_upsert_matches_columns_by_name_and_rejects_schema_drift(table, rows):
    batch_df = rows(("b", 1, 30))
    retyped_df = batch_df.withColumn("x", batch_df.x.cast("bigint"))
    for drifted_df in (
        batch_df.drop("x"),
        batch_df.selectExpr("*", "1 AS y"),
        retyped_df,
    ):
        with pytest.raises(SchemaDriftError):
            table.upsert(drifted_df)
    table.upsert(batch_df.select("x", "month", "k"))
    assert table.head.version == 2 and ("b", 1, 30) in table.read().collect()


def test_failed_constraint_check_prevents_commit(table, reopen, rows):
    checked_table = reopen(checks=[lambda df: require_primary_key(df, "x")])
    for write in (checked_table.replace, checked_table.append, checked_table.upsert):
        with pytest.raises(ConstraintError):
            write(rows(("a", 1, 7), ("b", 1, 7)))
    assert_same_rows(reopen().read().collect(), INITIAL_ROWS)


def test_conflicting_write_raises_and_succeeds_after_refresh(table, reopen, rows):
    reopen().append(rows(("early", 1, 7)))
    with pytest.raises(ConcurrentWriteError):
        table.append(rows(("late", 1, 8)))
    table.refresh()
    table.append(rows(("late", 1, 8)))
    assert table.read().count() == len(INITIAL_ROWS) + 2


def test_compaction_preserves_rows_and_metadata_and_marks_old_folders_unused(
    table, rows
):
    table.append(rows(("e", 1, 7)), {"mark": 5})
    old_segments = set(table.head.segments)
    table.compact()
    assert (
        len(table.head.segments) == 3
        and table.note("mark") == 5
        and table.compact() is None
    )
    assert_same_rows(table.read().collect(), [*INITIAL_ROWS, ("e", 1, 7)])

    def is_unused(segment):
        return f"{table.path}/data/{segment}".startswith(tuple(table.unused_folders(1)))

    assert all(map(is_unused, old_segments - set(table.head.segments)))
    assert (
        not any(map(is_unused, table.head.segments)) and table.unused_folders(2) == []
    )


def test_catalog_view_is_pinned_to_published_version(spark, table, rows):
    table.upsert(rows(("a", 3, 7)))
    table.publish_view("published")
    expected = table.read()
    table.replace(rows())
    assert_same_rows(spark.table("published").collect(), expected.collect())
    table.publish_view("published")
    assert (
        spark.table("published").dtypes == expected.dtypes
        and spark.table("published").isEmpty()
    )


def test_rollup_applies_pending_commits_and_drops_empty_groups(
    spark, tmp_path, table, rows
):
    rollup = Rollup({"month": "month"}, "n", {"total": "CAST(x AS decimal(38,2))"})
    summary = rollup.table(spark, f"{tmp_path}/summary")
    rollup.update(summary, table)
    table.upsert(rows(("d", 3, 50)))
    table.append(rows(("e", 3, 1)))
    table.compact()
    table.upsert(rows(("a", 1, 10)))
    for _ in range(2):
        rollup.update(summary, table)
        expected = [(1, 2, Decimal(13)), (2, 2, Decimal(10)), (3, 2, Decimal(51))]
        assert_same_rows(summary.read().drop(BASE_VERSION).collect(), expected)


def test_checkpoints_use_configured_dir_and_short_lived_ones_are_deleted(spark):
    def write_checkpoint():
        return Path(urlparse(checkpoint(spark.range(3)).inputFiles()[0]).path)

    retained_file = write_checkpoint()
    with short_lived_checkpoints():
        temp_files = run_concurrently(spark, write_checkpoint, write_checkpoint)
        assert all(file.exists() for file in temp_files)
    assert (
        retained_file.is_relative_to(spark.conf.get(CHECKPOINT_DIR))
        and retained_file.exists()
    )
    assert not any(file.parent.exists() for file in temp_files)


def test_rolling_checkpoint_retains_only_latest(spark):
    rolling_checkpoint = RollingCheckpoint()
    step_dfs = []

    def increment_ids(rows):
        step_dfs.append(checkpoint(rows))
        return step_dfs[-1].selectExpr("id + 1 AS id")

    first_df = rolling_checkpoint.advance(increment_ids, spark.range(1))
    second_df = rolling_checkpoint.advance(increment_ids, first_df)
    stale_files = [
        Path(urlparse(df.inputFiles()[0]).path) for df in (first_df, *step_dfs)
    ]
    assert second_df.collect() == [(2,)] and not any(
        file.exists() for file in stale_files
    )
