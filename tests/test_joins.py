from collections import Counter
from random import Random

import pytest
from pyspark.sql.functions import spark_partition_id

from ledgermart.operators.hot_keys import HotKeys
from ledgermart.operators.joins import (
    repartition_for_lookups,
    drop_matching,
    semi_join,
    lookup,
)
from ledgermart.operators.sizing import HOT_KEY_ROWS, fits_broadcast
from ledgermart.operators.versions import get_latest_rows
from ledgermart.storage.scratch import checkpoint
from tests.comparison import assert_same_rows, final_plan
from tests.made_up import make_df


def skewed_pairs(seed, count, hot_keys):
    choice = Random(seed).choice
    return [
        (choice([*hot_keys, None, choice(range(20))]), choice([None, *range(9)]))
        for _ in range(count)
    ]


@pytest.mark.parametrize("required", [False, True])
def test_lookup_matches_nested_loop_join_with_skew_on_both_sides(
    spark, at_any_size, required
):
    left_rows = skewed_pairs(1, 200, [0, 1])
    right_rows = skewed_pairs(2, 150, [1, 2])
    expected = []
    for key, x in left_rows:
        matches = [
            y for k, y in right_rows if None not in (key, x, y) and k == key and x < y
        ]
        expected += [(key, x, y) for y in matches or ([] if required else [None])]
    left_df = make_df(spark, "k int, x int", left_rows)
    right_df = make_df(spark, "k bigint, y int", right_rows)
    joined_df = lookup(left_df, right_df, ["k"], where="x < y", required=required)
    assert_same_rows(joined_df.select("k", "x", "y").collect(), expected)


def test_lookup_distributes_hot_key_across_partitions(spark, as_if_huge, configure):
    configure(
        {HOT_KEY_ROWS: 500, "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    skewed_df = spark.range(30_000).selectExpr("id", "if(id % 3 = 0, 0, id) AS k")
    joined_df = lookup(
        skewed_df, spark.range(30_000).toDF("k"), ["k"], few_per_key=True
    )
    partition_sizes = Counter(
        row[0] for row in joined_df.select(spark_partition_id()).collect()
    )
    assert (
        partition_sizes.total() == 30_000 and max(partition_sizes.values()) < 30_000 / 5
    )


def test_lookup_does_not_reshuffle_prepartitioned_input(spark, as_if_huge):
    hot_keys = HotKeys(
        spark.range(3_000).selectExpr("id", "if(id % 3 = 0, 0, id) AS k"), ["k"]
    )
    df = repartition_for_lookups(hot_keys).persist()
    assert hot_keys and df.count() == 3_000
    joined_df = lookup(
        df, spark.range(3_000).toDF("k"), ["k"], few_per_key=True, hot=hot_keys
    )
    assert final_plan(joined_df).count("ENSURE_REQUIREMENTS") == 1
    df.unpersist()


def test_semi_join_pushes_batch_key_range_down_to_history_scan(spark, as_if_large):
    matched_df = semi_join(
        checkpoint(spark.range(5_000)), spark.range(4_990, 5_010), ["id"]
    )
    assert matched_df.count() == 10 and "GreaterThanOrEqual(id,4990)" in final_plan(
        matched_df
    )


def test_uniform_distribution_has_no_hot_keys(spark, as_if_huge):
    assert not HotKeys(spark.range(1_000).selectExpr("id % 500 AS k"), ["k"])


def test_fits_broadcast_rejects_input_above_threshold(spark):
    assert fits_broadcast(spark.range(1_000)) and not fits_broadcast(spark.range(10**8))


def test_semi_and_anti_joins_keep_duplicates_and_never_match_null(spark, at_any_size):
    left_rows = skewed_pairs(3, 200, [0, 1])
    right_rows = skewed_pairs(4, 60, [1])
    right_keys = {key for key, _ in right_rows} - {None}
    left_df = make_df(spark, "k int, x int", left_rows)
    right_df = make_df(spark, "k int, y int", right_rows)
    matched_df = semi_join(left_df, right_df, ["k"])
    unmatched_df = drop_matching(left_df, right_df, ["k"])
    assert_same_rows(
        matched_df.collect(), [row for row in left_rows if row[0] in right_keys]
    )
    assert_same_rows(
        unmatched_df.collect(), [row for row in left_rows if row[0] not in right_keys]
    )


def test_bloom_filter_prunes_history_when_batch_cannot_be_broadcast(
    spark, as_if_huge, configure
):
    configure(
        {"spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": 0}
    )
    history_df = checkpoint(spark.range(5_000))
    batch_df = checkpoint(spark.range(4_900, 5_100, 1, 1))
    existing_df = semi_join(history_df, batch_df, ["id"])
    new_df = drop_matching(batch_df, history_df, ["id"])
    assert sorted(row.id for row in existing_df.collect()) == list(range(4_900, 5_000))
    assert sorted(row.id for row in new_df.collect()) == list(range(5_000, 5_100))
    assert "might_contain" in final_plan(existing_df)


def test_get_latest_rows_keeps_distinct_ties_and_drops_duplicates(spark, at_any_size):
    rows = [(1, 2, "a")] * 30 + [
        (1, 2, None),
        (1, 1, "old"),
        (1, None, "undated"),
        (2, None, "b"),
    ]
    latest_df = get_latest_rows(
        make_df(spark, "k int, loaddate int, x string", rows), "k"
    )
    assert_same_rows(latest_df.collect(), [(1, 2, "a"), (1, 2, None), (2, None, "b")])
    assert (
        "Join" not in final_plan(latest_df) and final_plan(latest_df).count("Scan") == 1
    )
