"""Check operators over ordered groups against pure-Python reference implementations."""

import math
from itertools import groupby
from random import Random

import pytest

from ledgermart.operators.ordered import (
    NextValue,
    PreviousValue,
    RunningTotal,
    as_of_lookup,
    with_window_columns,
)
from ledgermart.operators.periods import join_instants_to_periods
from ledgermart.operators.ranking import exact_percentiles, top_n_per_group, with_rank
from tests.comparison import assert_same_rows
from tests.made_up import make_df


def nulls_first(values):
    return [(value is not None, value) for value in values]


def skewed_rows(seed, count):
    """Return (key, time, id) rows with one hot key, tied times, and null keys and times."""
    choice = Random(seed).choice
    keys = ["hot", "hot", "hot", "a", "b", "c", "", None]
    times = [None, *range(30)]
    return [(choice(keys), choice(times), row_id) for row_id in range(count)] + [
        ("lone", None, count)
    ]


def groups(rows):
    return [
        list(group)
        for _, group in groupby(sorted(rows, key=nulls_first), lambda row: row[0])
    ]


def test_window_columns_are_correct_across_hot_key_splits(spark, at_any_size):
    rows = skewed_rows(1, 90)
    expected = []
    for group in groups(rows):
        ids = [row[2] for row in group]
        for i, row in enumerate(group):
            marked_ids = [row_id for row_id in ids[:i] if row_id % 9 == 0]
            next_ids = ids[i + 1 :] or [None]
            expected.append(
                (
                    *row,
                    sum(ids[: i + 1]),
                    marked_ids[-1] if marked_ids else None,
                    next_ids[0],
                )
            )
    window_columns = {
        "total": RunningTotal("id"),
        "last_marked": PreviousValue("if(id % 9 = 0, id, NULL)"),
        "following": NextValue("id"),
    }
    unsorted_df = make_df(spark, "k string, t int, id int", rows)
    assert_same_rows(
        with_window_columns(unsorted_df, ["k"], ["t", "id"], window_columns).collect(),
        expected,
    )


@pytest.mark.parametrize("version_count", [40, 400])
def test_as_of_lookup_finds_latest_version_at_or_before_row_time(
    spark, at_any_size, version_count
):
    rows = skewed_rows(2, 120)
    versions = skewed_rows(3, version_count)
    expected = []
    for key, time, row_id in rows:
        key_versions = [v[1:] for v in versions if key is not None and v[0] == key]
        candidates = [
            v for v in key_versions if nulls_first(v[:1]) <= nulls_first([time])
        ]
        expected.append(
            (
                key,
                time,
                row_id,
                max(candidates, key=nulls_first)[1] if candidates else None,
            )
        )
    joined_df = as_of_lookup(
        make_df(spark, "k string, t int, id int", rows),
        make_df(spark, "k string, t int, version int", versions),
        ["k"],
        "t",
        "id",
    )
    assert_same_rows(joined_df.collect(), expected)


def test_range_join_matches_each_containing_period_once(spark, at_any_size):
    instants = skewed_rows(4, 120)
    end_times = [time for _, time, _ in skewed_rows(5, 80)]
    periods = [(*period, end) for period, end in zip(skewed_rows(6, 80), end_times)]
    expected = [
        (row_id, period_id)
        for key, time, row_id in instants
        for period_key, start, period_id, end in periods
        if None not in (key, time, start) and key == period_key
        if start <= time and (end is None or time <= end)
    ]
    joined_df = join_instants_to_periods(
        make_df(spark, "k string, t int, id int", instants),
        make_df(spark, "k string, opens int, period int, closes int", periods),
        ["k"],
        "t",
        "opens",
        "closes",
    )
    assert_same_rows(joined_df.select("id", "period").collect(), expected)


def test_top_n_handles_groups_spanning_partitions(spark):
    rows = skewed_rows(7, 200)
    repartitioned_df = make_df(spark, "k string, t int, id int", rows).repartition(7)
    expected = [
        (*row, rank) for group in groups(rows) for rank, row in enumerate(group[:3], 1)
    ]
    assert_same_rows(
        top_n_per_group(repartitioned_df, ["k"], ["t", "id"], 3, "place").collect(),
        expected,
    )


def test_ties_share_a_rank(spark, at_any_size):
    rows = [row for row in skewed_rows(8, 150) if None not in row]
    expected = [
        (row_id, 1 + sum(k == key and t > time for k, t, _ in rows))
        for key, time, row_id in rows
    ]
    ranked_df = with_rank(
        make_df(spark, "k string, t int, id int", rows), ["k"], "t", "place"
    )
    assert_same_rows(ranked_df.select("id", "place").collect(), expected)


def test_exact_percentiles_use_nearest_rank(spark, at_any_size):
    rows = skewed_rows(9, 200)
    percentiles = {"low": 1, "middle": 50, "high": 95, "top": 100}
    expected = []
    for group in groups(rows):
        values = [time for _, time, _ in group if time is not None]
        ranks = (
            math.ceil(len(values) * percentile / 100)
            for percentile in percentiles.values()
        )
        percentile_values = [values[rank - 1] if values else None for rank in ranks]
        expected.append(
            (group[0][0], len(values), len(group) - len(values), *percentile_values)
        )
    result = exact_percentiles(
        make_df(spark, "k string, t int, id int", rows), ["k"], "t", percentiles
    )
    assert_same_rows(result.collect(), expected)
