import math
from itertools import combinations

import numpy as np
import pytest

from ledgermart.llm.embedding_dedup import embedding_groups
from ledgermart.llm.jobs import embedding_near_duplicates
from tests.comparison import assert_same_rows
from tests.llm.made_up import (
    reference_components,
    min_id,
    table,
    with_clashing_columns,
    write_corpus,
)


def brute_force_dedup(rows, threshold=0.9):
    ids = [vec_id for vec_id, _ in rows]
    unit_vectors = {}
    for i, (_, vector) in enumerate(rows):
        values = np.array(vector or [0], np.float32).astype(np.float64)
        if np.isfinite(values).all() and values.any():
            unit_vectors[i] = values / np.linalg.norm(values)
    pairs = (
        (a, b)
        for a, b in combinations(unit_vectors, 2)
        if len(unit_vectors[a]) == len(unit_vectors[b])
    )
    edges = [(a, b) for a, b in pairs if unit_vectors[a] @ unit_vectors[b] >= threshold]
    degrees = np.bincount(np.ravel(edges), minlength=len(rows)).tolist()
    component_ids = [
        min_id(ids, members) for members in reference_components(len(rows), edges)
    ]
    return [(*row, row[0] == row[2]) for row in zip(ids, degrees, component_ids)]


def edge_case_vectors(count):
    rng = np.random.default_rng(2)
    centroids = rng.normal(size=(count // 6, 24)) * np.geomspace(3, 0.5, 24)
    samples = centroids[rng.integers(len(centroids), size=count)] + rng.normal(
        0, 0.5, (count, 24)
    )
    vectors = [
        *samples.tolist(),
        *[samples[0].tolist()] * 50,
        (samples[1] * 1e30).tolist(),
    ]
    vectors += [None, [], [0.0] * 24, [1.0, 2.0], [2.0, 4.1], [-1.0, -2.0], [5.0]]
    vectors += [
        [invalid, *samples[0, 1:]] for invalid in (None, math.nan, math.inf, -math.inf)
    ] * 2
    rows = list(zip(rng.permutation(len(vectors)).tolist(), vectors))
    return [*rows, rows[2], (None, vectors[3]), (None, None)]


def test_job_matches_brute_force_across_multiple_blocks(spark, tmp_path):
    rows = edge_case_vectors(1100)
    result = embedding_near_duplicates(spark, write_corpus(tmp_path, embeddings=rows))
    assert [dtype for _, dtype in result.dtypes] == [
        "bigint",
        "bigint",
        "bigint",
        "boolean",
    ]
    assert_same_rows(result.collect(), brute_force_dedup(rows))


def test_small_tiles_find_all_similar_pairs(spark, as_if_large):
    rows = edge_case_vectors(150)
    vectors = with_clashing_columns(table(spark, "embeddings", rows), "vector", "node")
    result = embedding_groups(vectors, 0.93, tile_values=16 * 24)
    assert_same_rows(result.collect(), brute_force_dedup(rows, 0.93))


def test_applies_threshold_in_double_precision(spark):
    def make_vector(cosine, scale=1.0):
        return [
            scale * cosine,
            scale * math.copysign(math.sqrt(1 - cosine**2), cosine - 0.9),
        ]

    rows = [
        (1, [1e-300, 0.0]),
        (2, make_vector(0.9 + 1e-12, 1e300)),
        (3, make_vector(0.9 - 1e-12)),
    ]
    result = embedding_groups(
        table(spark, "vec_id long, embedding array<double>", rows)
    )
    assert_same_rows(
        result.collect(), [(1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True)]
    )


def test_handles_empty_input_and_rejects_out_of_range_threshold(spark):
    empty_df = table(spark, "embeddings", [])
    assert embedding_groups(empty_df).collect() == []
    with pytest.raises(ValueError):
        embedding_groups(empty_df, 90)
