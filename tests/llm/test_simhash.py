from itertools import combinations
from random import Random

import numpy as np
import pytest
import xxhash

from ledgermart.llm.components import union_components
from ledgermart.llm.gray_index import GrayIndex, gray_rank
from ledgermart.llm.jobs import simhash_near_duplicates
from ledgermart.llm.simhash import drop_near_duplicates, simhash_groups
from tests.comparison import assert_same_rows
from tests.llm.made_up import (
    reference_components,
    min_id,
    generate_text,
    table,
    with_clashing_columns,
    split_words,
    write_corpus,
)


def test_gray_rank_inverts_gray_code():
    ranks = np.random.default_rng(0).integers(2**64, size=100, dtype=np.uint64)
    assert np.array_equal(gray_rank(ranks ^ ranks >> 1), ranks)


@pytest.mark.parametrize(
    "size, max_distance", [(0, 3), (1, 3), (2, 64), (900, 0), (2500, 3)]
)
def test_gray_index_finds_each_close_pair_in_bucket_once(size, max_distance):
    rng = np.random.default_rng(size)
    fingerprints = rng.choice(rng.integers(2**64, size=4, dtype=np.uint64), size)
    for _ in range(3):
        fingerprints ^= np.uint64(1) << rng.integers(64, size=size, dtype=np.uint64)
    buckets = rng.integers(3, size=size)
    within_distance = (
        np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance
    )
    expected = np.argwhere(
        np.triu(within_distance & (buckets[:, None] == buckets), 1)
    ).tolist()
    roots, actual = np.arange(size), []
    for left, right in GrayIndex(fingerprints, buckets).close_pairs(max_distance):
        actual += np.sort([left, right], axis=0).T.tolist()
        union_components(roots, left, right)
    assert sorted(actual) == expected
    assert roots.tolist() == list(map(min, reference_components(size, expected)))


def reference_fingerprint(text):
    words = split_words(
        "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    )
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    bit_counts = (
        np.array(hashes, np.uint64)[:, None] >> np.arange(64, dtype=np.uint64) & 1
    ).sum(axis=0)
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


@pytest.fixture(scope="module")
def rows():
    rng = Random(5)
    mutated_words = generate_text(rng, 900).split()
    texts = [None, "", " \n", "one", "ONE", "one two", "É", "é"]
    for _ in range(60):
        mutated_words[rng.randrange(len(mutated_words))] = "edited"
        texts.append(" ".join(mutated_words))
    texts += [generate_text(rng, 30)] * 40 + [generate_text(rng, 30) for _ in range(20)]
    texts.append(generate_text(rng, 70_000))
    ids = rng.sample(range(-50, 500), len(texts))
    return [
        *zip(ids, texts),
        (None, "one"),
        (None, "alone"),
        (600, "twice"),
        (600, "twice"),
    ]


@pytest.fixture(scope="module")
def groups(rows):
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    pairs = combinations(range(len(rows)), 2)
    edges = [
        (a, b) for a, b in pairs if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    ]
    ids = [doc_id for doc_id, _ in rows]
    components = reference_components(len(rows), edges)
    distances = (
        (fingerprints[a] ^ fingerprints[b]).bit_count()
        for a, members in enumerate(components)
        for b in members
    )
    assert max(distances) > 3, "some group should hang together only by a chain"
    return [
        (*row, min_id(ids, members), members)
        for *row, members in zip(ids, fingerprints, components)
    ]


def test_job_matches_brute_force(spark, tmp_path, rows, groups):
    result = simhash_near_duplicates(spark, write_corpus(tmp_path, documents=rows))
    expected = [
        (doc_id, f"{fingerprint:016x}", group_id)
        for doc_id, fingerprint, group_id, _ in groups
    ]
    assert_same_rows(result.collect(), expected)


def test_splitting_skewed_buckets_preserves_groups(spark, rows, groups):
    result = simhash_groups(table(spark, "documents", rows), shard_rows=8).drop(
        "fingerprint"
    )
    assert_same_rows(
        result.collect(), [(doc_id, group_id) for doc_id, _, group_id, _ in groups]
    )


def test_deduplication_keeps_one_row_per_group(spark, rows, groups):
    docs = with_clashing_columns(table(spark, "documents", rows))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    representatives = {members: (group_id,) for *_, group_id, members in groups}
    assert_same_rows(
        [row[:1] for row in deduplicated_df.collect()], list(representatives.values())
    )
