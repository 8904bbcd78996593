from collections import Counter
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgermart.llm import substring_dedup
from ledgermart.llm.fm_index import FMIndex, WaveletTree
from ledgermart.llm.jobs import repeated_passages
from ledgermart.llm.substring_dedup import remove_repeated_passages
from ledgermart.plain_sql import plain_sql
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.llm.made_up import generate_text, table, with_clashing_columns, split_words


def encode_symbols(symbols):
    return np.unique(symbols, return_inverse=True)[1]


def test_wavelet_tree_rank_matches_linear_scan():
    symbols = encode_symbols(np.random.default_rng(0).zipf(1.4, 640))
    tree = WaveletTree(symbols)
    alphabet = np.arange(symbols.max() + 1)
    positions = np.tile(np.arange(len(symbols) + 1)[:, None], len(alphabet))
    expected = np.pad(np.cumsum(symbols[:, None] == alphabet, axis=0), ((1, 0), (0, 0)))
    assert np.array_equal(tree.rank(alphabet, positions), expected)


def longest_matches(text, stream, min_count, max_length):
    text, stream = tuple(text), tuple(stream)
    lengths = range(1, max_length + 1)
    ngram_counts = Counter(
        text[i : i + n] for n in lengths for i in range(len(text) - n + 1)
    )
    return [
        sum(
            i + n <= len(stream) and ngram_counts[stream[i : i + n]] >= min_count
            for n in lengths
        )
        for i in range(len(stream))
    ]


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(0, 3), min_size=1), st.integers(1, 2), st.integers(1, 9))
def test_matching_statistics_equal_brute_force(symbols, min_count, max_length):
    text = encode_symbols(symbols)
    stream = np.concatenate([text, text[::-1]])
    actual = FMIndex(text, max_length).matching_statistics(
        stream, np.full(len(stream), min_count)
    )
    assert actual.tolist() == longest_matches(text, stream, min_count, max_length)


def test_matches_span_chunk_boundaries_in_long_stream():
    rng = np.random.default_rng(1)
    text = np.tile(rng.zipf(1.5, 700), 4)
    text[rng.integers(len(text), size=60)] = 0
    text = encode_symbols(text)
    actual = FMIndex(text, 35).matching_statistics(text, np.full(len(text), 2))
    assert actual.tolist() == longest_matches(text, text, 2, 35)


def edge_case_documents(window):
    rng = Random(3)
    shared_text, at_threshold, below_threshold = (
        generate_text(rng, size) for size in (3 * window, window, window - 1)
    )
    long_text = generate_text(rng, 3000)
    edited_text = " ".join(
        "changed" if i % 97 == 0 else word for i, word in enumerate(long_text.split())
    )
    texts = [
        None,
        "",
        " \t\n",
        below_threshold,
        below_threshold,
        long_text,
        edited_text,
        "la " * 2500,
        "one two three " * 40,
    ]
    texts += [
        f"{shared_text}\n\n{generate_text(rng, 5)} {shared_text}",
        shared_text.upper(),
    ]
    texts.append(shared_text.replace(" ", "\x0b"))
    texts += [
        f"{generate_text(rng, 12)} {at_threshold} {generate_text(rng, 12)}"
        for _ in range(40)
    ]
    texts += [
        f"{generate_text(rng, 40)} {below_threshold} {generate_text(rng, 40)}"
        for _ in range(5)
    ]
    texts += [generate_text(rng, 2 * window)] * 30 + [
        "no\xa0break " + generate_text(rng, 50)
    ]
    duplicate_row = (500, generate_text(rng, 60))
    duplicate_id_rows = [
        (doc_id, generate_text(rng, 50)) for doc_id in (None, None, 5, 5)
    ]
    return [*enumerate(texts), duplicate_row, duplicate_row, *duplicate_id_rows]


def brute_force_dedup(rows, window):
    tokenized_docs = [tuple(split_words(text)) for _, text in rows]
    ngram_counts = Counter(
        t[i : i + window] for t in tokenized_docs for i in range(len(t) - window + 1)
    )
    for (doc_id, _), words in zip(rows, tokenized_docs):
        starts = (
            i for i in range(len(words)) if ngram_counts[words[i : i + window]] > 1
        )
        removed_positions = {i + offset for i in starts for offset in range(window)}
        remaining_words = tuple(
            word for i, word in enumerate(words) if i not in removed_positions
        )
        yield doc_id, remaining_words, tuple(sorted(removed_positions))


@pytest.mark.parametrize("window, shard_words", [(35, 500_000), (35, 300), (4, 2000)])
def test_deduplication_matches_brute_force_across_shard_sizes(
    spark, window, shard_words, request
):
    if shard_words < 1000:
        request.getfixturevalue("as_if_huge")
    rows = edge_case_documents(window)
    docs = with_clashing_columns(table(spark, "documents", rows), "removed_spans")
    result = remove_repeated_passages(docs, window, shard_words=shard_words)
    assert result.columns == docs.columns
    actual = [
        (
            doc_id,
            tuple(split_words(text)),
            tuple(i for span in spans for i in range(*span)),
        )
        for doc_id, text, spans in result.select(
            "doc_id", "text", "removed_spans"
        ).collect()
    ]
    assert_same_rows(actual, list(brute_force_dedup(rows, window)))


def test_duplicate_passages_do_not_cause_join_fanout(spark, monkeypatch):
    join_counts = []
    original_lookup = substring_dedup.lookup

    def lookup_spy(df, lookup_df, join_keys, **options):
        joined_df = original_lookup(df, lookup_df, join_keys, **options)
        if join_keys != ["anchor"]:
            join_counts.append(joined_df.count())
        return joined_df

    monkeypatch.setattr(substring_dedup, "lookup", lookup_spy)
    rng = Random(5)
    shared_text = generate_text(rng, 400)
    rows = [
        *enumerate(
            [shared_text] * 30
            + [f"{shared_text} {generate_text(rng, 9)}" for _ in range(30)]
        )
    ]
    result = remove_repeated_passages(table(spark, "documents", rows))
    actual = [(row.doc_id, tuple(split_words(row.text))) for row in result.collect()]
    assert_same_rows(actual, [row[:2] for row in brute_force_dedup(rows, 35)])
    assert sum(join_counts) <= len(rows)


def test_preserves_whitespace_in_remaining_text(spark):
    rows = [
        (1, " keep\ta b c\n\nthis  too\n"),
        (2, "x\ny a  b c"),
        (3, None),
        (4, " a\tb "),
    ]
    result = remove_repeated_passages(table(spark, "documents", rows), window=3)
    expected = [(1, " keep\tthis  too\n"), (2, "x\ny "), (3, None), (4, " a\tb ")]
    assert_same_rows(result.select("doc_id", "text").collect(), expected)


def test_job_matches_reference_sql(spark, generated):
    result = repeated_passages(spark, generated)
    assert_matches_sql(result, generated, plain_sql("repeated_passages"))
