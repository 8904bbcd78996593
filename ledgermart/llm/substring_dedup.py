"""Exact substring deduplication: remove all repeated passages using one FM-index per shard.

Searching every shard for every document would be quadratic, so text is partitioned by content:

1. Each window has an *anchor* (minimizer), its short phrase with the minimum hash. Identical
   windows share an anchor, so a window whose anchor is unique in the corpus can be skipped.
2. Each repeated anchor is assigned to a *group*. Adjacent windows in a group are merged into a
   passage, and identical passages are deduplicated into one row with a count.
3. Each shard holds complete groups, indexes their passages and queries the index with them. A
   position whose matching statistic reaches the window length starts a repeated window.
4. The unique windows are returned and subtracted from the candidates. Each has a single location
   in the corpus, so results never need to be propagated to the copies of a passage.

Hashes are used only for partitioning. The index compares the actual words.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    concat,
    count,
    expr,
    flatten,
    floor,
    get,
    inline,
    isnull,
    lit,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from ledgermart.llm.batches import Batches, Words, map_shards, text_chunks
from ledgermart.llm.columns import (
    WHITESPACE_PATTERN,
    WORD_PATTERN,
    document_key,
    join_document_results,
    pack_rows,
    text_or_empty,
    unpack_rows,
)
from ledgermart.llm.fm_index import FMIndex
from ledgermart.operators.joins import lookup
from ledgermart.operators.sizing import get_shuffle_partitions
from ledgermart.storage.scratch import checkpoint, checkpointed

_ANCHOR_WORDS = 8
# An anchor with at most this many occurrences is grouped by a text block that contains it, so that
# near duplicates are shuffled as long passages. A more frequent anchor gets its own group.
_OCCURRENCE_THRESHOLD = 16
_BLOCK_WORDS = 960
_CHUNK_BYTES = 2**20
_SPANS_TYPE = "array<struct<start: int, end: int>>"
_PASSAGE_SQL = "array_join(slice(words, start + 1, weight), ' ')"


def remove_repeated_passages(
    docs: DataFrame, window: int = 35, *, shard_words: int = 500_000
) -> DataFrame:
    """Remove every sequence of ``window`` words that occurs more than once in the corpus.

    All occurrences are removed, including repeats within a document, and matching uses the original
    input. Returns every row with its remaining ``text`` and ``removed_spans``, the sorted,
    zero-based [start, end) ranges of removed words. Whitespace after a removed word is removed too.

    Null text stays null, and text shorter than the window is unchanged. Duplicate rows match each
    other, so both lose their words. IDs may be null or non-unique. Empty input yields empty output.

    Args:
        docs: rows with ``doc_id`` and ``text``.
        shard_words: approximate words per index. Bounds memory without affecting the result.
    """
    if not 1 <= window <= shard_words:
        raise ValueError("window must be between 1 and shard_words")
    texts = docs.select(document_key().alias("key"), text_or_empty().alias("text"))
    spans = _find_repeated_spans(texts, window, shard_words)
    text = col("row.text").cast("string")
    return unpack_rows(
        join_document_results(pack_rows(docs, key=document_key()), spans),
        text=when(isnull("spans"), text).otherwise(_remove_spans(text, col("spans"))),
        removed_spans=coalesce("spans", array().cast(_SPANS_TYPE)),
    )


@checkpointed
def _find_repeated_spans(texts: DataFrame, window: int, shard_words: int) -> DataFrame:
    """Return the word ``spans`` to remove for each document ``key`` with repeated text."""
    candidates = _assign_window_groups(texts, window)
    passages = _deduplicate_passages(_extract_passages(texts, candidates, window))
    unique_ranges = _find_unique_ranges(passages, window, shard_words)
    unique_ranges = checkpoint(
        unique_ranges.groupBy("key").agg(expr("collect_list((start, end)) AS gaps"))
    )
    repeated_starts = _subtract_ranges(
        col("ranges"), coalesce("gaps", array().cast(_SPANS_TYPE))
    )
    word_spans = transform(
        repeated_starts, lambda span: span.withField("end", span.end + window - 1)
    )
    return (
        join_document_results(candidates, unique_ranges)
        .select("key", word_spans.alias("spans"))
        .filter("size(spans) > 0")
        .withColumn(
            "spans",
            _merge_ranges(col("spans"), lambda left, right: right.start <= left.end),
        )
    )


@checkpointed
def _assign_window_groups(texts: DataFrame, window: int) -> DataFrame:
    """Return each document's ``ranges`` of possibly repeated window starts, with their groups."""
    schema = f"key {dict(texts.dtypes)['key']}, runs array<struct<anchor:long,start:int,size:int>>"
    runs = checkpoint(texts.mapInArrow(partial(_find_anchors, window=window), schema))
    runs = runs.select("key", inline("runs"))
    block_hash = F.hash("key", expr(f"start div {_BLOCK_WORDS}"))
    anchor_groups = (
        runs.groupBy("anchor")
        .agg(count("*").alias("occurrences"), F.min(block_hash).alias("block"))
        .filter("occurrences > 1")
        .selectExpr(
            "anchor",
            f"if(occurrences <= {_OCCURRENCE_THRESHOLD}, block, anchor) AS group",
        )
    )
    candidate_runs = lookup(
        runs, checkpoint(anchor_groups), ["anchor"], required=True, few_per_key=True
    )

    def can_merge(left: Column, right: Column) -> Column:
        same_block = floor(left.start / _BLOCK_WORDS) == floor(
            right.start / _BLOCK_WORDS
        )
        return (left.end == right.start) & (left.group == right.group) & same_block

    return (
        candidate_runs.groupBy("key")
        .agg(
            expr(
                "sort_array(collect_set(struct(start, start + size AS end, group))) AS ranges"
            )
        )
        .withColumn("ranges", _merge_ranges(col("ranges"), can_merge))
    )


def _find_anchors(batches: Batches, window: int) -> Batches:
    """Split each document's windows into consecutive runs that share an anchor."""
    anchor_width = min(_ANCHOR_WORDS, window)
    for chunk in text_chunks(batches, _CHUNK_BYTES):
        words = Words.of(chunk["text"])
        doc_indices = words.owners()
        if len(doc_indices) < window:
            continue
        window_starts = np.flatnonzero(
            doc_indices[: len(doc_indices) - window + 1] == doc_indices[window - 1 :]
        )
        phrase_hashes = _hash_phrases(words, anchor_width)
        anchor_positions = _sliding_argmin(phrase_hashes, window - anchor_width + 1)[
            window_starts
        ]
        run_starts = np.flatnonzero(np.diff(anchor_positions, prepend=-1))
        run_doc_indices = doc_indices[window_starts[run_starts]]
        runs = pa.StructArray.from_arrays(
            [
                phrase_hashes[anchor_positions[run_starts]].view(np.int64),
                (window_starts[run_starts] - words.offsets[run_doc_indices]).astype(
                    np.int32
                ),
                np.diff(run_starts, append=len(window_starts)).astype(np.int32),
            ],
            ["anchor", "start", "size"],
        )
        offsets = np.searchsorted(run_doc_indices, np.arange(len(chunk) + 1)).astype(
            np.int32
        )
        yield pa.record_batch(
            {"key": chunk["key"], "runs": pa.ListArray.from_arrays(offsets, runs)}
        )


def _hash_phrases(words: Words, width: int) -> np.ndarray:
    word_bytes = words.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64
    ).take(words.codes)
    phrase_hashes = np.zeros(len(word_hashes) - width + 1, np.uint64)
    for offset in range(width):
        phrase_hashes *= np.uint64(0x9E3779B97F4A7C15)
        phrase_hashes += word_hashes[offset : offset + len(phrase_hashes)]
    return phrase_hashes


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the first argmin of each window of ``width`` hashes, comparing the upper 32 bits."""
    minima = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        minima = np.minimum(minima[:-step], minima[step:])
        current_width = current_width + step
    return (minima & 0xFFFFFFFF).view(np.int64)


def _extract_passages(
    texts: DataFrame, candidates: DataFrame, window: int
) -> DataFrame:
    words = regexp_extract_all("text", lit(WORD_PATTERN), 0)
    return (
        join_document_results(texts, candidates, "inner")
        .select("key", "ranges", words.alias("words"))
        .select("key", "words", inline("ranges"))
        .withColumn("weight", col("end") - col("start") + window - 1)
        .selectExpr(
            "key",
            "start",
            "group",
            "weight",
            f"{_PASSAGE_SQL} AS passage",
            "1 AS copies",
        )
    )


def _deduplicate_passages(passages: DataFrame) -> DataFrame:
    """Deduplicate passages, summing ``copies`` and keeping one occurrence's ``key`` and ``start``."""
    return (
        passages.groupBy("group", "weight", "passage")
        .agg(
            F.sum("copies").alias("copies"),
            F.min(struct("key", "start")).alias("place"),
        )
        .select("place.*", "group", "weight", "passage", "copies")
    )


def _find_unique_ranges(
    passages: DataFrame, window: int, shard_words: int
) -> DataFrame:
    """Return the [start, end) ranges of windows that occur only once, by document ``key``.

    All groups are searched. Skewed groups are split into single windows and repartitioned by hash.
    """
    search = partial(
        map_shards,
        work=partial(_search_shard, window=window),
        schema=f"key {dict(passages.dtypes)['key']}, start int, end int",
        size=shard_words,
    )
    passages = checkpoint(passages)
    skewed_groups = _find_skewed_groups(passages, shard_words)
    if skewed_groups.isEmpty():
        return search(passages)
    passages = lookup(
        passages, skewed_groups, ["group"], few_per_key=True, identity=["key", "start"]
    )
    windows = (
        passages.filter("crowd IS NOT NULL")
        .selectExpr("key", "start AS shift", "copies", "split(passage, ' ') AS words")
        .withColumn("weight", lit(window))
        .withColumn("start", expr("explode(sequence(0, size(words) - weight))"))
        .selectExpr(
            "key",
            "shift + start AS start",
            "weight",
            f"{_PASSAGE_SQL} AS passage",
            "copies",
        )
        .withColumn("group", xxhash64("passage"))
    )
    return search(passages.filter("crowd IS NULL")).union(
        search(_deduplicate_passages(windows))
    )


@checkpointed
def _find_skewed_groups(passages: DataFrame, shard_words: int) -> DataFrame:
    """Return groups larger than a shard or one task's share, with their word count as ``crowd``."""
    total_words = passages.agg(F.sum("weight")).first()[0] or 0
    # Any block's group can reach this size, even when the corpus has no skew.
    min_threshold = _OCCURRENCE_THRESHOLD * _BLOCK_WORDS
    task_threshold = max(
        min_threshold, total_words // get_shuffle_partitions(passages.sparkSession)
    )
    group_sizes = passages.groupBy("group").agg(F.sum("weight").alias("crowd"))
    return group_sizes.filter(col("crowd") > min(task_threshold, shard_words))


def _search_shard(shard: pa.RecordBatch, window: int) -> pa.RecordBatch:
    words = Words.of(shard["passage"])
    separator = len(words.distinct)
    tokens = np.insert(words.codes, words.offsets[1:], separator)
    offsets = words.offsets + np.arange(len(words.offsets))
    # Every passage matches itself. Count the self-match only if the passage has multiple copies.
    min_matches = np.repeat(
        np.where(shard["copies"].to_numpy() > 1, 1, 2), np.diff(offsets)
    )
    min_matches[tokens == separator] = len(tokens) + 1
    is_repeated = (
        FMIndex(tokens, window).matching_statistics(tokens, min_matches) >= window
    )
    last_starts = np.repeat(offsets[1:] - 1 - window, np.diff(offsets))
    is_unique = ~is_repeated & (np.arange(len(tokens)) <= last_starts)
    starts, ends = np.flatnonzero(np.diff(is_unique, prepend=False)).reshape(-1, 2).T
    row_indices = np.searchsorted(offsets, starts, side="right") - 1
    shifts = shard["start"].to_numpy()[row_indices] - offsets[row_indices]
    return pa.record_batch(
        {
            "key": shard["key"].take(row_indices),
            "start": (starts + shifts).astype(np.int32),
            "end": (ends + shifts).astype(np.int32),
        }
    )


def _subtract_ranges(ranges: Column, gaps: Column) -> Column:
    """Subtract disjoint ``gaps`` from the disjoint ``ranges`` containing them, in sorted order."""
    starts = sort_array(concat(ranges.start, gaps.end))
    ends = sort_array(concat(ranges.end, gaps.start))
    return F.filter(
        arrays_zip(starts, ends).cast(_SPANS_TYPE), lambda span: span.start < span.end
    )


def _merge_ranges(
    ranges: Column, can_merge: Callable[[Column, Column], Column]
) -> Column:
    """Merge consecutive entries of the sorted ``ranges`` wherever ``can_merge`` is true."""

    def is_boundary(left: Column, right: Column) -> Column:
        return ~coalesce(can_merge(left, right), lit(False))

    first_spans = F.filter(
        ranges, lambda span, i: is_boundary(get(ranges, i - 1), span)
    )
    last_spans = F.filter(ranges, lambda span, i: is_boundary(span, get(ranges, i + 1)))
    return zip_with(
        first_spans, last_spans, lambda first, last: first.withField("end", last.end)
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    """Remove the words covered by ``spans`` from ``text``."""

    def join_remaining(tokens: Column) -> Column:
        starts = array_prepend(spans.end, 0)
        ends = array_append(spans.start, size(tokens))
        segments = zip_with(
            starts, ends, lambda start, end: F.slice(tokens, start + 1, end - start)
        )
        return array_join(flatten(segments), "")

    # Pass the tokens as a lambda argument so the text is split once rather than once per segment.
    wrapped_tokens = array(
        regexp_extract_all(text, lit(f"{WORD_PATTERN}{WHITESPACE_PATTERN}*"), 0)
    )
    return concat(
        regexp_extract(text, f"^{WHITESPACE_PATTERN}*", 0),
        transform(wrapped_tokens, join_remaining)[0],
    )
