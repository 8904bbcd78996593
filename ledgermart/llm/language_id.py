"""Language identification for documents and for spans within mixed-language documents.

A word's candidates are the languages that use its script. Each candidate is scored with hashed
character n-grams. Viterbi decoding over those scores, with a penalty for every language switch,
labels the spans. Prediction is a single pass over the rows, without a shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_position,
    arrow_udf,
    desc,
    expr,
    get,
    inline,
    lit,
)

from ledgermart.llm.batches import Batches, Words, text_chunks, text_slices
from ledgermart.llm.columns import (
    pack_rows,
    text_or_empty,
    deterministic_uniform,
    unpack_rows,
)

UNDETERMINED = "und"
MAX_LANGUAGES = 255

# Inclusive Unicode ranges of the main scripts. All other letters count as one additional script.
_SCRIPT_RANGES = {
    "Latin": [(0x0041, 0x02AF), (0x1E00, 0x1EFF), (0xFF21, 0xFF5A)],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "Han": [(0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}
# Script 0 is reserved for non-letters, and script 1 for letters outside these ranges.
_NUM_SCRIPTS = len(_SCRIPT_RANGES) + 2
# A language uses a script if that script accounts for at least this share of its letters.
_MIN_SCRIPT_SHARE = 0.02
_MAX_NGRAM_LENGTH = 4
_FEATURE_BITS = 16
_NUM_FEATURES = 2**_FEATURE_BITS
_SMOOTHING = 0.01
_EXCLUDED_SCORE = -1e4
_CHUNK_BYTES = 2**22
_WORD_BATCH_SIZE = 10_000
_PREDICTION_SCHEMA = (
    "lang string, score double, spans array<struct<start: int, end: int, lang: string>>"
)


@dataclass(frozen=True)
class LanguageProfiles:
    """Trained model parameters. The arrays have one column per language, most frequent first."""

    languages: tuple[str, ...]
    log_priors: np.ndarray
    gram_scores: np.ndarray
    scripts: np.ndarray


def train_language_profiles(
    docs: DataFrame, *, sample_per_language: int = 5000
) -> LanguageProfiles:
    """Train profiles on ``text`` and ``lang``, skipping rows where either is null or empty.

    About ``sample_per_language`` texts per language are sampled by hash and deduplicated. Input
    with no labelled rows produces empty profiles. More than ``MAX_LANGUAGES`` distinct labels
    raise ``ValueError``, which bounds the profiles at 70 MB.
    """
    labelled = docs.select(
        text_or_empty("lang").alias("lang"), text_or_empty().alias("text")
    )
    labelled = labelled.filter("lang <> '' AND text <> ''")
    distinct_count = approx_count_distinct("text").alias("texts")
    doc_counts = (
        labelled.groupBy("lang").agg(distinct_count).orderBy(desc("texts"), "lang")
    )
    doc_counts = dict(doc_counts.take(MAX_LANGUAGES + 1))
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    counts = np.zeros((_NUM_FEATURES + _NUM_SCRIPTS, len(doc_counts)))
    if doc_counts:
        doc_count = get(lit(list(doc_counts.values())), F.col("language"))
        counts_df = (
            labelled.withColumn(
                "language", array_position(lit(list(doc_counts)), F.col("lang")) - 1
            )
            .filter(
                deterministic_uniform(F.col("text")) * doc_count < sample_per_language
            )
            .select("language", "text")
            .distinct()
            .mapInArrow(_count_features, "feature long, language long, count long")
            .groupBy("feature", "language")
            .sum("count")
        )
        features, languages, totals = (
            column.to_numpy() for column in counts_df.toArrow().columns
        )
        counts[features, languages] = totals
    ngrams, scripts = (
        part / part.sum(axis=0).clip(1) for part in np.split(counts, [_NUM_FEATURES])
    )
    # Scores are relative to an unseen n-gram. Every letter is in one n-gram of each length.
    scores = np.log1p(ngrams * _NUM_FEATURES / _SMOOTHING) / _MAX_NGRAM_LENGTH
    return LanguageProfiles(
        tuple(doc_counts),
        np.log(np.array(list(doc_counts.values()), np.float32)),
        scores.astype(np.float32),
        (scripts >= _MIN_SCRIPT_SHARE).astype(np.float32),
    )


def identify_languages(
    docs: DataFrame, profiles: LanguageProfiles, *, switch_penalty: float = 12.0
) -> DataFrame:
    """Add ``lang_pred``, ``lang_score`` and ``lang_spans`` to each row, based only on ``text``.

    Spans are zero-based [start, end) word ranges with their ``lang``. The prediction is the
    language with the most letters, with ties going to the more frequent language. The score, from 0
    to 1, is its share of the letters times its probability on those words; letters in a script it
    doesn't use lower the score. Text that is null or has no letters gets ``und``, a score of 0 and
    no spans, as does all text if the profiles are empty. Text is never truncated, duplicate rows
    get identical predictions, and empty input produces empty output.

    Args:
        switch_penalty: cost of a language switch, in natural log-odds.
    """
    chunk_bytes = _CHUNK_BYTES * 4 // max(4, len(profiles.languages))

    @arrow_udf(_PREDICTION_SCHEMA)
    def predict(texts: pa.Array) -> pa.Array:
        chunks = (texts[rows] for rows in text_slices(texts, chunk_bytes))
        return pa.concat_arrays(
            [_predict(chunk, profiles, switch_penalty) for chunk in chunks]
        )

    prediction = expr(
        f"cast(struct('{UNDETERMINED}', 0, array()) AS struct<{_PREDICTION_SCHEMA}>)"
    )
    if profiles.languages:
        prediction = predict("text")
    # Wrap the prediction in a generator so a downstream filter doesn't evaluate the UDF twice.
    predictions_df = pack_rows(docs, text=text_or_empty()).select(
        "row", inline(array(prediction))
    )
    return unpack_rows(
        predictions_df,
        lang_pred=F.col("lang"),
        lang_score=F.col("score"),
        lang_spans=F.col("spans"),
    )


class _EncodedWords:
    """Words as a flat array of lowercase code points, with zero for separators and non-letters."""

    def __init__(self, words: pa.Array):
        joined = b" ".join(
            [b"", *words.cast(pa.binary()).to_numpy(zero_copy_only=False), b""]
        )
        code_points = np.frombuffer(
            joined.decode(errors="replace").encode("utf-32-le"), np.uint32
        )
        self.starts = np.flatnonzero(code_points[:-1] == ord(" "))
        lowercase_map = np.zeros(code_points.max() + 1, np.uint32)
        for code in np.flatnonzero(np.bincount(code_points)):
            lowercase_map[code] = (
                ord(chr(code).lower()[0]) if chr(code).isalpha() else 0
            )
        scripts = np.ones(len(lowercase_map), np.uint8)
        for script, ranges in enumerate(_SCRIPT_RANGES.values(), start=2):
            for first, last in ranges:
                scripts[first : last + 1] = script
        self.letters = lowercase_map.take(code_points)
        self.scripts = (scripts * (lowercase_map > 0)).take(code_points)

    def grams(self) -> Iterator[np.ndarray]:
        """For each n-gram length, yield the hashed feature at each position (0 if none starts)."""
        size = len(self.letters)
        padded = np.pad(self.letters, (0, _MAX_NGRAM_LENGTH))
        hashes = np.ones(size, np.uint32)
        has_letter = False
        within_word = True
        for offset in range(_MAX_NGRAM_LENGTH):
            letters = padded[offset : offset + size]
            hashes = ((hashes ^ hashes >> 15) + letters) * np.uint32(0x9E3779B1)
            has_letter = has_letter | (letters > 0)
            yield (hashes >> 32 - _FEATURE_BITS) * (has_letter & within_word)
            within_word = within_word & (letters > 0) if offset else True

    def per_word(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-position values for each word."""
        return np.add.reduceat(values, self.starts)


def _count_features(batches: Batches) -> Batches:
    for chunk in text_chunks(batches, _CHUNK_BYTES):
        languages = chunk["language"].to_numpy()
        for language in np.unique(languages):
            words = Words.of(chunk["text"].filter(languages == language))
            if not len(words.codes):
                continue
            encoded = _EncodedWords(words.distinct)
            weights = np.repeat(
                np.bincount(words.codes),
                np.diff([*encoded.starts, len(encoded.letters)]),
            )
            ngrams = sum(
                np.bincount(features, weights, _NUM_FEATURES)
                for features in encoded.grams()
            )
            scripts = np.bincount(encoded.scripts, weights, _NUM_SCRIPTS)
            ngrams[0] = scripts[0] = 0
            counts = np.concatenate([ngrams, scripts]).astype(np.int64)
            seen = np.flatnonzero(counts)
            yield pa.record_batch(
                {
                    "feature": seen,
                    "language": np.full(len(seen), language),
                    "count": counts[seen],
                }
            )


def _score_words(words: pa.Array, profiles: LanguageProfiles) -> tuple[np.ndarray, ...]:
    """Return each word's letter count and, per language, its in-script letter count and score."""
    encoded = _EncodedWords(words)
    script_counts = encoded.per_word(profiles.scripts.take(encoded.scripts, axis=0))
    scores = encoded.per_word(
        sum(profiles.gram_scores.take(ids, axis=0) for ids in encoded.grams())
    )
    scores[script_counts < script_counts.max(axis=1, keepdims=True)] = _EXCLUDED_SCORE
    return (
        encoded.per_word((encoded.letters > 0).astype(np.int32)),
        script_counts,
        scores,
    )


def _predict(
    texts: pa.Array, profiles: LanguageProfiles, penalty: float
) -> pa.StructArray:
    words = Words.of(texts)
    n_langs = len(profiles.languages)
    starts = range(0, len(words.distinct) + 1, _WORD_BATCH_SIZE)
    batches = (
        _score_words(words.distinct.slice(i, _WORD_BATCH_SIZE), profiles)
        for i in starts
    )
    word_lengths, script_counts, scores = map(np.concatenate, zip(*batches))
    word_lengths = word_lengths.take(words.codes)
    doc_idx = words.owners()
    path = viterbi_decode(scores, words, profiles.log_priors, penalty)

    coverage = np.bincount(
        doc_idx * n_langs + path, script_counts[words.codes, path], len(texts) * n_langs
    )
    coverage = coverage.reshape(len(texts), n_langs)
    predicted = coverage.argmax(axis=1)
    n_letters = np.bincount(doc_idx, word_lengths, len(texts))
    is_match = path == predicted[doc_idx]
    match_docs = doc_idx[is_match]
    match_codes = words.codes[is_match]
    logits = np.column_stack(
        [np.bincount(match_docs, col[match_codes], len(texts)) for col in scores.T]
    )
    logits = logits + profiles.log_priors
    odds = np.exp(logits - logits.max(axis=1, keepdims=True))
    confidence = odds[np.arange(len(texts)), predicted] / odds.sum(axis=1)

    labels = pa.array([*profiles.languages, UNDETERMINED])
    fields = {
        "lang": labels.take(np.where(n_letters > 0, predicted, n_langs)),
        "score": np.minimum(confidence * coverage.max(axis=1) / n_letters.clip(1), 1.0),
        "spans": _build_spans(path, doc_idx, words.offsets, labels, n_letters > 0),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def viterbi_decode(
    scores: np.ndarray, words: Words, log_priors: np.ndarray, penalty: float
) -> np.ndarray:
    """Return each word's language on the Viterbi path, given each distinct word's ``scores``.

    Texts are decoded in lockstep, sorted longest first, so step ``t`` is one contiguous slice.
    """
    lengths = np.diff(words.offsets)
    length_ranks = np.argsort(np.argsort(-lengths, kind="stable"))
    active_counts = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    bounds = np.concatenate([[0], np.cumsum(active_counts)])
    steps = np.arange(len(words.codes)) - np.repeat(words.offsets[:-1], lengths)
    positions = bounds[steps] + np.repeat(length_ranks, lengths)
    codes = np.empty_like(words.codes)
    codes[positions] = words.codes
    trellis = scores.take(codes, axis=0)
    trellis[: np.count_nonzero(lengths)] += log_priors
    transitions = [
        (slice(prev_start, prev_start + end - start), slice(start, end))
        for (prev_start, start), (_, end) in pairwise(pairwise(bounds.tolist()))
    ]
    for prev, curr in transitions:
        prev_scores = trellis[prev]
        prev_scores -= np.maximum.reduce(prev_scores, axis=1, keepdims=True)
        trellis[curr] += np.maximum(prev_scores, -penalty)
    path = trellis.argmax(axis=1)
    no_switch = trellis >= -penalty
    rows = np.arange(len(trellis))
    for prev, curr in reversed(transitions):
        np.copyto(path[prev], path[curr], where=no_switch[rows[prev], path[curr]])
    return path[positions]


def _build_spans(
    path: np.ndarray,
    doc_idx: np.ndarray,
    offsets: np.ndarray,
    labels: pa.Array,
    doc_mask: np.ndarray,
) -> pa.ListArray:
    bounds = np.flatnonzero(
        np.diff(doc_idx * len(labels) + path, prepend=-1, append=-1)
    )
    span_mask = doc_mask[doc_idx[bounds[:-1]]]
    starts = bounds[:-1][span_mask]
    ends = bounds[1:][span_mask]
    span_docs = doc_idx[starts]
    relative_bounds = [
        (pos - offsets[span_docs]).astype(np.int32) for pos in (starts, ends)
    ]
    languages = labels.take(path[starts])
    spans = pa.StructArray.from_arrays(
        [*relative_bounds, languages], ["start", "end", "lang"]
    )
    list_offsets = np.searchsorted(span_docs, np.arange(len(offsets))).astype(np.int32)
    return pa.ListArray.from_arrays(list_offsets, spans)
