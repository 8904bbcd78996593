"""Score whole documents with a recurrent language model trained on the corpus.

Documents are tokenized into ASCII-lowercased words plus an end token. The most frequent words get
their own symbols in the network. Every other word maps to a suffix symbol and receives a smoothed
share of that symbol's probability, so all corpus words are modeled without a generic unknown token.

Training runs for one epoch, split into rounds. In each round, every partition trains a copy of the
network on a subset of its rows, and the copies are averaged, weighted by token count.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    log10,
    monotonically_increasing_id,
    octet_length,
    pmod,
    xxhash64,
)

from ledgermart.llm.batches import Batches, Words, sum_over_partitions, text_chunks
from ledgermart.llm.columns import text_or_empty
from ledgermart.llm.gru import CLASS_SIZE, END_TOKEN, Network
from ledgermart.operators.joins import lookup
from ledgermart.storage.scratch import checkpoint, checkpointed

# Additive smoothing constant, applied to every token count including unseen tokens.
_PSEUDO_COUNT = 0.5
# Symbol 0 is the end token, followed by the hashed suffixes. Word symbols start at this ID.
_FIRST_WORD_ID = 512
# Words below this count are modeled better by a shared suffix symbol than by a dedicated one.
_MIN_WORD_COUNT = 20
_MAX_VOCAB_WORD_BYTES = 32
_CHUNK_BYTES = 2**23


@dataclass(frozen=True)
class Vocabulary:
    """Frequent ``words`` by descending ``counts``. The first ``known`` have their own symbols."""

    words: pa.Array
    counts: np.ndarray
    known: int

    def encode(self, distinct_words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's symbol and count. Out-of-vocabulary words have a count of 0."""
        ranks = (
            pc.index_in(distinct_words, self.words)
            .fill_null(len(self.words))
            .to_numpy()
        )
        symbols = np.where(
            ranks < self.known, _FIRST_WORD_ID + ranks, _suffix_symbols(distinct_words)
        )
        return symbols, np.append(self.counts, 0)[ranks]

    def symbols_only(self) -> "Vocabulary":
        """Return only the words with their own symbols, which is all that training needs."""
        words = self.words.take(np.arange(self.known))
        return Vocabulary(words, self.counts[: self.known], self.known)


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and the statistics of its training corpus.

    Attributes:
        rare_counts: ``word`` and ``count`` of each out-of-vocabulary word; grows with the corpus.
        masses: the total smoothed count of the tokens mapped to each symbol.
    """

    network: Network
    vocabulary: Vocabulary
    rare_counts: DataFrame
    masses: np.ndarray
    documents: int
    tokens: int
    distinct_tokens: int


def train_language_model(
    docs: DataFrame,
    *,
    hidden_size: int = 16,
    num_classes: int = 32,
    window: int = 16,
    rounds: int = 3,
    learning_rate: float = 0.015,
    most_frequent_words: int = 4_000_000,
    seed: int = 0,
) -> LanguageModel:
    """Train a model on the ``text`` column. Nulls are treated as empty, and duplicates all count.

    Empty input yields an untrained model that still produces finite scores.

    Args:
        hidden_size: the size of the recurrent hidden state.
        num_classes: the number of classes in the network, each of 64 symbols. Must exceed 8.
        window: the truncated backpropagation length. The hidden state carries across windows.
        rounds: how many times the per-partition networks are averaged during the epoch.
        most_frequent_words: the maximum vocabulary size. Tasks receive the counts of words of up to
            32 bytes that occur at least once per this many tokens. The other counts are joined.
    """
    if num_classes * CLASS_SIZE <= _FIRST_WORD_ID:
        raise ValueError(f"classes must be over {_FIRST_WORD_ID // CLASS_SIZE}")
    texts = docs.select(text_or_empty().alias("text"))
    counts = texts.mapInArrow(_count_tokens, "word string, symbol int, count long")
    counts = checkpoint(
        counts.groupBy("word", "symbol").agg(F.sum("count").alias("count"))
    )
    token_counts, distinct_counts = np.zeros((2, num_classes * CLASS_SIZE), np.int64)
    for symbol, *totals in (
        counts.groupBy("symbol").agg(F.sum("count"), count("*")).collect()
    ):
        token_counts[symbol], distinct_counts[symbol] = totals

    is_frequent = col("count") >= math.ceil(token_counts.sum() / most_frequent_words)
    is_frequent &= octet_length("word").between(1, _MAX_VOCAB_WORD_BYTES)
    frequent_words = counts.filter(is_frequent).toArrow()
    frequent_words = frequent_words.sort_by(
        [("count", "descending"), ("word", "ascending")]
    )
    word_counts = frequent_words["count"].to_numpy()
    num_known = min(
        int((word_counts >= _MIN_WORD_COUNT).sum()), len(token_counts) - _FIRST_WORD_ID
    )
    vocabulary = Vocabulary(
        frequent_words["word"].combine_chunks(), word_counts, num_known
    )
    masses = _compute_symbol_masses(
        token_counts + _PSEUDO_COUNT * distinct_counts, frequent_words[:num_known]
    )

    network = Network.untrained(masses, hidden_size, seed)
    for round_idx in range(rounds):
        round_texts = texts.filter(
            pmod(xxhash64(lit(seed), "text"), lit(rounds)) == round_idx
        )
        rate = learning_rate * (1 - round_idx / rounds)
        train_fn = partial(
            _train_partition, network, vocabulary.symbols_only(), window, rate
        )
        weighted_sums = sum_over_partitions(round_texts, train_fn)
        if tokens_seen := weighted_sums[0]:
            network = network.with_weights(
                (weighted_sums[1:] / tokens_seen).astype(np.float32)
            )
    corpus_stats = (
        int(total)
        for total in (
            token_counts[END_TOKEN],
            token_counts.sum(),
            distinct_counts.sum(),
        )
    )
    rare_counts = counts.filter(~is_frequent).drop("symbol")
    return LanguageModel(network, vocabulary, rare_counts, masses, *corpus_stats)


@checkpointed
def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each row.

    ``score`` is the model's log10 probability of the full, untruncated text. ``base_score`` is the
    smoothed unigram baseline, and ``n_known`` counts the tokens seen in training. Null or empty
    text is scored as a single end token. Null IDs and duplicate rows are scored normally, extra
    columns are ignored, and empty input yields empty output.
    """
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    score_fn = partial(
        _score_partition, model.network, model.vocabulary, model.masses, model.documents
    )
    schema = (
        f"doc_id {texts.dtypes[0][1]}, n_tokens long, n_known long, log_counts double,"
        " log_shares double, rare array<string>"
    )
    scored = texts.mapInArrow(score_fn, schema).withColumn(
        "row", monotonically_increasing_id()
    )
    scored = checkpoint(scored)
    rare_tokens = scored.select("row", explode("rare").alias("word"))
    rare_stats = (
        lookup(
            rare_tokens, model.rare_counts, ["word"], few_per_key=True, required=True
        )
        .groupBy("row")
        .agg(
            count("*").alias("rare_known"),
            F.sum(log10(col("count") / _PSEUDO_COUNT + 1)).alias("rare_gain"),
        )
    )
    log_counts = col("log_counts") + coalesce("rare_gain", lit(0.0))
    log_total = math.log10(model.tokens + _PSEUDO_COUNT * (model.distinct_tokens + 1))
    return scored.join(rare_stats, "row", "left").select(
        "doc_id",
        "n_tokens",
        expr("n_known + coalesce(rare_known, 0) AS n_known"),
        (log_counts - col("n_tokens") * log_total).alias("base_score"),
        (log_counts + col("log_shares")).alias("score"),
    )


def _suffix_symbols(words: pa.Array) -> np.ndarray:
    """Hash the last three bytes of each word to a suffix symbol."""
    suffixes = pc.binary_slice(pc.ascii_lpad(words, 3).cast(pa.binary()), -3, 2**31 - 1)
    suffix_bytes = np.frombuffer(
        suffixes.buffers()[2] or b"", np.uint8, 3 * len(words)
    ).reshape(-1, 3)
    hashes = (
        suffix_bytes.astype(np.uint32)
        @ np.uint32([1, 2**8, 2**16])
        * np.uint32(0x9E3779B1)
        >> 16
    )
    return (1 + hashes % (_FIRST_WORD_ID - 1)).astype(np.int32)


def _count_tokens(batches: Batches) -> Batches:
    """Yield token counts per chunk, representing the end token as the empty string."""
    for chunk in text_chunks(batches, 2 * _CHUNK_BYTES):
        words = Words.of(pc.ascii_lower(chunk["text"]))
        yield pa.record_batch(
            {
                "word": pa.concat_arrays(
                    [words.distinct, pa.array([""], words.distinct.type)]
                ),
                "symbol": np.append(
                    _suffix_symbols(words.distinct), np.int32(END_TOKEN)
                ),
                "count": np.append(np.bincount(words.codes), len(chunk)),
            }
        )


def _compute_symbol_masses(
    suffix_masses: np.ndarray, known_words: pa.Table
) -> np.ndarray:
    """Reassign the smoothed counts of ``known_words`` from suffix symbols to their own symbols."""
    word_masses = known_words["count"].to_numpy() + _PSEUDO_COUNT
    masses = suffix_masses - np.bincount(
        known_words["symbol"].to_numpy(), word_masses, len(suffix_masses)
    )
    masses[END_TOKEN] = max(masses[END_TOKEN], _PSEUDO_COUNT)
    masses[END_TOKEN + 1 : _FIRST_WORD_ID] += _PSEUDO_COUNT
    masses[_FIRST_WORD_ID : _FIRST_WORD_ID + len(word_masses)] = word_masses
    # Give a negligible nonzero mass to symbols that a small corpus leaves unused.
    return masses.clip(1e-6)


def _train_partition(
    network: Network, vocabulary: Vocabulary, window: int, rate: float, batches: Batches
) -> np.ndarray:
    """Train on a partition and return its token count, then the weights scaled by that count."""
    tokens_seen = 0

    def encode_chunk(chunk: pa.RecordBatch) -> np.ndarray:
        nonlocal tokens_seen
        words = Words.of(pc.ascii_lower(chunk["text"]))
        symbols, _ = vocabulary.encode(words.distinct)
        tokens_seen += len(words.codes) + len(chunk)
        return np.insert(symbols.take(words.codes), words.offsets[1:], END_TOKEN)

    trained = network.trained(
        map(encode_chunk, text_chunks(batches, _CHUNK_BYTES)), window, rate
    )
    return tokens_seen * np.append(1.0, trained.flat)


def _score_partition(
    network: Network,
    vocabulary: Vocabulary,
    masses: np.ndarray,
    documents: int,
    batches: Batches,
) -> Batches:
    """Score documents, treating out-of-vocabulary words as unseen and listing them in ``rare``."""
    log_masses = np.log10(masses)
    for chunk in text_chunks(batches, _CHUNK_BYTES):
        words = Words.of(pc.ascii_lower(chunk["text"]))
        symbols, counts = vocabulary.encode(words.distinct)
        tokens = np.insert(words.codes, words.offsets[1:], len(words.distinct))
        offsets = words.offsets + np.arange(len(words.offsets))
        rare_positions = np.flatnonzero((counts == 0).take(words.codes))
        symbols, counts = np.append(symbols, END_TOKEN), np.append(counts, documents)
        num_known, log_counts, log_symbol_masses = (
            np.add.reduceat(values.take(tokens), offsets[:-1])
            for values in (
                np.sign(counts),
                np.log10(counts + _PSEUDO_COUNT),
                log_masses[symbols],
            )
        )
        log_probs = network.log_likelihoods(symbols.take(tokens), offsets) / math.log(
            10
        )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_tokens": np.diff(offsets),
                "n_known": num_known,
                "log_counts": log_counts,
                "log_shares": log_probs - log_symbol_masses,
                "rare": pa.ListArray.from_arrays(
                    np.searchsorted(rare_positions, words.offsets).astype(np.int32),
                    words.distinct.take(words.codes[rare_positions]),
                ),
            }
        )
