import math
import zlib
from collections import Counter
from itertools import pairwise
from random import Random

import numpy as np
import pytest

from ledgermart.llm.gru import CLASS_SIZE, END_TOKEN, Network
from ledgermart.llm.jobs import language_model_scores
from ledgermart.llm.language_model import score_documents, train_language_model
from tests.comparison import assert_same_rows
from tests.llm.made_up import generate_text, table, with_clashing_columns, split_words

VOCAB_SIZE = 3 * CLASS_SIZE


@pytest.fixture
def network():
    return Network(
        3, 4, np.random.default_rng(0).normal(0, 0.6, len(Network(3, 4).flat))
    )


def reference_step(network, token, state):
    """Run one step of the standard GRU equations; return the next state and token probabilities."""
    state = state * (token != END_TOKEN)
    input_candidate, *input_gates = np.split(
        network.input @ network.embedding[token] + network.bias[:, 0], 3
    )
    *hidden_gates, hidden_candidate = np.split(network.recurrent @ state, 3)
    update, reset = 1 / (1 + np.exp(-np.add(input_gates, hidden_gates)))
    state = (1 - update) * state + update * np.tanh(
        input_candidate + reset * hidden_candidate
    )
    class_exp, member_exp = (
        np.exp(weights @ [*state, 1])
        for weights in (network.to_class, network.to_member)
    )
    return (
        state,
        (member_exp.T / member_exp.sum(axis=1) * class_exp / class_exp.sum()).T.ravel(),
    )


def reference_log_likelihood(network, inputs, targets, state):
    total = 0.0
    for token, target in zip(inputs, targets):
        state, probabilities = reference_step(network, token, state)
        total += math.log(probabilities[target])
    return total


def test_scoring_carries_hidden_state_across_windows(network):
    rng = np.random.default_rng(1)
    offsets = np.cumsum([0, 1, 9000, 2, 300, *rng.integers(1, 12, size=600)])
    tokens = rng.integers(1, VOCAB_SIZE, size=offsets[-1])
    tokens[offsets[1:] - 1] = END_TOKEN
    expected = [
        reference_log_likelihood(
            network, [END_TOKEN, *tokens[start:end]], tokens[start:end], np.zeros(4)
        )
        for start, end in pairwise(offsets)
    ]
    assert network.log_likelihoods(tokens, offsets) == pytest.approx(expected, rel=1e-9)


def test_gradient_matches_finite_differences(network):
    rng = np.random.default_rng(2)
    (inputs, targets), state = rng.integers(VOCAB_SIZE, size=(2, 6, 3)), rng.normal(
        size=(4, 3)
    )
    inputs[3, 1] = END_TOKEN
    gradient, _ = network.gradient(inputs, targets, state)

    def compute_loss(weights):
        sequences = zip(inputs.T, targets.T, state.T)
        return (
            -sum(
                reference_log_likelihood(network.with_weights(weights), *seq)
                for seq in sequences
            )
            / 18
        )

    for delta in rng.normal(0, 1e-6, (10, len(gradient))):
        central_diff = (
            compute_loss(network.flat + delta) - compute_loss(network.flat - delta)
        ) / 2
        assert gradient @ delta == pytest.approx(central_diff, rel=1e-5)


def test_training_learns_long_range_dependencies():
    first_tokens = np.random.default_rng(3).integers(1, 3, size=6000)
    tokens = np.concatenate(
        [[first, 5, 5, 5, first + 70, END_TOKEN] for first in first_tokens]
    )
    untrained = Network.untrained(
        np.bincount(tokens, minlength=VOCAB_SIZE) + 0.5, 8, seed=0
    )
    trained = untrained.trained([tokens] * 3, window=12, rate=0.02)
    eval_tokens = np.array([1, 5, 5, 5, 71, END_TOKEN, 1, 5, 5, 5, 72, END_TOKEN])
    match_score, mismatch_score = trained.log_likelihoods(
        eval_tokens, np.array([0, 6, 12])
    )
    assert match_score > math.log(0.4) and mismatch_score < math.log(0.02)


def reference_tokens(text):
    return [*(word.encode().lower() for word in split_words(text)), "end"]


def test_counts_are_exact_with_limited_broadcast_vocabulary(spark, at_any_size):
    rng = Random(4)
    train_texts = [generate_text(rng, 80) for _ in range(30)] + [
        None,
        "",
        "End END É é",
        "y" * 500,
    ] * 2
    texts = [
        *train_texts,
        generate_text(rng, 20_000),
        "never\x0bseen\xa0before",
        "y" * 500,
    ]
    rows = [*enumerate(texts), (None, "ta ko"), (0, texts[0])]
    docs = with_clashing_columns(table(spark, "documents", rows), "rare")
    train_docs = table(spark, "documents", enumerate(train_texts))
    result = score_documents(
        docs, train_language_model(train_docs, most_frequent_words=200)
    ).collect()

    counts = Counter(token for text in train_texts for token in reference_tokens(text))
    total = counts.total() + 0.5 * (len(counts) + 1)
    counts_by_doc = [
        (doc_id, np.array([counts[token] for token in reference_tokens(text)]))
        for doc_id, text in rows
    ]
    expected = [
        (doc_id, len(c), (c > 0).sum(), np.log10((c + 0.5) / total).sum())
        for doc_id, c in counts_by_doc
    ]
    expected = [
        (doc_id, n_tokens, int(n_known), float(score))
        for doc_id, n_tokens, n_known, score in expected
    ]
    assert_same_rows([row[:4] for row in result], expected)
    assert all(-math.inf < row.score < 0 for row in result)


def test_untrained_model_approximates_unigram_baseline(spark):
    docs = table(spark, "documents", [(1, generate_text(Random(5), 50_000))])
    row = score_documents(docs, train_language_model(docs, rounds=0)).first()
    assert row.base_score > row.score == pytest.approx(row.base_score, rel=2e-3)


def test_handles_empty_training_and_scoring_input(spark):
    docs = table(spark, "documents", [(1, "two words")])
    model = train_language_model(docs.limit(0))
    row = score_documents(docs, model).first()
    assert (
        row[:3] == (1, 3, 0)
        and row.base_score == pytest.approx(0)
        and -99 < row.score < 0
    )
    assert score_documents(docs.limit(0), model).collect() == []


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, generated):
    rows = language_model_scores(spark, generated).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 1) for row in rows
    )
    assert rows[0].train_tokens == sum(row.n_tokens for row in rows if not row.held_out)
    held_out = [row for row in rows if row.held_out]
    gain = sum(row.score - row.base_score for row in held_out)
    assert gain / sum(row.n_tokens for row in held_out) > 0.2
