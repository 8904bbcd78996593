from itertools import pairwise, product
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from ledgermart.llm.batches import Words
from ledgermart.llm.jobs import document_languages, read_table
from ledgermart.llm.language_id import (
    viterbi_decode,
    identify_languages,
    train_language_profiles,
)
from tests.comparison import final_plan
from tests.llm.made_up import generate_text, table, with_clashing_columns

# Syllables for three synthetic languages; the last uses Cyrillic script.
SYLLABLES = {"ta": "ta ko mi ru na", "sch": "sch ung ei pf ö", "ru": "до ми на ско вый"}


@pytest.fixture(scope="module")
def profiles(spark):
    rng = Random(1)
    labels = ["ta"] * 60 + ["sch"] * 20 + ["ru"] * 10
    rows = [
        (i, generate_text(rng, 40, SYLLABLES[lang]), lang)
        for i, lang in enumerate(labels)
    ]
    rows += [(None, None, "ta"), (1, " ", "sch"), (2, "unlabelled", None)]
    return train_language_profiles(
        table(spark, "documents", rows), sample_per_language=30
    )


def test_viterbi_matches_exhaustive_search():
    rng = np.random.default_rng(0)
    texts = [
        " ".join(map(str, rng.integers(30, size=size)))
        for size in (3, 0, 7, 1, 7, 5, 0)
    ]
    words = Words.of(pa.array(texts))
    scores = rng.normal(0, 2, (len(words.distinct), 3))
    initial_scores = rng.normal(size=3)
    actual = viterbi_decode(scores, words, initial_scores, 1.5)
    for start, end in pairwise(words.offsets):
        emissions = scores[words.codes[start:end]]
        paths = np.array(list(product(range(3), repeat=len(emissions))), int)
        path_scores = emissions[np.arange(len(emissions)), paths].sum(
            axis=1
        ) + initial_scores[paths[:, :1]].sum(axis=1)
        path_scores -= 1.5 * np.count_nonzero(np.diff(paths), axis=1)
        assert actual[start:end].tolist() == paths[path_scores.argmax()].tolist()


def test_detects_mixed_language_spans_and_handles_edge_cases(spark, profiles):
    rng = Random(2)
    mixed_text = " ".join(
        generate_text(rng, n, SYLLABLES[lang])
        for lang, n in zip(SYLLABLES, (15, 60, 1))
    )
    long_text = generate_text(rng, 30_000, SYLLABLES["ta"])
    texts = [
        mixed_text,
        long_text,
        "ЖУК",
        "日本語",
        None,
        "",
        "12 + 3 ½ 😀",
        "x" * 100_000,
        mixed_text,
    ]
    docs = with_clashing_columns(
        table(spark, "documents", enumerate(texts)), "lang_pred"
    )
    result = identify_languages(docs, profiles)
    assert result.columns == [*docs.columns, "lang_score", "lang_spans"]
    rows = sorted(result.collect(), key=lambda row: row.doc_id)
    actual = [(row.lang_pred, row.lang_score, row.lang_spans) for row in rows]
    assert actual[0][2] == [(0, 15, "ta"), (15, 75, "sch"), (75, 76, "ru")]
    assert actual[0][0] == "sch" and 0.7 < actual[0][1] < 0.9 and actual[0] == actual[8]
    assert actual[1] == ("ta", 1.0, [(0, 30_000, "ta")])
    assert actual[2][:2] == ("ru", 1.0), "the script alone decides"
    assert actual[3][:2] == ("ta", 0.0), "no language is written in this script"
    assert actual[4:7] == [("und", 0.0, [])] * 3
    assert actual[7][0] in ("ta", "sch")


def test_filter_on_prediction_evaluates_udf_once_without_shuffle(spark, profiles):
    predictions = identify_languages(table(spark, "documents", [(1, "tako")]), profiles)
    plan = final_plan(predictions.filter("lang_score > 0.5"))
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_language_is_undetermined_without_training_labels(spark, profiles):
    docs = table(spark, "documents", [(1, "some text")])
    assert identify_languages(docs, train_language_profiles(docs)).first()[-3:] == (
        "und",
        0.0,
        [],
    )
    assert identify_languages(docs.limit(0), profiles).collect() == []


def test_held_out_accuracy_meets_threshold(spark, generated):
    docs = read_table(spark, generated, "documents")
    rows = document_languages(spark, generated).join(docs, "doc_id").collect()
    is_correct = [row.lang_pred == row.lang for row in rows if row.held_out]
    assert len(rows) == docs.count() and all(0 <= row.score <= 1 for row in rows)
    assert len(is_correct) > 30 and np.mean(is_correct) >= 0.95
