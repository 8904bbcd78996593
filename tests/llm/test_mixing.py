from collections import Counter
from random import Random

import pytest

from ledgermart.llm.jobs import source_mixture
from ledgermart.llm.mixing import cyclic_weights, mix_sources, plan_mixture
from tests.comparison import assert_same_frames, final_plan
from tests.llm.made_up import table, with_clashing_columns, write_corpus

WEIGHTS_SCHEMA = "source string, weight double"


def documents(**counts):
    sources = [
        None if name == "null" else name for name, n in counts.items() for _ in range(n)
    ]
    return [
        (i, "one\ttwo  three\nfour five ", None, source)
        for i, source in enumerate(sources)
    ]


def test_weights_follow_code_point_order_with_null_last(spark):
    sources = ["é", None, "src2", "src10", "Z", "😀", "\uff5e", "Z"]
    docs = table(spark, "documents", [(1, "", None, source) for source in sources])
    expected = {"Z": 5, "src10": 2, "src2": 1, "é": 5, "\uff5e": 2, "😀": 1, None: 5}
    assert dict(cyclic_weights(docs).collect()) == expected


def test_redistributes_excess_budget_from_capped_sources(spark, tmp_path, at_any_size):
    rows = documents(a=200, b=600, c=3000, d=1400, null=2800) + [(-1, None, None, "c")]
    result = source_mixture(spark, write_corpus(tmp_path, documents=rows))
    actual = result.collect()
    # Of the 60,000-word budget, a, b and d are capped at 22,000 in total. The rest is split 1:2.
    targets = {"a": 2000, "b": 6000, "c": 38_000 / 3, "d": 14_000, None: 76_000 / 3}
    assert {row.source: row.target for row in actual} == pytest.approx(targets)
    sampled_words = {
        source: sum(row.taken for row in actual if row.source == source)
        for source in targets
    }
    assert sampled_words == pytest.approx(targets, rel=0.03) and len(actual) == len(
        rows
    )
    assert all(abs(row.copies - row.target / row.source_size) < 1 for row in actual)
    assert "Python" not in final_plan(result) and "Arrow" not in final_plan(result)


def test_copies_match_plan_regardless_of_partitioning(spark):
    rows = (
        documents(a=50, b=50, unweighted=5)
        + [(None, "x", None, "a")] * 2
        + [(1, "", None, "e")]
    )
    docs = table(spark, "documents", rows)
    weight_rows = [
        ("a", 1.0),
        ("a", 2.0),
        ("b", 1.0),
        ("b", None),
        ("e", 1.0),
        ("absent", 9.0),
    ]
    weights = table(spark, WEIGHTS_SCHEMA, weight_rows)
    plan = plan_mixture(docs, weights, total_share=1)
    assert_same_frames(plan, plan_mixture(docs.repartition(5), weights, total_share=1))
    planned_copies = Counter(
        (row.doc_id, row.source) for row in plan.collect() for _ in range(row.copies)
    )
    docs_with_clashes = with_clashing_columns(docs, "copies", "target")
    mixed = mix_sources(docs_with_clashes, weights, total_share=1)
    assert mixed.dtypes == [*docs_with_clashes.dtypes, ("copy_no", "bigint")]
    assert (
        Counter((row.doc_id, row.source) for row in mixed.collect()) == planned_copies
    )
    assert {source for _, source in planned_copies} == {"a", "b"}


def test_small_sources_with_skewed_document_sizes_approximate_targets(spark):
    rng = Random(0)
    sizes = (int(rng.lognormvariate(5, 1)) for _ in range(600))
    rows = [(i, "word " * size, None, f"src{i % 12}") for i, size in enumerate(sizes)]
    docs = table(spark, "documents", rows)

    def max_relative_error(**options):
        plan = plan_mixture(docs, cyclic_weights(docs, [1]), **options)
        target_ratios = Counter()
        for row in plan.collect():
            target_ratios[row.source] += row.size * row.copies / row.target
        return max(abs(ratio - 1) for ratio in target_ratios.values())

    assert max_relative_error() < 0.02 < max_relative_error(trials=1)


def test_fractional_sampling_rate_is_independent_of_document_length(spark):
    rows = [(i, "word " * (1, 50)[i % 2], None, "only") for i in range(8000)]
    docs = table(spark, "documents", rows)
    plan = plan_mixture(docs, cyclic_weights(docs), total_share=1.3)
    rates = dict(plan.groupBy("size").avg("copies").collect())
    assert rates == pytest.approx({1: 1.3, 50: 1.3}, abs=0.025)


def test_budget_above_total_capacity_caps_every_source(spark):
    docs = table(spark, "documents", documents(a=3, b=9))
    plan = plan_mixture(docs, cyclic_weights(docs), total_share=10, most_repeats=3)
    assert [row.copies for row in plan.collect()] == [3] * 12
