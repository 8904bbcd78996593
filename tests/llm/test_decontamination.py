from random import Random

import pytest

from ledgermart.llm.decontamination import drop_contaminated, find_contamination
from ledgermart.llm.jobs import benchmark_contamination, read_table
from tests.llm.made_up import generate_text, table, with_clashing_columns

# The questions and the people in them are synthetic test data.
QUESTION_TEMPLATE = (
    "{0} walks {3} {5} to the market and {1} walks {4} {5} to the same market. If {2} then walks"
    " home again, how much further than {1} has {0} walked in all?"
)
ITEM = QUESTION_TEMPLATE.format("Mara", "Tobin", "Mara", 3, 5, "miles")
ITEMS = [
    (1, ITEM),
    (7, ITEM),
    (2, "Which river flows through Quellburg?"),
    (3, "12 15 18 21 24 27 30 33 36 39 42 45 48 51"),
    (None, "这条河从哪一座山里流出来"),
    (4, "the market"),
    (5, None),
    (6, ""),
]
FILLER = generate_text(Random(0), 15_000)
VERBATIM = [(1, True)]
REPARAMETERISED = [(1, False)]
CASES = {
    ITEM: VERBATIM,
    ITEM.upper().replace(" ", "!!\n"): VERBATIM,
    ITEM.title(): VERBATIM,
    f"{FILLER} {ITEM} {FILLER} {ITEM}": VERBATIM,
    " ".join(ITEM.split()[:13]): VERBATIM,
    " ".join(ITEM.split()[:12]): [],
    QUESTION_TEMPLATE.format(
        "Émile", "Zoe", "Émile", "1,250.5", "nine", "km"
    ): REPARAMETERISED,
    QUESTION_TEMPLATE.format("Ines", "Zoe", "Ines", 8, 8, "yards"): REPARAMETERISED,
    QUESTION_TEMPLATE.format("Ines", "Zoe", "Oskar", 8, 9, "km"): [],
    QUESTION_TEMPLATE.format("Zoe", "Zoe", "Zoe", 8, 9, "km"): [],
    QUESTION_TEMPLATE.format(4, 6, 4, "Ines", "Zoe", "km"): [],
    "So: which river flows through Altmoor?": [(2, False)],
    f"{ITEMS[3][1]} and {ITEM}": [(1, True), (3, True)],
    "1 2 3 4 5 6 7 8 9 10 11 12 13 14 15 16": [],
    "请问这条河从哪一座山里流出来呢": [(None, True)],
    FILLER: [],
    "": [],
    None: [],
}


@pytest.mark.parametrize("most_broadcast_bytes", [2**28, 2**11])
def test_flags_only_verbatim_copies_and_consistent_variants(
    spark, most_broadcast_bytes
):
    rows = [*enumerate(CASES), (0, ITEM), (0, ""), (None, ITEM), (None, FILLER)]
    docs = with_clashing_columns(table(spark, "documents", rows), "leaks", "tokens")
    benchmark = with_clashing_columns(table(spark, "benchmark", ITEMS))
    result = find_contamination(
        docs, benchmark, most_broadcast_bytes=most_broadcast_bytes
    )
    actual = result.collect()
    assert len(actual) == len(rows) and result.columns == [
        *docs.columns,
        "contaminated",
    ]
    for row in actual:
        assert [(leak.item_id, leak.verbatim) for leak in row.leaks] == CASES[
            row.text
        ], row.doc_id
        assert row.contaminated == bool(row.leaks)


def test_deduplicates_shared_ngram_matches_without_missing_documents(
    spark, at_any_size
):
    rng = Random(1)
    instruction = generate_text(rng, 20)
    phrase = generate_text(rng, 10)
    items = [f"{instruction} {generate_text(rng, 30 + i)}" for i in range(40)]
    items += [f"{generate_text(rng, 20 + i)} {phrase}" for i in range(40)]
    items += [
        QUESTION_TEMPLATE.format("Mara", "Tobin", "Mara", i, i + 1, "miles")
        for i in range(40)
    ]
    items.append(QUESTION_TEMPLATE.format("Mara", "Tobin", "Oskar", 3, 5, "miles"))
    texts = {
        "instruction": f"{generate_text(rng, 30)} {instruction}",
        "phrase": f"{phrase} {generate_text(rng, 30)}",
        "whole item": items[17],
        "phrase with three more words": " ".join(items[55].split()[-13:]),
        "phrase with two more words": " ".join(items[55].split()[-12:]),
        "two people": QUESTION_TEMPLATE.format("Ines", "Zoe", "Ines", 80, 90, "km"),
        "three people": QUESTION_TEMPLATE.format("Ines", "Zoe", "Udo", 80, 90, "km"),
        "one person": QUESTION_TEMPLATE.format("Zoe", "Zoe", "Zoe", 80, 90, "km"),
    }
    docs = table(spark, "doc_id string, text string", texts.items())
    benchmark = table(spark, "benchmark", enumerate(items))
    grouped_leaks, ungrouped_leaks = (
        dict(
            find_contamination(docs, benchmark, few_items=threshold)
            .select("doc_id", "leaks")
            .collect()
        )
        for threshold in (32, len(items))
    )
    assert {
        doc_id: [leak.item_id for leak in leaks]
        for doc_id, leaks in grouped_leaks.items()
    } == {
        "instruction": [0],
        "phrase": [],
        "whole item": [0, 17],
        "phrase with three more words": [55],
        "phrase with two more words": [],
        "two people": [80],
        "three people": [120],
        "one person": [],
    }
    for doc_id, leaks in ungrouped_leaks.items():
        assert set(grouped_leaks[doc_id]) <= set(leaks) and bool(
            grouped_leaks[doc_id]
        ) == bool(leaks)


def test_empty_benchmark_drops_no_documents(spark):
    docs = with_clashing_columns(table(spark, "documents", [(1, ITEM)]), "contaminated")
    assert (
        drop_contaminated(docs, table(spark, "benchmark", [])).collect()
        == docs.collect()
    )


def test_job_flags_documents_containing_benchmark_items(spark, generated):
    def read_normalized_texts(table_name):
        rows = read_table(spark, generated, table_name).collect()
        return {row[0]: "".join(filter(str.isalpha, row.text.lower())) for row in rows}

    items = read_normalized_texts("benchmark").values()
    texts = read_normalized_texts("documents")
    expected = {
        doc_id: any(item in text for item in items) for doc_id, text in texts.items()
    }
    result = benchmark_contamination(spark, generated).select("doc_id", "contaminated")
    assert dict(result.collect()) == expected and any(expected.values())
