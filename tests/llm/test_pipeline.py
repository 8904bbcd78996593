from random import Random

import pytest
from pyspark.errors import AnalysisException

import corpus_pipeline
from ledgermart.llm.jobs import read_table
from ledgermart.storage.scratch import checkpoint
from tests.comparison import assert_same_frames
from tests.llm.made_up import generate_text, table, with_clashing_columns, write_corpus


def test_each_stage_changes_only_targeted_documents(spark, tmp_path):
    rng = Random(0)
    benchmark_text = generate_text(rng, 20)
    duplicate_text = generate_text(rng, 3000)
    passage = generate_text(rng, 60)
    prefix = generate_text(rng, 200)
    suffix = generate_text(rng, 200)
    texts = {doc_id: generate_text(rng, 100) for doc_id in range(10)}
    texts |= {
        10: None,
        11: "123 ---",
        12: duplicate_text,
        13: duplicate_text,
        14: f"{duplicate_text} edited",
    }
    texts |= {15: f"{prefix}\n{passage}", 16: f"{passage} {suffix}", 17: passage}
    texts |= {18: f"{generate_text(rng, 80)} {benchmark_text.upper()}"}
    rows = [
        (doc_id, text, "ta", f"src{doc_id % 3}", len(text or ""))
        for doc_id, text in texts.items()
    ]
    rows += [rows[0], (None, generate_text(rng, 50)), (19, "совсем другой язык")]
    corpus_dir = write_corpus(tmp_path, documents=rows, benchmark=[(1, benchmark_text)])

    docs = input_df = with_clashing_columns(
        read_table(spark, corpus_dir, "documents"), "lang_score"
    )
    expected_ids = {row[0] for row in rows}
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [{10, 11, 19}, {13, 14}, {17}, {18}]
    ):
        docs, expected_ids = (
            checkpoint(stage(spark, docs, corpus_dir)),
            expected_ids - dropped_ids,
        )
        assert (
            docs.dtypes == input_df.dtypes
            and {row.doc_id for row in docs.collect()} == expected_ids
        )
    expected = {row[0]: row[1] for row in rows if row[0] in expected_ids} | {
        15: f"{prefix}\n",
        16: suffix,
    }
    assert (
        docs.count() == len(expected_ids)
        and docs.filter("n_chars <> length(text)").isEmpty()
    )
    assert {row.doc_id: row.text for row in docs.collect()} == expected

    mixed_rows = corpus_pipeline.mix_to_weights(spark, docs, corpus_dir).collect()
    assert len(mixed_rows) > len(expected_ids) and all(
        row.text == expected[row.doc_id] for row in mixed_rows
    )


def test_language_filter_without_labels_drops_only_documents_with_no_letters(spark):
    docs = table(spark, "documents", [(1, "words"), (2, "42"), (3, None)])
    filtered_df = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert [row.doc_id for row in filtered_df.collect()] == [1]


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    result = corpus_pipeline.run(
        spark, write_corpus(tmp_path, documents=[], benchmark=[])
    )
    assert result.collect() == [] and result.columns[-1] == "copy_no"


def test_failed_run_resumes_after_last_completed_stage(spark, tmp_path):
    rng, work_dir = Random(1), tmp_path / "work"
    rows = [
        (doc_id, generate_text(rng, 60), "ta", f"src{doc_id % 2}")
        for doc_id in range(8)
    ]
    corpus_dir = write_corpus(tmp_path, documents=[*rows, rows[1], (9, None)])
    with pytest.raises(AnalysisException, match="benchmark"):
        corpus_pipeline.run_resumable(spark, corpus_dir, str(work_dir))
    assert len(list(work_dir.glob("*-*"))) == 3

    write_corpus(tmp_path, benchmark=[(1, rows[0][1])])
    result = corpus_pipeline.run_resumable(spark, corpus_dir, str(work_dir))
    assert len(list(work_dir.glob("*-*"))) == len(corpus_pipeline.STAGES)
    clean_df = table(spark, "documents", rows[1:])
    assert_same_frames(
        result, corpus_pipeline.mix_to_weights(spark, clean_df, corpus_dir)
    )
