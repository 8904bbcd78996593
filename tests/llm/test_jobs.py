import pytest
from pyspark.sql.functions import expr

from ledgermart.llm.__main__ import JOBS, main
from ledgermart.llm.jobs import read_table
from tests.llm.made_up import TABLE_SCHEMAS, table, write_corpus


def test_cli_writes_output(spark, generated, tmp_path):
    main(
        [
            "chat_examples",
            "--corpus",
            generated,
            "--output",
            f"{tmp_path}/examples.parquet",
        ]
    )
    conversations = (
        read_table(spark, generated, "conversations").select("conv_id").distinct()
    )
    assert read_table(spark, str(tmp_path), "examples").count() == conversations.count()


@pytest.mark.parametrize("name", JOBS)
def test_empty_input_returns_no_rows(spark, tmp_path, name):
    assert (
        JOBS[name](
            spark, write_corpus(tmp_path, **dict.fromkeys(TABLE_SCHEMAS, []))
        ).collect()
        == []
    )


@pytest.mark.parametrize("name", JOBS)
def test_duplicate_all_null_rows_are_not_dropped(spark, tmp_path, name):
    result = JOBS[name](
        spark, write_corpus(tmp_path, **dict.fromkeys(TABLE_SCHEMAS, [(), ()]))
    )
    assert len(result.collect()) == (1 if name == "chat_examples" else 2)


@pytest.mark.parametrize(
    "name", ["document_languages", "language_model_scores", "archived_pages"]
)
def test_invalid_utf8_does_not_fail_job(spark, tmp_path, name):
    # Synthetic byte sequence that is not valid UTF-8.
    invalid_utf8 = expr("cast(x'61ff20c328206f6b' AS string)")
    for table_name, column in (("documents", "text"), ("pages", "html")):
        df = table(spark, table_name, [(1, "x", "en")]).withColumn(column, invalid_utf8)
        df.write.parquet(f"{tmp_path}/{table_name}.parquet")
    assert len(JOBS[name](spark, str(tmp_path)).collect()) == 1
