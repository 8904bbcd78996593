from random import Random

import pytest
from pyspark.errors import AnalysisException

from ledgermart.llm import model_files
from ledgermart.llm.language_id import identify_languages, train_language_profiles
from ledgermart.llm.language_model import score_documents, train_language_model
from ledgermart.storage.scratch import short_lived_checkpoints
from tests.comparison import assert_same_rows
from tests.llm.made_up import generate_text, table


@pytest.fixture
def docs(spark):
    rng = Random(0)
    rows = [(i, generate_text(rng, 80), "ta") for i in range(20)]
    return table(
        spark,
        "documents",
        [*rows, (20, generate_text(rng, 80, "до ми на"), "ru"), (21, None)],
    )


@pytest.mark.parametrize("learned", ["true", "false"])
def test_language_profiles_round_trip_preserves_predictions(
    spark, tmp_path, docs, learned
):
    profiles = train_language_profiles(docs.filter(learned))
    folder = f"{tmp_path}/profiles"
    model_files.save_language_profiles(spark, profiles, folder)
    expected = identify_languages(docs, profiles).collect()
    loaded = model_files.load_language_profiles(spark, folder)
    assert identify_languages(docs, loaded).collect() == expected
    with pytest.raises(AnalysisException, match="already exists"):
        model_files.save_language_profiles(spark, profiles, folder)


@pytest.mark.parametrize("learned", ["doc_id < 15", "false"])
def test_saved_language_model_loads_after_checkpoint_cleanup(
    spark, tmp_path, docs, learned
):
    with short_lived_checkpoints():
        model = train_language_model(
            docs.filter(learned), rounds=1, most_frequent_words=200
        )
        expected = score_documents(docs, model).collect()
        model_files.save_language_model(spark, model, f"{tmp_path}/model")
    loaded = model_files.load_language_model(spark, f"{tmp_path}/model")
    assert_same_rows(score_documents(docs, loaded).collect(), expected)
