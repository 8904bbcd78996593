"""Save and load trained models as Parquet, so later applications can reuse them on other corpora.

Models contain only numbers and text, so loading one executes no code. Saving never overwrites.
"""

from dataclasses import asdict
from io import BytesIO

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import SparkSession

from ledgermart.llm.gru import Network
from ledgermart.llm.language_id import LanguageProfiles
from ledgermart.llm.language_model import LanguageModel, Vocabulary


def save_language_profiles(
    spark: SparkSession, profiles: LanguageProfiles, path: str
) -> None:
    """Save the output of ``train_language_profiles`` to ``path``, which must not exist yet."""
    _write_arrays(spark, path, **asdict(profiles))


def load_language_profiles(spark: SparkSession, path: str) -> LanguageProfiles:
    """Load the language profiles saved at ``path``."""
    arrays = _read_arrays(spark, path)
    return LanguageProfiles(tuple(arrays.pop("languages").tolist()), **arrays)


def save_language_model(spark: SparkSession, model: LanguageModel, path: str) -> None:
    """Save ``model`` to a new ``path`` without collecting its rare word counts to the driver."""
    network = model.network
    vocabulary = model.vocabulary
    ranks = np.arange(len(vocabulary.words))
    frequent_words = pa.table(
        {"rank": ranks, "word": vocabulary.words, "count": vocabulary.counts}
    )
    model.rare_counts.write.parquet(f"{path}/rare_words")
    spark.createDataFrame(frequent_words).write.parquet(f"{path}/frequent_words")
    # Write the network last so that a partially saved model can't be loaded.
    _write_arrays(
        spark,
        f"{path}/network",
        shape=(network.classes, network.width),
        weights=network.flat,
        masses=model.masses,
        known_words=vocabulary.known,
        corpus=(model.documents, model.tokens, model.distinct_tokens),
    )


def load_language_model(spark: SparkSession, path: str) -> LanguageModel:
    """Load the model saved at ``path``. The files must remain in place while it is in use."""
    arrays = _read_arrays(spark, f"{path}/network")
    frequent_words = (
        spark.read.parquet(f"{path}/frequent_words").toArrow().sort_by("rank")
    )
    words = frequent_words["word"].combine_chunks()
    counts = frequent_words["count"].to_numpy()
    return LanguageModel(
        Network(*arrays["shape"].tolist(), arrays["weights"]),
        Vocabulary(words, counts, arrays["known_words"].item()),
        spark.read.parquet(f"{path}/rare_words"),
        arrays["masses"],
        *arrays["corpus"].tolist(),
    )


def _write_arrays(spark: SparkSession, path: str, **arrays: ArrayLike) -> None:
    np.savez(archive := BytesIO(), **arrays)
    spark.createDataFrame(pa.table({"arrays": [archive.getvalue()]})).write.parquet(
        path
    )


def _read_arrays(spark: SparkSession, path: str) -> dict[str, np.ndarray]:
    archive = BytesIO(spark.read.parquet(path).first().arrays)
    return dict(np.load(archive, allow_pickle=False))
