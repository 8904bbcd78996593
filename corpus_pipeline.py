"""Pipeline that turns raw documents into a training mix using the ``ledgermart.llm`` operators.

Each stage takes a SparkSession, the previous stage's output and the corpus directory. All stages
except the last preserve the input columns. Empty input produces empty output; see the operators'
docstrings for how nulls, ties and duplicate rows are handled.
"""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, size, struct, when

from ledgermart.llm.columns import WORD_PATTERN, pack_rows, text_or_empty, unpack_rows
from ledgermart.llm.decontamination import drop_contaminated
from ledgermart.llm.jobs import read_table
from ledgermart.llm.language_id import identify_languages, train_language_profiles
from ledgermart.llm.mixing import cyclic_weights, mix_sources
from ledgermart.llm.simhash import drop_near_duplicates
from ledgermart.llm.substring_dedup import remove_repeated_passages
from ledgermart.storage.files import Folder
from ledgermart.storage.scratch import RollingCheckpoint, short_lived_checkpoints

# Below this score, a text has no dominant language. An even mix of two languages still passes.
MIN_LANGUAGE_SCORE = 0.4


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that score below ``MIN_LANGUAGE_SCORE`` for every language in ``lang``.

    This removes texts with no letters, in unknown scripts, or with no dominant language. An unknown
    language in a known script may be classified as the closest known one. A null ``lang`` does not
    exclude a document. If no row is labelled, only documents without letters are dropped.
    """
    profiles = train_language_profiles(docs)
    if not profiles.languages:
        return docs.filter(text_or_empty().rlike(r"\p{L}"))
    scored = identify_languages(pack_rows(docs, text=col("text")), profiles)
    return unpack_rows(scored.filter(col("lang_score") >= MIN_LANGUAGE_SCORE))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates with SimHash, keeping the lowest document id in each cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicated 35-word passages and drop documents that lose all their words.

    If the ``n_chars`` column exists, it is recomputed for modified documents.
    """
    packed = docs.select(
        struct("*").withField("text", lit("")).alias("row"), "doc_id", "text"
    )
    deduped = remove_repeated_passages(packed)
    is_unchanged = size("removed_spans") == 0
    updates = {"text": col("text")}
    if "n_chars" in docs.columns:
        updates["n_chars"] = when(is_unchanged, col("row.n_chars")).otherwise(
            length("text")
        )
    return unpack_rows(
        deduped.filter(is_unchanged | col("text").rlike(WORD_PATTERN)), **updates
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the corpus's ``benchmark`` table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample sources to weights cycling through 5, 2 and 1. Adds ``copy_no``."""
    return mix_sources(docs, cyclic_weights(docs))


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each stage's output to Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    checkpointer = RollingCheckpoint()
    for _, stage in STAGES:
        docs = checkpointer.advance(stage, spark, docs, sf_dir)
    return docs


def run_resumable(spark: SparkSession, sf_dir: str, work_dir: str) -> DataFrame:
    """Like ``run``, but save each stage's output in ``work_dir`` (use one directory per corpus).

    An interrupted run resumes after the last completed stage. A stage is complete once the
    ``finished/<stage>`` marker points to its output directory, so partial output is never read.
    """
    docs = read_table(spark, sf_dir, "documents")
    markers = Folder(spark, f"{work_dir}/finished")
    for name, stage in STAGES:
        if name not in markers.names():
            attempt_dir = f"{name}-{uuid4().hex}"
            with short_lived_checkpoints():
                stage(spark, docs, sf_dir).write.parquet(f"{work_dir}/{attempt_dir}")
            markers.create_text(name, attempt_dir)
        docs = spark.read.parquet(f"{work_dir}/{markers.read_text(name)}")
    return docs
