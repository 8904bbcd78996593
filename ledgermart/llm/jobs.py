"""Jobs that run each operator with production settings on a folder of ``<name>.parquet`` tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    isnull,
    length,
    lit,
    lower,
    lpad,
    map_from_arrays,
    raise_error,
    sha2,
    when,
)

from ledgermart.llm import warc
from ledgermart.llm.chat import assemble_conversations, format_turns
from ledgermart.llm.columns import (
    assign_fold,
    normalize_whitespace,
    text_or_empty,
    word_count,
)
from ledgermart.llm.decontamination import find_contamination
from ledgermart.llm.embedding_dedup import embedding_groups
from ledgermart.llm.language_id import identify_languages, train_language_profiles
from ledgermart.llm.language_model import score_documents, train_language_model
from ledgermart.llm.mixing import cyclic_weights, plan_mixture
from ledgermart.llm.simhash import simhash_groups
from ledgermart.llm.substring_dedup import remove_repeated_passages
from ledgermart.llm.url_filter import ALLOW, BLOCK, apply_url_rules
from ledgermart.plans.clock import DEFAULT_CLOCK
from ledgermart.storage.scratch import checkpoint, new_scratch_path

# Crawl filter rules, mapping host and path patterns to allow or block verdicts.
URL_RULES = {
    "com/": ALLOW,
    "example.com/en/": BLOCK,
    "www.example.com/en/": ALLOW,
    "net/es/": BLOCK,
    "net/fr/": BLOCK,
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from the corpus in ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def chat_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Format conversations as training text with loss masks, in chunks of up to 1,000 turns."""
    turns = format_turns(read_table(spark, folder, "conversations"))
    return assemble_conversations(turns, most_turns=1000)


def simhash_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex fingerprint and the minimum ID among its near duplicates."""
    groups = simhash_groups(read_table(spark, folder, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def embedding_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's edge count at cosine similarity 0.9, group and representative flag."""
    return embedding_groups(read_table(spark, folder, "embeddings"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding a quarter out of training to measure accuracy."""
    docs = read_table(spark, folder, "documents")
    held_out = assign_fold(col("doc_id"), 4) == 2
    return identify_languages(
        docs, train_language_profiles(docs.filter(~held_out))
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        col("lang_score").alias("score"),
        F.size("lang_spans").alias("n_spans"),
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's contamination flag, benchmark item counts and largest item overlap."""
    docs, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).selectExpr(
        "doc_id",
        "contaminated",
        "size(leaks) AS n_items",
        "size(filter(leaks, leak -> NOT leak.verbatim)) AS n_reparameterised",
        "coalesce(array_max(leaks.share), 0D) AS largest_share",
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's host, path and verdict under ``URL_RULES``."""
    rule_map = map_from_arrays(lit(list(URL_RULES)), lit(list(URL_RULES.values())))
    rules = spark.range(1, numPartitions=1).select(
        explode(rule_map).alias("pattern", "verdict")
    )
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    return apply_url_rules(pages, rules).drop("url")


def archived_pages(
    spark: SparkSession, folder: str, archives: str | None = None
) -> DataFrame:
    """Write pages to WARC archives, by default in shared scratch storage, and list their records.

    Fails if any record can't be read back.
    """
    pages = read_table(spark, folder, "pages")
    archives = archives or new_scratch_path(spark, "warc")
    warc.write_archives(pages, archives, DEFAULT_CLOCK)
    page_id = col("headers")[warc.PAGE_ID_HEADER.lower()].cast(
        pages.schema["page_id"].dataType
    )
    size = when(isnull("error"), length("payload")).otherwise(raise_error(col("error")))
    records = warc.read_archives(spark, archives).select(
        page_id.alias("page_id"),
        size.cast("long").alias("payload_bytes"),
        *("payload_digest", "record_type", "record_id", "refers_to"),
    )
    return warc.with_originals(
        checkpoint(records), "page_id", "payload_bytes"
    ).selectExpr(
        "page_id",
        "if(record_type = 'revisit', original.payload_bytes, payload_bytes) AS payload_bytes",
        "payload_digest",
        "record_type",
        "original.page_id AS refers_to",
    )


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Return the words sampled per document (``taken``), with source weights cycling 5, 2, 1."""
    docs = read_table(spark, folder, "documents")
    return plan_mixture(docs, cyclic_weights(docs)).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's log10 probability, holding a fifth out of training."""
    docs = read_table(spark, folder, "documents")
    held_out = assign_fold(col("doc_id"), 5) == 1
    model = train_language_model(docs.filter(~held_out))
    return score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words in repeated passages and hash the remaining text."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    n_removed = expr(
        "aggregate(removed_spans, 0L, (words, span) -> words + span.end - span.start)"
    )
    return remove_repeated_passages(docs).select(
        "doc_id",
        (word_count(text_or_empty()) + n_removed).alias("n_words"),
        n_removed.alias("n_removed"),
        sha2(normalize_whitespace(text_or_empty()), 256).alias("kept_sha256"),
    )
