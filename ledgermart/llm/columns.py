"""Column expressions for text, and helpers for joining operator results back to input rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    regexp_count,
    regexp_replace,
    shiftrightunsigned,
    struct,
    trim,
    xxhash64,
)

from ledgermart.operators.sizing import fits_broadcast

# A word is a sequence of characters other than ASCII whitespace.
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(name: str = "text") -> Column:
    """Cast the column ``name`` to string, replacing nulls with an empty string."""
    return coalesce(col(name).cast("string"), lit(""))


def word_count(text: Column) -> Column:
    """Count the words in ``text``."""
    return regexp_count(text, lit(WORD_PATTERN)).cast("long")


def normalize_whitespace(text: Column) -> Column:
    """Collapse each run of whitespace in ``text`` to a single space and trim both ends."""
    return trim(regexp_replace(text, rf"{WHITESPACE_PATTERN}{{2,}}|[\x09-\x0D]", " "))


def assign_fold(doc_id: Column, num_folds: int) -> Column:
    """Hash a document ID to a fold in ``[0, num_folds)``. Null IDs go to fold 0."""
    return coalesce(crc32(doc_id.cast("string").cast("binary")) % num_folds, lit(0))


def deterministic_uniform(*columns: Column) -> Column:
    """Hash ``columns`` to a uniform value in [0, 1), stable across reruns and task retries."""
    return shiftrightunsigned(xxhash64(*columns), 11) / float(2**53)


def document_key() -> Column:
    """Build a join key from the document ID and a hash of the text.

    The key distinguishes documents with null or duplicate IDs. Exact duplicates share a key.
    """
    return struct("doc_id", xxhash64(text_or_empty()).alias("text_hash"))


def pack_rows(rows: DataFrame, **columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions, and add ``columns``."""
    extra_cols = (column.alias(name) for name, column in columns.items())
    return rows.select(struct("*").alias("row"), *extra_cols)


def unpack_rows(rows: DataFrame, **columns: Column) -> DataFrame:
    """Reverse ``pack_rows`` and add ``columns``, overwriting original columns of the same name."""
    result = {
        name.lower(): col("row")[name].alias(name)
        for name in rows.select("row.*").columns
    }
    result |= {name: column.alias(name) for name, column in columns.items()}
    return rows.select(*result.values())


def join_document_results(
    docs_df: DataFrame, results_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Join results to documents on ``key``, using a hash join to avoid sorting the text.

    ``results_df`` must be checkpointed and have at most one row per key. Only exact duplicate rows
    can skew this key. Salting cannot distinguish them, so adaptive query execution splits them by
    source partition instead.
    """
    join_strategy = "broadcast" if fits_broadcast(results_df) else "shuffle_hash"
    return docs_df.join(results_df.hint(join_strategy), "key", how)
