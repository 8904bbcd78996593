"""Size checks for choosing between an operator's standard and skew-resistant strategies."""

import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

SMALL_INPUT_BYTES = "spark.ledgermart.smallInputBytes"
ALWAYS_BROADCAST_BYTES = "spark.ledgermart.alwaysBroadcastBytes"
HOT_KEY_ROWS = "spark.ledgermart.hotKeyRows"
FILE_ROWS = "spark.ledgermart.fileRows"
TASK_BYTES = "spark.ledgermart.taskBytes"

_DEFAULTS = {
    # Inputs up to this size fit in a single task, so skew detection is skipped.
    SMALL_INPUT_BYTES: 32 * 2**20,
    # Calendars and fee schedules are broadcast even when automatic broadcast joins are disabled.
    ALWAYS_BROADCAST_BYTES: 64 * 2**10,
    # A key with more rows than this is split across several tasks.
    HOT_KEY_ROWS: 100_000,
    # Maximum rows per data file, which limits how many are rewritten to replace a single row.
    FILE_ROWS: 500_000,
    # On-disk input size that one task can sort or aggregate in memory.
    TASK_BYTES: 24 * 2**20,
}
_UNKNOWN_SIZE = 2**63 - 1

_fixed_tables: ContextVar[set[int] | None] = ContextVar("fixed_tables", default=None)


def get_setting(spark: SparkSession, name: str) -> int:
    """Return the session's value for one of the settings above, or its default."""
    return int(spark.conf.get(name, str(_DEFAULTS[name])))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the greater of the configured shuffle partitions and the default parallelism."""
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(partitions, spark.sparkContext.defaultParallelism)


def estimate_shuffle_partitions(df: DataFrame) -> int | None:
    """Estimate the number of partitions needed to shuffle ``df`` without spilling.

    Returns None if the session setting is sufficient or the input size is unknown.
    """
    spark = df.sparkSession
    if not has_known_size(df):
        return None
    tasks = math.ceil(sum(_table_sizes(df)) / get_setting(spark, TASK_BYTES))
    return (
        tasks if tasks > int(spark.conf.get("spark.sql.shuffle.partitions")) else None
    )


def repartition_by_keys(df: DataFrame, tasks: int | None, *keys: str) -> DataFrame:
    """Repartition ``df`` by ``keys`` into ``tasks`` partitions, or the session default if unset."""
    return df.repartition(tasks, *keys) if tasks else df.repartition(*keys)


def estimated_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate for ``df``, derived from the sizes of its source files.

    The estimate assumes filters and aggregations remove no rows, and sizes a join as the product
    of its sides. Checkpoint such DataFrames to get their actual size.
    """
    return df._jdf.queryExecution().analyzed().stats().sizeInBytes()


def is_tiny(df: DataFrame) -> bool:
    """Return whether ``df`` is within ``ALWAYS_BROADCAST_BYTES``, like a calendar or fee schedule."""
    return estimated_bytes(df) <= get_setting(df.sparkSession, ALWAYS_BROADCAST_BYTES)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether ``df`` is tiny or within the session's broadcast join threshold."""
    fixed = _fixed_tables.get()
    if fixed is not None and any(
        table.semanticHash() not in fixed for table in _leaf_relations(df)
    ):
        return False
    if is_tiny(df):
        return True
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(df) <= threshold


@contextmanager
def expecting_growth(fixed: Iterable[DataFrame]) -> Iterator[None]:
    """Limit broadcasts to data derived from ``fixed``, for plans whose other inputs may grow."""
    token = _fixed_tables.set(
        {table.semanticHash() for df in fixed for table in _leaf_relations(df)}
    )
    try:
        yield
    finally:
        _fixed_tables.reset(token)


def is_small(df: DataFrame, weight: int = 1) -> bool:
    """Return whether every source table's size, times ``weight``, is within ``SMALL_INPUT_BYTES``.

    Tables of unknown size are treated as large.
    """
    threshold = get_setting(df.sparkSession, SMALL_INPUT_BYTES) / weight
    return all(size <= threshold for size in _table_sizes(df))


def has_known_size(df: DataFrame) -> bool:
    """Return whether every source table of ``df`` has size statistics; JDBC sources don't."""
    return all(size < _UNKNOWN_SIZE for size in _table_sizes(df))


def _table_sizes(df: DataFrame) -> Iterator[int]:
    return (table.stats().sizeInBytes() for table in _leaf_relations(df))


def _leaf_relations(df: DataFrame) -> Iterator:
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return (leaves.apply(i) for i in range(leaves.size()))
