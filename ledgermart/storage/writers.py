"""Concurrent output file writers, which let tasks write partitioned data without sorting first."""

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import SparkSession

OPEN_FILES_CONF = "spark.sql.maxConcurrentOutputFileWriters"
# A task that writes more partitions than this falls back to sorting its remaining rows.
_MAX_OPEN_FILES = 24
# Each open file buffers one row group in memory.
ROW_GROUP_BYTES = 16 * 2**20

_lock = Lock()
_active_writes: Counter[SparkSession] = Counter()


@contextmanager
def files_kept_open(spark: SparkSession) -> Iterator[None]:
    """Enable concurrent output file writers, unless the session already sets its own limit.

    Spark exposes this only as a session config, so it is unset when the last active context
    exits. It doesn't affect query results.
    """
    with _lock:
        if (
            owns_conf := spark in _active_writes
            or spark.conf.get(OPEN_FILES_CONF, None) is None
        ):
            spark.conf.set(OPEN_FILES_CONF, _MAX_OPEN_FILES)
            _active_writes[spark] += 1
    try:
        yield
    finally:
        if owns_conf:
            with _lock:
                _active_writes[spark] -= 1
                if not _active_writes[spark]:
                    del _active_writes[spark]
                    spark.conf.unset(OPEN_FILES_CONF)
