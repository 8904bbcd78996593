"""Working space in the folder that all executors share, ``spark.checkpoint.dir``."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from ledgermart.operators.sizing import is_small
from ledgermart.storage.files import TemporaryFolder

CHECKPOINT_DIR = "spark.checkpoint.dir"
# Spark's default codec only compresses repeated sequences, so it doesn't shrink string keys.
DENSE_CODEC = "zstd"

_scoped_folders: ContextVar[list[TemporaryFolder]] = ContextVar("short_lived")


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR} to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="ledgermart-"))
        root = sc.getCheckpointDir()
    return f"{root.rstrip('/')}/ledgermart"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory, for output with no explicit destination."""
    return f"{_shared_root(spark)}/{prefix}-{uuid4().hex}"


def checkpoint(
    rows: DataFrame, spark: SparkSession | None = None, *, dense: bool = False
) -> DataFrame:
    """Materialize ``rows`` as Parquet in shared storage and read them back in session ``spark``.

    The result survives executor loss and has no lineage. Unlike an RDD checkpoint, it also has
    accurate size statistics for join planning and supports column pruning. The files are deleted
    when the application exits. ``dense`` trades CPU for a higher compression ratio.
    """
    spark = spark or rows.sparkSession
    folder = _create_temporary_folder(spark, _scoped_folders.get([]))
    return _materialize(rows, spark, folder, DENSE_CODEC if dense else None)


def _create_temporary_folder(
    spark: SparkSession, scope: list[TemporaryFolder]
) -> TemporaryFolder:
    scope.append(folder := TemporaryFolder(spark, _shared_root(spark)))
    return folder


def _materialize(
    rows: DataFrame,
    spark: SparkSession,
    folder: TemporaryFolder,
    codec: str | None = None,
) -> DataFrame:
    rows.write.mode("append").parquet(folder.path, compression=codec)
    return spark.read.schema(rows.schema).parquet(folder.path)


def checkpoint_if_large(rows: DataFrame) -> DataFrame:
    """Checkpoint a reused DataFrame, unless it is small enough that recomputing is cheaper."""
    return rows if is_small(rows) else checkpoint(rows, dense=True)


@contextmanager
def short_lived_checkpoints() -> Iterator[None]:
    """Delete the checkpoints created in this context on exit; also usable as a decorator.

    Use it around work that writes out its result, so that an application running many loads
    doesn't fill the shared directory.
    """
    scope: list[TemporaryFolder] = []
    token = _scoped_folders.set(scope)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in scope:
            folder.remove()


class RollingCheckpoint:
    """A chain of checkpoints, each derived from the previous one. Only the latest is retained."""

    def __init__(self):
        self._newest: TemporaryFolder | None = None

    def advance(self, step: Callable[..., DataFrame], /, *args, **kwargs) -> DataFrame:
        """Checkpoint the result of ``step``; delete the previous and intermediate checkpoints."""
        outer_scope = _scoped_folders.get([])
        with short_lived_checkpoints():
            rows = step(*args, **kwargs)
            folder = _create_temporary_folder(rows.sparkSession, outer_scope)
            materialized = _materialize(rows, rows.sparkSession, folder)
        previous_folder, self._newest = self._newest, folder
        if previous_folder:
            previous_folder.remove()
        return materialized


def checkpointed(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate ``step`` to checkpoint its result and delete its intermediate checkpoints."""

    @wraps(step)
    def wrapper(*args, **kwargs) -> DataFrame:
        return RollingCheckpoint().advance(step, *args, **kwargs)

    return wrapper
