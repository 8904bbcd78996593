"""Streaming source reader and ``foreachBatch`` job runner."""

from collections.abc import Callable
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ledgermart.sources.declarations import SourceTable
from ledgermart.storage.scratch import short_lived_checkpoints
from ledgermart.storage.table import VersionedTable

BATCH_ID = "batch_id"

_SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"


def read_source_stream(
    spark: SparkSession,
    table: SourceTable,
    folder: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read the Parquet files that land in ``folder`` as a stream with the schema of ``table``."""
    reader = spark.readStream.schema(table.ddl)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def is_batch_applied(table: VersionedTable, batch_id: int) -> bool:
    """Whether the ``BATCH_ID`` in the commit metadata of ``table`` is ``batch_id`` or later.

    Spark replays the last micro-batch after a failure. Non-idempotent writes must skip it.
    """
    return table.note(BATCH_ID, -1) >= batch_id


@dataclass(frozen=True)
class StreamJob:
    """A streaming job in which ``apply`` writes each micro-batch of ``stream`` to ``result``.

    The job's tables and streaming checkpoint are stored in ``folder`` and must be kept together.
    A job created with the same folder resumes where the previous one stopped.

    Attributes:
        state_partitions: shuffle partition count; small state needs far fewer than a batch shuffle.
        hidden: internal bookkeeping columns of ``result``, which ``catch_up`` omits.
    """

    stream: DataFrame
    apply: Callable[[DataFrame, int], object]
    result: VersionedTable
    folder: str
    output_mode: str = "append"
    state_partitions: int | None = None
    hidden: tuple[str, ...] = ()

    def start(self, interval: str = "1 minute") -> StreamingQuery:
        """Start the query with a processing-time trigger. It runs until stopped."""
        return self._start(processingTime=interval)

    def catch_up(self) -> DataFrame:
        """Process all available data, stop, and return the contents of the result table."""
        self._start(availableNow=True).awaitTermination()
        self.result.refresh()
        return self.result.read().drop(*self.hidden)

    def _start(self, **trigger: str | bool) -> StreamingQuery:
        stream = self.stream
        if self.state_partitions:
            stream = _with_isolated_session(
                stream, {_SHUFFLE_PARTITIONS_CONF: str(self.state_partitions)}
            )
        return (
            stream.writeStream.foreachBatch(short_lived_checkpoints()(self.apply))
            .outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/progress")
            .trigger(**trigger)
            .start()
        )


def _with_isolated_session(
    stream: DataFrame, conf_overrides: dict[str, str]
) -> DataFrame:
    """Bind ``stream`` to a copy of its session, so ``conf_overrides`` affect no other query."""
    spark = stream.sparkSession
    view_name = f"stream_{uuid4().hex}"
    isolated_session = spark.newSession()
    for key, value in (spark.conf.getAll | conf_overrides).items():
        if isolated_session.conf.isModifiable(key):
            isolated_session.conf.set(key, value)
    stream.createGlobalTempView(view_name)
    try:
        return isolated_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)
