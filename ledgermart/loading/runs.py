"""Scheduled fact table loads: initial build, incremental load and full refresh.

Each run is a single atomic commit to the target. An interrupted run leaves both the data and the
watermark unchanged, so it is safe to retry.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ledgermart.functions.timestamps import timestamp_ntz_literal
from ledgermart.loading.batches import build_affected_fact_rows, build_fact_rows_where
from ledgermart.loading.target import WATERMARK, FactTable
from ledgermart.operators.concurrency import run_concurrently
from ledgermart.plans.clock import MIN_TIMESTAMP, DEFAULT_CLOCK, get_load_timestamp
from ledgermart.plans.fact import transaction_fact
from ledgermart.quality.fact_integrity import require_foreign_keys
from ledgermart.quality.values import report_unreadable_fees
from ledgermart.sources.catalog import SourceLocation, Sources, open_sources
from ledgermart.storage.scratch import new_scratch_path, short_lived_checkpoints
from ledgermart.storage.table import Commit, CommitMetadata

CREATE = "create"
INCREMENTAL = "incremental"
FULL_REFRESH = "full_refresh"

# Commit metadata key for the maximum source ``loaddate`` seen by a lookback load.
SOURCE_WATERMARK = "source_mark"

DEFAULT_LOOKBACK = timedelta(hours=72)


@dataclass(frozen=True)
class RunResult:
    """Result of a load. ``mark`` is None unless incremental; ``commit`` is None for no-op runs."""

    mode: str
    clock: datetime
    mark: datetime | None
    commit: Commit | None


@short_lived_checkpoints()
def run_load(
    target: FactTable,
    sources: Sources,
    clock: datetime,
    full_refresh: bool = False,
    *,
    inspect: Callable[..., None] | None = None,
) -> RunResult:
    """Load incrementally, or run a full build if the target is missing or ``full_refresh`` is set.

    An incremental load selects transactions loaded strictly after the watermark, the target's
    maximum ``loaddate``. The watermark is in local time while the source uses UTC, so rows loaded
    within three hours after a run are never picked up. Rows with a null loaddate are also missed.
    ``run_lookback_load`` handles both cases.

    ``inspect(sources, complete=...)`` is called before any write. It receives the complete sources
    for a full build. For an incremental load, large sources are pruned to the referenced rows.
    """
    target.refresh()
    if full_refresh or not target.exists():
        if inspect:
            inspect(sources, complete=True)
        return _rebuild(target, sources, clock, {})
    watermark = target.mark()
    is_new = col("loaddate") > timestamp_ntz_literal(watermark)
    if sources["txn_dim"].filter(is_new).isEmpty():
        return RunResult(INCREMENTAL, clock, watermark, None)
    batch = build_fact_rows_where(
        is_new, sources, clock, inspect and partial(inspect, complete=False)
    )
    return RunResult(
        INCREMENTAL, clock, watermark, _upsert_batch(target, batch, clock, {})
    )


@short_lived_checkpoints()
def run_lookback_load(
    target: FactTable,
    sources: Sources,
    clock: datetime,
    full_refresh: bool = False,
    lookback: timedelta = DEFAULT_LOOKBACK,
    *,
    inspect: Callable[..., None] | None = None,
) -> RunResult:
    """Like ``run_load``, but with a watermark on the source ``loaddate`` and a lookback window.

    Rows loaded after the watermark minus ``lookback``, or with a null loaddate, are rebuilt along
    with all other versions of their transactions, whose charges they may affect. The watermark is
    committed atomically with the data, so it advances only on a successful write. Rows dated after
    ``clock`` are deferred to a later run so they cannot advance the watermark past rows that have
    not arrived yet.
    """
    target.refresh()
    load_date = col("loaddate")
    history = sources["txn_dim"].filter(
        load_date.isNull() | (load_date <= timestamp_ntz_literal(clock))
    )
    sources = sources.replacing(txn_dim=history)
    if full_refresh or not target.exists():
        if inspect:
            inspect(sources, complete=True)
        return _rebuild(
            target, sources, clock, _build_source_watermark(history, MIN_TIMESTAMP)
        )
    watermark = min(
        datetime.fromisoformat(
            target.note(SOURCE_WATERMARK, MIN_TIMESTAMP.isoformat())
        ),
        clock,
    )
    is_recent = load_date.isNull() | (
        load_date > timestamp_ntz_literal(watermark - lookback)
    )
    recent = history.filter(is_recent)
    if recent.isEmpty():
        return RunResult(INCREMENTAL, clock, watermark, None)
    metadata = _build_source_watermark(recent, watermark)
    validator = inspect and partial(inspect, complete=False)
    batch = build_affected_fact_rows(is_recent, sources, clock, validator)
    return RunResult(
        INCREMENTAL, clock, watermark, _upsert_batch(target, batch, clock, metadata)
    )


def open_validated_target(
    sources: Sources, output_dir: str, **layout: str | bool
) -> FactTable:
    """Open the fact table at ``<output_dir>/fact`` with foreign keys enforced on write.

    Fails fast if ``sources`` do not match their declared schemas. ``layout`` is passed through to
    ``FactTable``.
    """
    sources.validate()
    check_foreign_keys = partial(require_foreign_keys, sources=sources)
    return FactTable(
        sources.spark, f"{output_dir}/fact", checks=[check_foreign_keys], **layout
    )


def fact_full_build(
    spark: SparkSession,
    source: SourceLocation,
    output_dir: str | None = None,
    clock: datetime = DEFAULT_CLOCK,
) -> DataFrame:
    """Run a full build with all validations enabled and return the stored fact table.

    Nothing is published unless the sources match their declared schemas, the columns match
    ``FACT_SCHEMA``, ``id`` is a valid primary key and all eleven foreign keys resolve. The fact
    table is written to ``<output_dir>/fact``. Unparseable fee values, which are treated as missing,
    are reported in ``<output_dir>/unreadable_fees``.
    """
    sources = open_sources(spark, source)
    output_dir = output_dir or new_scratch_path(spark, "build")
    target = open_validated_target(sources, output_dir)
    run_concurrently(
        spark,
        partial(run_load, target, sources, clock, full_refresh=True),
        partial(report_unreadable_fees, sources, f"{output_dir}/unreadable_fees"),
    )
    return target.read()


def _build_source_watermark(txns: DataFrame, previous: datetime) -> CommitMetadata:
    max_load_date = txns.agg(F.max("loaddate")).first()[0]
    return {SOURCE_WATERMARK: max(max_load_date or previous, previous).isoformat()}


def _upsert_batch(
    target: FactTable, batch: DataFrame, clock: datetime, metadata: CommitMetadata
) -> Commit | None:
    watermark = max(target.mark(), get_load_timestamp(clock))
    return target.upsert(
        batch, {**metadata, WATERMARK: watermark.isoformat()}, ids_follow_keys=True
    )


def _rebuild(
    target: FactTable, sources: Sources, clock: datetime, metadata: CommitMetadata
) -> RunResult:
    mode = FULL_REFRESH if target.exists() else CREATE
    watermark = (
        MIN_TIMESTAMP if sources["txn_dim"].isEmpty() else get_load_timestamp(clock)
    )
    commit = target.replace(
        transaction_fact(sources, clock), {**metadata, WATERMARK: watermark.isoformat()}
    )
    return RunResult(mode, clock, None, commit)
