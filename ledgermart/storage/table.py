"""A versioned Parquet table with atomic overwrites and upserts.

Plain Parquet has no DELETE, and overwriting partitions in place is neither atomic nor safe to
interrupt. Data files are therefore immutable, and a numbered commit file lists the *segments*
that make up each version: whole partition directories, or the files still live within one::

    <path>/data/<write>/part=<partition>/*.parquet
    <path>/commits/0000000007.json                      the segments of version 7

A write that fails before creating its commit file leaves only unreferenced directories.
"""

import json
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import partial, reduce
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, struct
from pyspark.sql.types import StructType

from ledgermart.operators.concurrency import run_concurrently
from ledgermart.operators.constraints import (
    ConstraintError,
    enforce_schema,
    require_primary_key,
)
from ledgermart.operators.joins import (
    semi_join,
    semi_join_sparse,
    semi_join_materialized,
)
from ledgermart.operators.sizing import (
    FILE_ROWS,
    fits_broadcast,
    is_small,
    get_setting,
    get_shuffle_partitions,
)
from ledgermart.storage.files import Folder
from ledgermart.storage.positions import FILE, IS_FOUND, ROW, PositionBitmap
from ledgermart.storage.scratch import DENSE_CODEC, checkpoint, short_lived_checkpoints
from ledgermart.storage.writers import ROW_GROUP_BYTES, files_kept_open

Check = Callable[[DataFrame], None]
CommitMetadata = Mapping[str, Any]

_REMOVED = "removed"
# Enough shuffle buckets that table partitions rarely collide, which limits task skew.
_MIN_BUCKETS = 200


def month_partition_expr(timestamp_col: str) -> str:
    """Return a partition expression that truncates ``timestamp_col`` to the month."""
    return f"trunc(date({timestamp_col}), 'month')"


class ConcurrentWriteError(RuntimeError):
    """Another writer committed first. Nothing was published, and the write can be retried."""


@dataclass(frozen=True)
class Commit:
    """A table version: its segments, its changes and the writer's commit metadata (``notes``)."""

    version: int
    schema: dict
    segments: list[str]
    added: list[str]
    removed: list[str]
    notes: dict


class VersionedTable:
    """A handle to the table at ``path``, pinned to the version it last read or wrote.

    Args:
        key: SQL expression for the upsert key. Several rows may share a key. A null key never
            matches; use ``struct(...)`` for null-safe matching.
        partition: low-cardinality SQL expression that colocates rows that tend to change
            together. An upsert rewrites only the files that contain one of its keys.
        schema: the schema enforced on every write; defaults to the stored schema.
        checks: validations run on the staged rows of each write; an exception aborts the commit.
        keys_never_move: assume that a key never changes partition. Upserts then scan only the
            partitions of their batch, instead of the key column of the whole table.
        primary_key: a column that must be non-null and unique across the table.
        cluster: SQL expression that clusters a partition's rows into files, sorted before the key.
        in_place: write large batches directly from their current tasks, with no shuffle or sort.
            Each task writes one file per partition, so use this only with few partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: str,
        partition: str = "0",
        schema: StructType | None = None,
        checks: Sequence[Check] = (),
        keys_never_move: bool = False,
        primary_key: str | None = None,
        cluster: str | None = None,
        in_place: bool = False,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self._key = key
        self._part = f"concat('p', coalesce(string({partition}), ''))"
        self._schema = schema
        self._checks = list(checks)
        if primary_key:
            self._checks.insert(0, partial(require_primary_key, key=primary_key))
        self._primary_key = primary_key
        self._cluster = [expr(cluster)] if cluster else []
        self._keys_never_move = keys_never_move
        self._in_place = in_place
        self._commits = Folder(spark, f"{self.path}/commits")
        self.head: Commit | None = None
        self.refresh()

    def refresh(self) -> None:
        """Update this handle to the latest committed version."""
        names = self._commits.names()
        self.head = (
            Commit(**json.loads(self._commits.read_text(names[-1]))) if names else None
        )

    def exists(self) -> bool:
        """Whether the table has at least one commit, even an empty one."""
        return self.head is not None

    def note(self, name: str, default: Any = None) -> Any:
        """Return a commit metadata value. Values carry over to later commits until overwritten."""
        return self.head.notes.get(name, default) if self.head else default

    def commit_at(self, version: int) -> Commit:
        """Return the commit for ``version``; versions start at 1."""
        return Commit(**json.loads(self._commits.read_text(_commit_file_name(version))))

    def read(self, commit: Commit | None = None) -> DataFrame:
        """Read the snapshot at ``commit``, by default the head. Later writes don't affect it."""
        commit = commit or self.head
        if commit is None:
            raise FileNotFoundError(f"no table has been committed at {self.path}")
        return self._scan(commit.segments, StructType.fromJson(commit.schema))

    def changes(self, commit: Commit) -> tuple[DataFrame, DataFrame]:
        """Return the rows changed by ``commit`` as ``(removed, added)``."""
        schema = StructType.fromJson(commit.schema)
        return self._scan(commit.removed, schema), self._scan(commit.added, schema)

    def replace(self, rows: DataFrame, notes: CommitMetadata | None = None) -> Commit:
        """Overwrite the table with ``rows``. The previous version stays readable throughout."""
        rows = enforce_schema(rows, self._schema or rows.schema, self.path)
        added = self._write(rows)
        self._check_and(self._scan(added, rows.schema))
        removed = self.head.segments if self.head else []
        return self._commit(rows.schema, added, added, removed, notes)

    def append(self, rows: DataFrame, notes: CommitMetadata | None = None) -> Commit:
        """Append ``rows``. Existing rows are read only to enforce the primary key."""
        if not self.exists():
            return self.replace(rows, notes)
        added, batch = self._stage(rows)
        self._check_and(
            batch, partial(self._refuse_stored_ids, batch, self.head.segments)
        )
        return self._commit(batch.schema, self.head.segments + added, added, [], notes)

    @short_lived_checkpoints()
    def upsert(
        self,
        rows: DataFrame,
        notes: CommitMetadata | None = None,
        *,
        ids_follow_keys: bool = False,
    ) -> Commit | None:
        """Delete all existing rows whose key appears in ``rows``, and insert all of ``rows``.

        Returns None without committing if neither the rows nor the commit metadata would change.

        Args:
            ids_follow_keys: assume that the primary key is derived from the upsert key and so can't
                collide across keys. This skips the scan of existing primary keys.
        """
        if not self.exists():
            return self.replace(rows, notes)
        # Read keys from the staged rows so that deletes and inserts are consistent.
        added, batch = self._stage(rows)
        candidates = self.head.segments
        if self._keys_never_move or not added:
            partitions = set(map(_segment_partition, added))
            candidates = [
                segment
                for segment in candidates
                if _segment_partition(segment) in partitions
            ]
        find_matches = partial(self._search_keys, batch, candidates)
        return self._exchange(
            find_matches, added, batch, notes, check_ids=not ids_follow_keys
        )

    def merge(
        self,
        rows: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        notes: CommitMetadata | None = None,
    ) -> Commit | None:
        """Replace existing rows matching ``rows`` by key with ``combine`` of the union of both."""
        if not self.exists():
            return self.replace(combine(rows), notes)
        rows = self._conform(rows)
        matched = self.rows_with_keys_of(rows)
        return self.swap(matched, combine(rows.union(matched.drop(FILE, ROW))), notes)

    def located(self, segments: Sequence[str] | None = None) -> DataFrame:
        """Read the head version, or ``segments``, with position columns ``FILE`` and ``ROW``."""
        segments = self.head.segments if segments is None else segments
        rows = self._scan(segments, StructType.fromJson(self.head.schema))
        file_expr = "substring_index(_metadata.file_path, '/', -3)"
        return rows.selectExpr(
            "*", f"{file_expr} AS {FILE}", f"_metadata.row_index AS {ROW}"
        )

    def rows_with_keys_of(self, rows: DataFrame) -> DataFrame:
        """Return a checkpoint of existing rows matching ``rows`` by key, with position columns."""
        existing, keys = self.located(), self._keys(rows)
        if is_small(existing) or fits_broadcast(keys):
            keyed = existing.withColumn("_key", expr(self._key))
            return checkpoint(semi_join(keyed, keys, ["_key"]).drop("_key"), dense=True)
        positions = self._positions(self._search_keys(rows, self.head.segments))
        matched = (
            chunk.filter(IS_FOUND)
            for chunk in positions.marked(positions.hits, self.located)
        )
        chunks = (chunk.select(*existing.columns) for chunk in matched)
        return checkpoint(
            reduce(DataFrame.union, chunks, existing.filter("false")), dense=True
        )

    def swap(
        self, matched: DataFrame, rows: DataFrame, notes: CommitMetadata | None = None
    ) -> Commit | None:
        """Replace ``matched`` with ``rows``, skipping the key lookup.

        ``matched`` must contain all existing rows for its keys, with their position columns.
        """
        return self._exchange(lambda: matched, *self._stage(rows), notes)

    def compact(self, max_folders: int = 1) -> Commit | None:
        """Compact each partition that spans more than ``max_folders`` directories."""
        by_partition: dict[str, list[str]] = {}
        for segment in self.head.segments if self.head else []:
            by_partition.setdefault(_segment_partition(segment), []).append(segment)
        fragmented = (
            group
            for group in by_partition.values()
            if len(_segment_folders(group)) > max_folders
        )
        to_compact = {segment for group in fragmented for segment in group}
        if not to_compact:
            return None
        schema = StructType.fromJson(self.head.schema)
        compacted = self._write(self._scan(sorted(to_compact), schema), regroup=True)
        retained = [
            segment for segment in self.head.segments if segment not in to_compact
        ]
        return self._commit(schema, retained + compacted, [], [], None)

    def unused_folders(self, retained_versions: int) -> list[str]:
        """List data directories unused by the last ``retained_versions`` versions or their changes.

        This deletes nothing. Pass the list to a retention job while no write is running.
        """
        versions = (
            range(self.head.version, 0, -1)[: max(retained_versions, 1)]
            if self.head
            else []
        )
        commits = map(self.commit_at, versions)
        used = _segment_folders(
            [segment for c in commits for segment in (*c.segments, *c.removed)]
        )
        data_dir = f"{self.path}/data"
        unused = []
        for write_id in Folder(self.spark, data_dir).names():
            segments = [
                f"{write_id}/{part}"
                for part in Folder(self.spark, f"{data_dir}/{write_id}").names()
            ]
            unused += (
                [write_id]
                if used.isdisjoint(segments)
                else sorted(set(segments) - used)
            )
        return [f"{data_dir}/{name}" for name in unused]

    def publish_view(self, name: str) -> None:
        """Create or replace the catalog view ``name`` over the head version, for SQL readers."""
        schema = StructType.fromJson(self.head.schema)
        if self.head.segments:
            path_glob = f"{self.path}/data/{{{','.join(self.head.segments)}}}"
            query = f"SELECT {', '.join(schema.names)} FROM parquet.`{path_glob}`"
        else:
            nulls = (
                f"CAST(NULL AS {c.dataType.simpleString()}) AS {c.name}" for c in schema
            )
            query = f"SELECT {', '.join(nulls)} WHERE false"
        self.spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query}")

    def _conform(self, rows: DataFrame) -> DataFrame:
        rows = enforce_schema(rows, self._schema or rows.schema, self.path)
        return enforce_schema(rows, StructType.fromJson(self.head.schema), self.path)

    def _keys(self, rows: DataFrame, *extra_columns: str) -> DataFrame:
        return rows.selectExpr(f"{self._key} AS _key", *extra_columns)

    def _scan(self, segments: Sequence[str], schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            *(f"{self.path}/data/{s}" for s in segments)
        )

    def _stage(self, rows: DataFrame) -> tuple[list[str], DataFrame]:
        """Write a batch without committing; return its segments and a DataFrame that reads them."""
        rows = self._conform(rows)
        added = self._write(rows)
        return added, self._scan(added, rows.schema)

    def _write(self, rows: DataFrame, regroup: bool = False) -> list[str]:
        rows = rows.selectExpr("*", f"{self._part} AS part")
        if regroup or not self._in_place or is_small(rows):
            return self._write_parts(self._regrouped(rows))
        return self._write_unsorted(rows)

    def _regrouped(self, rows: DataFrame) -> DataFrame:
        """Rebalance rows: coalesce small partitions; split large ones by cluster key and sort."""
        num_buckets = max(_MIN_BUCKETS, get_shuffle_partitions(self.spark))
        if is_small(rows):
            return rows.hint("rebalance", num_buckets, "part")
        clustered = rows.withColumn("_cluster", struct("part", *self._cluster))
        clustered = clustered.hint("rebalance", num_buckets, "_cluster").drop(
            "_cluster"
        )
        return clustered.sortWithinPartitions("part", *self._cluster, expr(self._key))

    def _write_unsorted(self, rows: DataFrame) -> list[str]:
        with files_kept_open(rows.sparkSession):
            return self._write_parts(rows, **{"parquet.block.size": ROW_GROUP_BYTES})

    def _write_parts(self, rows: DataFrame, **options: int) -> list[str]:
        write_id = uuid4().hex
        folder = f"{self.path}/data/{write_id}"
        writer = rows.write.options(
            maxRecordsPerFile=get_setting(self.spark, FILE_ROWS), **options
        )
        writer.partitionBy("part").parquet(folder, compression=DENSE_CODEC)
        return [f"{write_id}/{part}" for part in Folder(self.spark, folder).names()]

    def _check_and(
        self, batch: DataFrame, action: Callable[[], Any] = lambda: None
    ) -> Any:
        checks = (partial(check, batch) for check in self._checks)
        return run_concurrently(self.spark, *checks, action)[-1]

    def _search_keys(self, batch: DataFrame, segments: Sequence[str]) -> DataFrame:
        existing = self._keys(self.located(segments), FILE, ROW)
        return (
            semi_join_materialized(existing, self._keys(batch), "_key")
            if segments
            else existing
        )

    def _positions(self, matched: DataFrame) -> PositionBitmap:
        positions = PositionBitmap(matched)
        if unknown := _segment_folders(positions.hits) - _segment_folders(
            self.head.segments
        ):
            raise ValueError(
                f"partition values must be plain enough for a URI: {sorted(unknown)}"
            )
        return positions

    @short_lived_checkpoints()
    def _refuse_stored_ids(self, batch: DataFrame, segments: Sequence[str]) -> None:
        if (primary_key := self._primary_key) and segments:
            existing_ids = self._scan(segments, batch.schema).select(primary_key)
            if duplicate := semi_join_sparse(existing_ids, batch, primary_key).first():
                raise ConstraintError(
                    f"{primary_key} {duplicate[0]} belongs to a stored row"
                )

    def _exchange(
        self,
        find_matches: Callable[[], DataFrame],
        added: list[str],
        batch: DataFrame,
        notes: CommitMetadata | None,
        check_ids: bool = False,
    ) -> Commit | None:
        """Commit ``batch``, replacing the rows at the positions returned by ``find_matches``."""
        if check_ids and added and self._primary_key:
            # An external batch may well fail validation, so check it before scanning the table.
            self._check_and(batch)
            retained, removed = self._delete(find_matches())
            self._refuse_stored_ids(batch, retained)
        else:
            retained, removed = self._check_and(
                batch, lambda: self._delete(find_matches())
            )
        if not (added or removed or (notes or {}).items() - self.head.notes.items()):
            return None
        return self._commit(batch.schema, retained + added, added, removed, notes)

    @short_lived_checkpoints()
    def _delete(self, matched: DataFrame) -> tuple[list[str], list[str]]:
        """Stage a copy-on-write delete of ``matched``; return the retained and removed segments."""
        positions = self._positions(matched)
        if not (hits := positions.hits):
            return self.head.segments, []
        affected_folders = _segment_folders(hits)
        row_counts = dict(self.located(sorted(hits)).groupBy(FILE).count().collect())
        files_to_drop = sorted(file for file in hits if hits[file] == row_counts[file])
        files_to_rewrite = sorted(hits.keys() - files_to_drop)
        rewritten = self._split(files_to_rewrite, positions)
        removed = [
            segment for segment in rewritten if _segment_partition(segment) == _REMOVED
        ]
        retained = [segment for segment in rewritten if segment not in removed]
        for segment in self.head.segments:
            entries = (
                self._files_of(segment) if segment in affected_folders else [segment]
            )
            retained += [entry for entry in entries if entry not in hits]
        return retained, files_to_drop + removed

    def _files_of(self, folder: str) -> list[str]:
        names = Folder(self.spark, f"{self.path}/data/{folder}").names()
        return [f"{folder}/{name}" for name in names]

    def _split(self, files: list[str], positions: PositionBitmap) -> list[str]:
        """Rewrite ``files``, routing the rows at ``positions`` to the ``_REMOVED`` partition."""
        columns = [f"`{name}`" for name in StructType.fromJson(self.head.schema).names]
        partition_expr = f"if({IS_FOUND}, '{_REMOVED}', {self._part}) AS part"
        return [
            segment
            for rows in positions.marked(files, self.located)
            for segment in self._write_unsorted(
                rows.selectExpr(*columns, partition_expr)
            )
        ]

    def _commit(
        self,
        schema: StructType,
        segments: list[str],
        added: list[str],
        removed: list[str],
        notes: CommitMetadata | None,
    ) -> Commit:
        version, previous_notes = (
            (self.head.version + 1, self.head.notes) if self.head else (1, {})
        )
        notes = {**previous_notes, **(notes or {})}
        commit = Commit(version, schema.jsonValue(), segments, added, removed, notes)
        try:
            self._commits.create_text(
                _commit_file_name(version), json.dumps(asdict(commit))
            )
        except FileExistsError as exc:
            raise ConcurrentWriteError(
                f"{self.path} already has a version {version}"
            ) from exc
        self.head = commit
        return commit


def _segment_partition(segment: str) -> str:
    return segment.split("/")[1].removeprefix("part=")


def _segment_folders(segments: Collection[str]) -> set[str]:
    return {"/".join(segment.split("/")[:2]) for segment in segments}


def _commit_file_name(version: int) -> str:
    return f"{version:010d}.json"
