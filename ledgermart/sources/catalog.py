"""Load and validate the declared source tables from files or Spark catalogs."""

from collections.abc import Callable, Mapping
from contextvars import copy_context
from dataclasses import dataclass, field, replace
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgermart.operators.concurrency import run_concurrently
from ledgermart.operators.constraints import SchemaDriftError, detect_schema_drift
from ledgermart.operators.sizing import has_known_size, estimate_shuffle_partitions
from ledgermart.sources.declarations import SOURCE_TABLES, SourceTable
from ledgermart.storage.scratch import checkpoint, checkpoint_if_large


class SourceError(LookupError):
    """Raised when a source is not declared or can't be found."""


@dataclass(frozen=True)
class Sources:
    """The source tables of one warehouse. ``sources["txn_dim"]`` opens a table on first use.

    Opening fails if the schema does not match the declaration, since a missing column would
    otherwise be read as nulls and recorded as zeros. Extra columns are allowed.

    Attributes:
        live: if true, plans must not materialize data, so that they reflect later table changes.
    """

    spark: SparkSession
    _stored: Callable[[SourceTable], DataFrame]
    _fetch: Callable[[DataFrame], DataFrame] = lambda df: df
    _opened: dict[str, DataFrame] = field(default_factory=dict)
    _swapped: Mapping[str, DataFrame] = field(default_factory=dict)
    live: bool = False

    @classmethod
    def in_folder(
        cls, spark: SparkSession, folder: str, file_format: str = "parquet"
    ) -> "Sources":
        """Create sources from ``<folder>/<name>.<file_format>`` paths, each a file or directory."""

        def read_table(table: SourceTable) -> DataFrame:
            return spark.read.load(
                f"{folder.rstrip('/')}/{table.name}.{file_format}", file_format
            )

        return cls(spark, read_table)

    @classmethod
    def in_catalog(
        cls,
        spark: SparkSession,
        namespaces: Mapping[str, str],
        copy_remote: bool = False,
    ) -> "Sources":
        """Create sources from Spark catalogs, including JDBC, given each source group's namespace.

        With ``copy_remote``, a table without size statistics is checkpointed on first use. It is
        then fetched only once, all scans see the same snapshot, and it can be broadcast if small.
        """
        # Checkpoints must live as long as these sources, beyond the load that first opens a table.
        owner_context = copy_context()

        def read_table(table: SourceTable) -> DataFrame:
            return spark.table(f"{namespaces[table.group]}.{table.name}")

        def checkpoint_if_remote(df: DataFrame) -> DataFrame:
            if copy_remote and not has_known_size(df):
                return owner_context.copy().run(checkpoint, df)
            return df

        return cls(spark, read_table, checkpoint_if_remote)

    def __getitem__(self, name: str) -> DataFrame:
        if name in self._swapped:
            return self._swapped[name]
        if name not in self._opened:
            table = _get_source_table(name)
            self._opened[name] = self._fetch(
                self._checked(table).selectExpr(*table.columns)
            )
        return self._opened[name]

    def resolve(self, group: str, name: str) -> DataFrame:
        """Return table ``name`` of ``group``, validating it even if already open or overridden."""
        table = _get_source_table(name)
        if table.group != group:
            raise SourceError(f"{name} is not declared in the source group {group}")
        if name in self._opened or name in self._swapped:
            self._checked(table)
        return self[name]

    def validate(self) -> None:
        """Resolve every declared source, to fail fast on missing tables or schema drift."""
        tables = SOURCE_TABLES.values()
        run_concurrently(
            self.spark, *(partial(self.resolve, t.group, t.name) for t in tables)
        )

    def open_all(self) -> None:
        """Open all remaining tables concurrently, for jobs that read every source."""
        unopened = SOURCE_TABLES.keys() - self._opened.keys() - self._swapped.keys()
        run_concurrently(
            self.spark, *(partial(self.__getitem__, name) for name in sorted(unopened))
        )

    def replacing(self, **tables: DataFrame) -> "Sources":
        """Return a copy of these sources with the given tables overridden."""
        overrides = {_get_source_table(name).name: df for name, df in tables.items()}
        return replace(self, _swapped={**self._swapped, **overrides})

    def stage(self, df: DataFrame) -> DataFrame:
        """Checkpoint a large DataFrame that a plan reads more than once, unless ``live`` is set."""
        return df if self.live else checkpoint_if_large(df)

    def tasks_for(self, df: DataFrame) -> int | None:
        """Estimate the shuffle partition count for ``df``, or return None if ``live`` is set."""
        return None if self.live else estimate_shuffle_partitions(df)

    def _checked(self, table: SourceTable) -> DataFrame:
        try:
            df = (
                self._swapped[table.name]
                if table.name in self._swapped
                else self._stored(table)
            )
        except AnalysisException as error:
            reason = error.getMessage()
            raise SourceError(
                f"source {table.name} can't be opened: {reason}"
            ) from error
        drift = detect_schema_drift(StructType.fromDDL(table.ddl), df.schema)
        if breaking_changes := [column for column in drift if column.expected]:
            raise SchemaDriftError(table.name, breaking_changes)
        return df


SourceLocation = Sources | str


def open_sources(spark: SparkSession, source: SourceLocation) -> Sources:
    """Return ``Sources`` given either an existing instance or a directory of Parquet tables."""
    return (
        source if isinstance(source, Sources) else Sources.in_folder(spark, str(source))
    )


def _get_source_table(name: str) -> SourceTable:
    if name not in SOURCE_TABLES:
        raise SourceError(f"{name} is not a declared source")
    return SOURCE_TABLES[name]
