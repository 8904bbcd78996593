"""Schema, primary key and foreign key constraints, which Spark doesn't enforce natively."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, get, lit
from pyspark.sql.types import StructType

from ledgermart.operators.joins import filter_by_key_hashes, key_hashes
from ledgermart.operators.sizing import is_small
from ledgermart.storage.scratch import checkpoint, short_lived_checkpoints


@dataclass(frozen=True)
class ColumnDrift:
    """A column that differs from the expected schema. A type is None where the column is absent."""

    column: str
    expected: str | None
    found: str | None

    def __str__(self) -> str:
        return f"{self.column}: expected {self.expected or 'none'}, found {self.found or 'none'}"


class SchemaDriftError(ValueError):
    """Raised when columns were added, were dropped or changed type."""

    def __init__(self, dataset_name: str, drift: Sequence[ColumnDrift]):
        super().__init__(
            f"columns of {dataset_name} differ ({'; '.join(map(str, drift))})"
        )
        self.drift = list(drift)


class ConstraintError(ValueError):
    """Raised when rows violate a primary key or foreign key constraint."""


def detect_schema_drift(expected: StructType, actual: StructType) -> list[ColumnDrift]:
    """Return all differences in column names and types, ignoring order and nullability."""
    expected_types = {
        column.name: column.dataType.simpleString() for column in expected
    }
    actual_types = {column.name: column.dataType.simpleString() for column in actual}
    return [
        ColumnDrift(name, expected_types.get(name), actual_types.get(name))
        for name in {**expected_types, **actual_types}
        if expected_types.get(name) != actual_types.get(name)
    ]


def enforce_schema(
    rows: DataFrame, expected: StructType, dataset_name: str
) -> DataFrame:
    """Return ``rows`` in the expected column order, or raise SchemaDriftError on any drift."""
    if drift := detect_schema_drift(expected, rows.schema):
        raise SchemaDriftError(dataset_name, drift)
    return rows.select(*expected.names)


def primary_key_report(rows: DataFrame, key: str) -> DataFrame:
    """Return a one-row report of null and duplicate values of ``key``.

    Its columns are ``all_rows``, ``null_ids``, ``repeated_ids``, ``surplus_rows`` and ``passed``.
    For large inputs only hashes are fully shuffled, and keys with duplicate hashes are compared.
    """
    ids = candidates = rows.select(col(key).alias("id"))
    if not is_small(ids):
        hashes = key_hashes(ids, "id")
        duplicate_hashes = (
            hashes.groupBy(*hashes.columns).count().filter("count > 1").drop("count")
        )
        candidates = filter_by_key_hashes(ids, checkpoint(duplicate_hashes), "id")
    duplicate_ids = candidates.dropna().groupBy("id").count().filter("count > 1")
    return (
        ids.selectExpr("id IS NULL AS is_null", "0L AS surplus")
        .union(duplicate_ids.selectExpr("false", "count - 1"))
        .selectExpr(
            "count_if(surplus = 0) AS all_rows",
            "count_if(is_null) AS null_ids",
            "count_if(surplus > 0) AS repeated_ids",
            "coalesce(sum(surplus), 0) AS surplus_rows",
        )
        .selectExpr("*", "null_ids = 0 AND repeated_ids = 0 AS passed")
    )


@short_lived_checkpoints()
def require_primary_key(rows: DataFrame, key: str) -> None:
    """Raise ConstraintError if ``key`` has null or duplicate values."""
    report = primary_key_report(rows, key).first()
    if not report.passed:
        raise ConstraintError(
            f"{key} is null in {report.null_ids} rows and has {report.repeated_ids} repeated values"
        )


@dataclass(frozen=True)
class KeyColumns:
    """The key columns of ``rows``, as (relationship name, SQL expression) pairs."""

    rows: DataFrame
    keys: Sequence[tuple[str, str]]


_FOREIGN_KEY_METRICS = {
    "child_rows": "sum(children)",
    "null_rows": "sum(if(key IS NULL, children, 0))",
    "orphan_rows": "sum(if(orphan, children, 0))",
    "orphan_keys": "count_if(orphan)",
    "single_rows": "sum(if(parents = 1, children, 0))",
    "multiple_rows": "sum(if(parents > 1, children, 0))",
    "max_parents": "max(if(children > 0, parents, 0))",
    "max_references": "max(if(key IS NULL, 0, children))",
    "parents_used": "count_if(parents > 0 AND children > 0)",
    "parents_unused": "count_if(parents > 0 AND children = 0)",
    "repeated_parents": "count_if(parents > 1)",
    "smallest_orphan": "min(if(orphan, key, NULL))",
}


def link_report(
    foreign_keys: Sequence[KeyColumns], parent_sets: Mapping[str, Sequence[KeyColumns]]
) -> DataFrame:
    """Compute referential integrity metrics per ``parent_set`` and ``link``, including empty ones.

    Each DataFrame is scanned once. Child and parent rows are counted per key in one aggregation
    instead of being joined, so a hot key is reduced to one row per partition before the shuffle.
    """
    links = list(
        dict.fromkeys(link for columns in foreign_keys for link, _ in columns.keys)
    )

    def unpivot_keys(columns: KeyColumns, side: int) -> DataFrame:
        pairs = ", ".join(
            f"{links.index(link)}, string({key})" for link, key in columns.keys
        )
        stack_sql = f"stack({len(columns.keys)}, {pairs}) AS (link_no, key)"
        return columns.rows.selectExpr(stack_sql, f"{side} AS side")

    sides = enumerate([foreign_keys, *parent_sets.values()])
    key_dfs = [
        unpivot_keys(columns, side) for side, tables in sides for columns in tables
    ]
    placeholders = key_dfs[0].sparkSession.range(len(links), numPartitions=1)
    parent_counts = (
        f"count(if(side = {i + 1}, key, NULL))" for i in range(len(parent_sets))
    )
    return (
        reduce(
            DataFrame.union,
            [*key_dfs, placeholders.selectExpr("int(id)", "NULL", "NULL")],
        )
        .groupBy("link_no", "key")
        .agg(
            expr("count_if(side = 0) AS children"),
            expr(f"array({', '.join(parent_counts)}) AS parents"),
        )
        .selectExpr(
            "link_no", "key", "children", "posexplode(parents) AS (set_no, parents)"
        )
        .selectExpr("*", "key IS NOT NULL AND children > 0 AND parents = 0 AS orphan")
        .groupBy("set_no", "link_no")
        .agg(*(expr(f"{sql} AS {name}") for name, sql in _FOREIGN_KEY_METRICS.items()))
        .select(
            get(lit(list(parent_sets)), "set_no").alias("parent_set"),
            get(lit(links), "link_no").alias("link"),
            *_FOREIGN_KEY_METRICS,
        )
    )
