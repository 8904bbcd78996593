"""Referential integrity checks between the fact table and its dimensions."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import reduce
from itertools import starmap

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ledgermart.functions.packing import pack_text, unpack_text
from ledgermart.functions.timestamps import timestamp_ntz_literal
from ledgermart.operators.constraints import ConstraintError, KeyColumns, link_report
from ledgermart.operators.joins import drop_matching
from ledgermart.operators.key_filter import prefilter_by_key
from ledgermart.operators.sizing import (
    repartition_by_keys,
    fits_broadcast,
    is_small,
    is_tiny,
    estimate_shuffle_partitions,
)
from ledgermart.plans.dimension_keys import CALENDAR_KEYS
from ledgermart.plans.fact import select_fact_columns
from ledgermart.sources.catalog import SourceLocation, Sources, open_sources
from ledgermart.storage.scratch import short_lived_checkpoints

# Prefilter a dimension before the shuffle if it has at least this many rows per reference.
_UNUSED_KEYS_RATIO = 2
# At or below this many references per dimension row, keys rarely repeat within a task.
_REPEATED_KEYS_RATIO = 2


@dataclass(frozen=True)
class Relationship:
    """A many-to-one relationship from each of the fact table's ``columns`` to ``parent``."""

    name: str
    columns: tuple[str, ...]
    parent: str
    parent_key: str = "id"


def _calendar_keys(prefix: str) -> tuple[str, ...]:
    return tuple(key for key in CALENDAR_KEYS if key.startswith(prefix))


RELATIONSHIPS = (
    Relationship("profiles", ("profile_key",), "profile_dim"),
    Relationship("txns", ("txn_key",), "txn_dim"),
    Relationship("wallets", ("wallet_key",), "wallet_dim"),
    Relationship("clients", ("client_key",), "client_dim"),
    Relationship("employees", ("employee_key",), "employee_dim"),
    Relationship("date", _calendar_keys("date"), "date_dim", "date_id"),
    Relationship("time", _calendar_keys("time"), "time_dim", "time_id"),
)
FOREIGN_KEYS = tuple(column for rel in RELATIONSHIPS for column in rel.columns)


class OrphanedKeyError(ConstraintError):
    """Raised when foreign keys have no dimension row. ``links`` lists the failed relationships."""

    def __init__(self, examples: dict[str, str]):
        messages = (f"{parent} lacks {key}" for parent, key in sorted(examples.items()))
        super().__init__(
            f"keys without a dimension row, such as: {'; '.join(messages)}"
        )
        self.links = [rel for rel in RELATIONSHIPS if rel.parent in examples]


def find_orphaned_keys(
    fact: DataFrame,
    sources: Sources,
    relationships: Sequence[Relationship] = RELATIONSHIPS,
) -> DataFrame:
    """Return each non-null ``key`` missing from its ``parent``, with the fact row's ``id``."""
    comparisons = _build_key_comparisons(fact, sources, relationships)
    orphan_dfs = (
        drop_matching(fact_keys, dim_keys, dim_keys.columns)
        for fact_keys, dim_keys in comparisons
    )
    return reduce(DataFrame.union, orphan_dfs)


@short_lived_checkpoints()
def require_foreign_keys(fact: DataFrame, sources: Sources) -> None:
    """Raise OrphanedKeyError if a non-null foreign key in ``fact`` has no dimension row."""

    def find_missing_keys(fact_keys: DataFrame, dim_keys: DataFrame) -> DataFrame:
        if fits_broadcast(dim_keys):
            return drop_matching(fact_keys.drop("id"), dim_keys, dim_keys.columns)
        reference_count = fact_keys.count()
        parent_count = dim_keys.count()
        if (
            not is_small(dim_keys)
            and reference_count * _UNUSED_KEYS_RATIO <= parent_count
        ):
            dim_keys = prefilter_by_key(dim_keys, fact_keys, "key")
        referenced_keys = fact_keys.selectExpr("parent", "key", "false AS is_known")
        all_keys = referenced_keys.union(dim_keys.selectExpr("*", "true")).withColumn(
            "key", pack_text("key")
        )
        # Partial aggregation shuffles each key once per task, regardless of its row count. If keys
        # rarely repeat, it only consumes task memory, so repartition before aggregating.
        if reference_count <= parent_count * _REPEATED_KEYS_RATIO:
            all_keys = repartition_by_keys(
                all_keys, estimate_shuffle_partitions(dim_keys), "parent", "key"
            )
        key_status = all_keys.groupBy("parent", "key").agg(
            F.max("is_known").alias("is_known")
        )
        return key_status.filter("NOT is_known").select(
            "parent", unpack_text("key").alias("key")
        )

    orphans = reduce(
        DataFrame.union,
        starmap(
            find_missing_keys, _build_key_comparisons(fact, sources, RELATIONSHIPS)
        ),
    )
    if examples := orphans.groupBy("parent").agg(F.min("key")).collect():
        raise OrphanedKeyError(dict(examples))


def _build_key_comparisons(
    fact: DataFrame, sources: Sources, relationships: Sequence[Relationship]
) -> list[tuple[DataFrame, DataFrame]]:
    """Return (fact keys, dimension keys) per dimension, batching tiny dimensions into one pair."""

    def build_comparison(batch: list[Relationship]) -> tuple[DataFrame, DataFrame]:
        pairs = [
            f"'{rel.parent}', string({name})" for rel in batch for name in rel.columns
        ]
        fact_keys = fact.selectExpr(
            "id", f"stack({len(pairs)}, {', '.join(pairs)}) AS (parent, key)"
        )
        dim_key_dfs = (
            sources[rel.parent].selectExpr(
                f"'{rel.parent}'", f"string({rel.parent_key})"
            )
            for rel in batch
        )
        return fact_keys.filter("key IS NOT NULL"), reduce(
            DataFrame.union, dim_key_dfs
        ).toDF("parent", "key")

    tiny_batch = [rel for rel in relationships if is_tiny(sources[rel.parent])]
    batches = [tiny_batch, *([rel] for rel in relationships if rel not in tiny_batch)]
    return list(map(build_comparison, filter(None, batches)))


def foreign_key_report(fact: DataFrame, snapshots: dict[str, Sources]) -> DataFrame:
    """Count null and orphaned values per foreign key against each named dimension snapshot."""

    def get_parent_keys(sources: Sources) -> list[KeyColumns]:
        return [
            KeyColumns(
                sources[rel.parent], [(name, rel.parent_key) for name in rel.columns]
            )
            for rel in RELATIONSHIPS
        ]

    references = KeyColumns(fact, [(name, name) for name in FOREIGN_KEYS])
    parent_sets = {
        name: get_parent_keys(sources) for name, sources in snapshots.items()
    }
    return link_report([references], parent_sets).selectExpr(
        "parent_set AS parents",
        "link AS column_name",
        "null_rows",
        "orphan_rows",
        "orphan_keys",
        "smallest_orphan",
    )


def fact_foreign_key_check(
    spark: SparkSession,
    source: SourceLocation,
    fact: DataFrame | None = None,
    restore_point: datetime = datetime(2024, 4, 1),
) -> DataFrame:
    """Check all eleven foreign keys against the 'present' and 'restored' dimension snapshots.

    The 'restored' snapshot shows which keys would be orphaned by rolling the dimensions back to
    ``restore_point``. Dimensions without a loaddate column are identical in both snapshots.
    """
    sources = open_sources(spark, source)
    loaded_by_restore_point = col("loaddate") <= timestamp_ntz_literal(restore_point)
    restored_dims = {
        rel.parent: sources[rel.parent].filter(loaded_by_restore_point)
        for rel in RELATIONSHIPS
        if "loaddate" in sources[rel.parent].columns
    }
    snapshots = {"present": sources, "restored": sources.replacing(**restored_dims)}
    return foreign_key_report(
        select_fact_columns(sources, fact, *FOREIGN_KEYS), snapshots
    )


def fact_relationship_check(
    spark: SparkSession, source: SourceLocation, fact: DataFrame | None = None
) -> DataFrame:
    """Check that each relationship is many-to-one and report its distribution of references."""
    sources = open_sources(spark, source)
    references = KeyColumns(
        select_fact_columns(sources, fact, *FOREIGN_KEYS),
        [(rel.name, column) for rel in RELATIONSHIPS for column in rel.columns],
    )
    parent_keys = [
        KeyColumns(sources[rel.parent], [(rel.name, rel.parent_key)])
        for rel in RELATIONSHIPS
    ]
    return link_report([references], {"present": parent_keys}).selectExpr(
        "link AS relationship",
        "child_rows - null_rows AS reference_count",
        "parents_used",
        "parents_unused",
        "max_references",
        "orphan_rows AS orphan_references",
        "repeated_parents",
        "orphan_rows = 0 AND repeated_parents = 0 AS passed",
    )
