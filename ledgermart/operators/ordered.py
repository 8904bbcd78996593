"""Running totals, previous/next values and as-of joins over ordered groups of any size.

A standard window sorts each group in a single task. Here, rows with hot keys are range-partitioned
by sort order and the window is evaluated per range. Each partial result is then combined with a
small summary of the preceding or following ranges.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    last,
    lead,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
)

from ledgermart.operators.hot_keys import HotKeys
from ledgermart.operators.joins import lookup
from ledgermart.operators.sizing import is_small, get_shuffle_partitions
from ledgermart.storage.scratch import checkpoint, checkpoint_if_large

# Up to this many versions per key, a range join is cheaper than sorting the rows.
_MAX_VERSIONS_FOR_JOIN = 64


@dataclass(frozen=True)
class RunningTotal:
    """The cumulative sum of ``value``, a non-null SQL expression, including the current row."""

    value: str

    def within(self, window: WindowSpec) -> Column:
        cumulative_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return F.sum(expr(self.value)).over(cumulative_window)

    def summary(self, sort_key: Column) -> Column:
        return F.sum(expr(self.value))

    def carried(self, summary_col: str, range_window: WindowSpec) -> Column:
        return RunningTotal(summary_col).within(range_window) - col(summary_col)

    def completed(self, partial: Column, carry: Column) -> Column:
        return partial + carry


@dataclass(frozen=True)
class PreviousValue:
    """The last non-null ``value``, a SQL expression, before the current row."""

    value: str

    def within(self, window: WindowSpec) -> Column:
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        return last(expr(self.value), ignorenulls=True).over(preceding_window)

    def summary(self, sort_key: Column) -> Column:
        value = expr(self.value)
        return max_by(value, when(value.isNotNull(), sort_key))

    def carried(self, summary_col: str, range_window: WindowSpec) -> Column:
        return PreviousValue(summary_col).within(range_window)

    def completed(self, partial: Column, carry: Column) -> Column:
        return coalesce(partial, carry)


@dataclass(frozen=True)
class NextValue:
    """The next row's ``value``, a non-null SQL expression."""

    value: str

    def within(self, window: WindowSpec) -> Column:
        return lead(expr(self.value)).over(window)

    def summary(self, sort_key: Column) -> Column:
        return min_by(expr(self.value), sort_key)

    def carried(self, summary_col: str, range_window: WindowSpec) -> Column:
        return NextValue(summary_col).within(range_window)

    def completed(self, partial: Column, carry: Column) -> Column:
        return coalesce(partial, carry)


WindowFunction = RunningTotal | PreviousValue | NextValue


def with_window_columns(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    window_funcs: Mapping[str, WindowFunction],
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add one column per entry in ``window_funcs``, over a window partitioned by ``keys``.

    The ``order_by`` columns sort each group ascending, nulls first, and must leave no ties. Pass
    ``hot`` if the hot keys of ``rows`` can be derived from a cheaper DataFrame.
    """
    if hot is None or hot:
        rows = checkpoint_if_large(rows)
    hot = HotKeys(rows, keys) if hot is None else hot
    if not hot:
        return _apply_window_by_group(rows, keys, order_by, window_funcs)
    unskewed = _apply_window_by_group(
        rows.filter(f"NOT {hot.is_hot()}"), keys, order_by, window_funcs
    )
    return unskewed.unionByName(
        _apply_window_by_range(rows.filter(hot.is_hot()), keys, order_by, window_funcs)
    )


def _apply_window_by_group(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    window_funcs: Mapping[str, WindowFunction],
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return rows.withColumns(
        {name: func.within(window) for name, func in window_funcs.items()}
    )


def _apply_window_by_range(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    window_funcs: Mapping[str, WindowFunction],
) -> DataFrame:
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    # Range boundaries are sampled, so checkpoint to give both consumers the same partitioning.
    partitioned = rows.repartitionByRange(num_partitions, *keys, *order_by)
    partitioned = checkpoint(partitioned.withColumn("_range", spark_partition_id()))
    range_key = struct(*keys, "_range")
    range_window = Window.partitionBy(*keys).orderBy("_range")
    # Ranges are contiguous, so this has at most one row per range plus one per hot key.
    carry_values = (
        partitioned.groupBy(*keys, "_range")
        .agg(
            *(
                func.summary(struct(*order_by)).alias(name)
                for name, func in window_funcs.items()
            )
        )
        .select(
            range_key.alias("_piece"),
            *(
                func.carried(name, range_window).alias(f"_carried{name}")
                for name, func in window_funcs.items()
            ),
        )
    )
    return (
        _apply_window_by_group(
            partitioned.repartitionById(num_partitions, "_range"),
            [*keys, "_range"],
            order_by,
            window_funcs,
        )
        .join(broadcast(carry_values), range_key == col("_piece"))
        .select(
            *rows.columns,
            *(
                func.completed(col(name), col(f"_carried{name}")).alias(name)
                for name, func in window_funcs.items()
            ),
        )
    )


def as_of_lookup(
    rows: DataFrame, versions: DataFrame, keys: Sequence[str], time: str, identity: str
) -> DataFrame:
    """Join each row to the latest version of its key at or before the row's ``time``.

    Both sides have the ``keys`` and ``time`` columns, and ``identity`` uniquely identifies rows.
    Ties on time are broken by comparing the versions' other columns in order and taking the
    greatest. A null time sorts before all others.

    If any key has many versions, a union and window is used instead of a range join.
    """
    value_cols = [name for name in versions.columns if name not in (*keys, time)]
    changes = versions.dropna(subset=list(keys)).select(
        *keys, time, struct(*value_cols).alias("_version")
    )
    join_strategy = _as_of_union_window
    if not is_small(rows):
        changes = checkpoint(changes)
        if (
            changes.groupBy(*keys)
            .count()
            .filter(col("count") > _MAX_VERSIONS_FOR_JOIN)
            .isEmpty()
        ):
            join_strategy = _as_of_range_join
    return join_strategy(rows, changes, keys, time, identity).select(
        *rows.columns, "_in_force.*"
    )


def _as_of_range_join(
    rows: DataFrame, changes: DataFrame, keys: Sequence[str], time: str, identity: str
) -> DataFrame:
    # Wrap times in structs so that null compares as less than any other value.
    valid_from = struct(time)
    valid_to = lead(valid_from).over(
        Window.partitionBy(*keys).orderBy(time, "_version")
    )
    periods = changes.select(
        *keys,
        valid_from.alias("_from"),
        valid_to.alias("_until"),
        col("_version").alias("_in_force"),
    )
    in_period = (
        f"_from <= struct({time}) AND (_until IS NULL OR struct({time}) < _until)"
    )
    return lookup(
        rows, periods, keys, where=in_period, few_per_key=True, identity=[identity]
    )


def _as_of_union_window(
    rows: DataFrame, changes: DataFrame, keys: Sequence[str], time: str, identity: str
) -> DataFrame:
    events = rows.withColumn("_is_row", lit(True)).unionByName(
        changes, allowMissingColumns=True
    )
    order_by = [time, "_is_row", identity, "_version"]
    window_funcs = {"_in_force": PreviousValue("_version")}
    return with_window_columns(
        events, keys, order_by, window_funcs, HotKeys(events, keys)
    ).filter("_is_row")
