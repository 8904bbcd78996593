"""Top-N rows, ranks and exact percentiles within groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    negative,
    pmod,
    spark_partition_id,
    struct,
)

from ledgermart.operators.joins import lookup
from ledgermart.operators.ordered import RunningTotal, with_window_columns
from ledgermart.storage.scratch import checkpoint

_SALT_BUCKETS = 64


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``n`` rows of each group, numbered from 1 in ``rank_col``.

    ``order_by`` must leave no ties. Spark limits each input partition to ``n`` rows per group
    before the shuffle. These are ranked within 64 salt buckets, so only each bucket's top rows
    reach the group's final, single-task ranking.
    """

    def select_top_n(candidates: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return candidates.withColumn(rank_col, row_number).filter(col(rank_col) <= n)

    salted = df.withColumn("_heat", pmod(spark_partition_id(), lit(_SALT_BUCKETS)))
    return select_top_n(
        select_top_n(salted, [*keys, "_heat"]).drop("_heat", rank_col), keys
    )


def with_rank(
    df: DataFrame, keys: Sequence[str], value_col: str, rank_col: str
) -> DataFrame:
    """Add ``rank_col``, ranking each group by ``value_col`` descending, with gaps after ties.

    ``df`` is read twice. Its keys and values must not be null.
    """
    value_counts = df.groupBy(*keys, value_col).agg(count("*").alias("_ties"))
    ranks = with_window_columns(
        value_counts.withColumn("_descending", negative(value_col)),
        keys,
        ["_descending"],
        {"_reached": RunningTotal("_ties")},
    ).selectExpr(*keys, value_col, f"int(_reached - _ties + 1) AS {rank_col}")
    return lookup(df, ranks, [*keys, value_col], few_per_key=True)


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Compute the exact nearest-rank ``percentiles`` (0-100) of ``value_col`` for each group.

    The result also has ``counted`` and ``skipped``, the non-null and null value counts. Spark's
    ``percentile`` would hold all of a group's values in one task's memory.
    """
    value_counts = checkpoint(
        df.groupBy(*keys, value_col)
        .count()
        .select(struct(*keys).alias("_group"), value_col, "count")
    )
    group_sizes = value_counts.groupBy("_group").agg(
        expr(f"sum(if({value_col} IS NULL, 0, count)) AS counted"),
        expr(f"sum(if({value_col} IS NULL, count, 0)) AS skipped"),
    )
    running_count = RunningTotal(f"if({value_col} IS NULL, 0, count)")
    cumulative = with_window_columns(
        value_counts, ["_group"], [value_col], {"_reached": running_count}
    )
    percentile_exprs = (
        expr(
            f"min({value_col}) FILTER (WHERE _reached * 100 >= {percent} * counted) AS {name}"
        )
        for name, percent in percentiles.items()
    )
    return (
        lookup(cumulative, checkpoint(group_sizes), ["_group"], few_per_key=True)
        .groupBy("_group", "counted", "skipped")
        .agg(*percentile_exprs)
        .select("_group.*", "counted", "skipped", *percentiles)
    )
