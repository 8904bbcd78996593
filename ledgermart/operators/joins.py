"""Equi-joins that choose a join strategy based on input size.

A side that passes the size check is broadcast. Otherwise both sides are shuffled: each hot key is
salted across several tasks, and its matching rows from the other side are replicated to each.

Both sides must use the same join key names and share no other column names. Null keys never match.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lit, xxhash64

from ledgermart.functions.packing import pack_text, unpack_text
from ledgermart.operators.hot_keys import HotKeys
from ledgermart.operators.key_filter import prefilter_by_key
from ledgermart.operators.sizing import (
    estimated_bytes,
    fits_broadcast,
    is_small,
    get_shuffle_partitions,
)
from ledgermart.storage.scratch import checkpoint

# Computing one side's key bounds is worthwhile once the other side is this many times larger.
_SELECTIVITY_RATIO = 4


def lookup(
    rows: DataFrame,
    side: DataFrame,
    keys: Sequence[str],
    *,
    where: str | None = None,
    required: bool = False,
    few_per_key: bool = False,
    identity: Sequence[str] | None = None,
    hot: HotKeys | None = None,
    side_weight: int = 1,
    tasks: int | None = None,
) -> DataFrame:
    """Join ``rows`` to ``side`` on ``keys`` and the optional ``where`` condition.

    The result has the columns of both sides, in no guaranteed order.

    Args:
        where: additional SQL join condition over both sides, such as a date range check.
        required: use an inner join instead of a left join, dropping unmatched rows.
        few_per_key: skip skew detection on ``side`` because it is known to have no hot keys.
        identity: columns that distinguish rows within a key, used for salting; defaults to all.
        hot: hot keys of ``rows``, if they can be derived from a cheaper DataFrame.
            Consecutive lookups with the same ``keys``, ``identity`` and ``hot`` share one shuffle.
        side_weight: expected number of matches per ``side`` row.
        tasks: number of shuffle partitions; defaults to the session setting.
    """
    how = "inner" if required else "left"
    conditions = [where] if where else []
    if fits_broadcast(side):
        return _join(rows, broadcast(side), keys, how, conditions)
    side = _drop_null_keys(side, keys)
    hot = HotKeys(rows, keys) if hot is None else hot
    side_hot_keys = HotKeys(side, keys, weight=side_weight)
    if few_per_key or not side_hot_keys:
        return _salted_join(rows, side, keys, how, conditions, hot, identity, tasks)

    # The lookup side is itself skewed: salt it and replicate each row to all of its key's buckets.
    replicated_rows = rows.selectExpr(
        "*", f"{side_hot_keys.every_part()} AS _side_part"
    )
    salted_side = side.selectExpr(
        "*", f"{side_hot_keys.one_part(side.columns)} AS _side_part", "true AS _met"
    )
    salted_keys = [*keys, "_side_part"]
    joined = _salted_join(
        replicated_rows, salted_side, salted_keys, how, conditions, hot, identity, tasks
    )
    if not required:
        joined = _deduplicate_unmatched(joined, rows.columns, side_hot_keys)
    return joined.drop("_side_part", "_met")


def repartition_for_lookups(hot: HotKeys) -> DataFrame:
    """Repartition ``hot.rows`` so that, once cached, lookups on its keys don't reshuffle it."""
    salt_cols = [expr(hot.one_part(hot.rows.columns))] if hot else []
    return hot.rows.repartition(
        get_shuffle_partitions(hot.rows.sparkSession), *hot.keys, *salt_cols
    )


def semi_join(rows: DataFrame, others: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose ``keys`` occur in ``others``.

    When a large history is joined to a small batch, it is first filtered by the batch's key bounds.
    That filter also lets Spark inject its own runtime Bloom filter before the shuffle.
    """
    others = others.select(*keys)
    if not is_small(rows) and _is_much_smaller(others, rows.select(*keys)):
        rows = _filter_by_key_bounds(rows, others, keys[0])
    return _filter_by_keys(rows, others, "left_semi")


def semi_join_materialized(rows: DataFrame, others: DataFrame, key: str) -> DataFrame:
    """Semi-join materialized inputs, using extra scans to drop most unmatched rows pre-shuffle."""
    others = others.select(key)
    if is_small(rows) or fits_broadcast(others):
        return semi_join(rows, others, [key])
    if _is_much_smaller(others, rows.select(key)):
        rows = _filter_by_key_bounds(rows, others, key)
    rows = prefilter_by_key(rows, others, key)
    if {dict(side.dtypes)[key] for side in (rows, others)} != {"string"}:
        return _filter_by_keys(rows, others, "left_semi")
    rows, others = (side.withColumn(key, pack_text(key)) for side in (rows, others))
    return _filter_by_keys(rows, others, "left_semi").withColumn(key, unpack_text(key))


def semi_join_sparse(rows: DataFrame, others: DataFrame, key: str) -> DataFrame:
    """Semi-join materialized inputs that have the same ``key`` type and few keys in common.

    Only hashes are shuffled in full. The keys themselves are compared only where hashes match.
    """
    others = others.select(key)
    if not fits_broadcast(others):
        left_hashes, right_hashes = (key_hashes(side, key) for side in (rows, others))
        shared_hashes = checkpoint(
            semi_join(left_hashes, right_hashes, left_hashes.columns)
        )
        rows, others = (
            filter_by_key_hashes(side, shared_hashes, key) for side in (rows, others)
        )
        rows, others = checkpoint(rows, dense=True), checkpoint(others, dense=True)
    return semi_join(rows, others, [key])


def key_hashes(rows: DataFrame, key: str) -> DataFrame:
    """Return a single-column DataFrame with the 64-bit hash of each non-null ``key``."""
    return _drop_null_keys(rows, [key]).select(xxhash64(key).alias("_hash"))


def filter_by_key_hashes(rows: DataFrame, hashes: DataFrame, key: str) -> DataFrame:
    """Return the rows whose ``key`` hash is in ``hashes``, a materialized ``key_hashes`` result."""
    if hashes.isEmpty():
        return rows.filter("false")
    hashed = _drop_null_keys(rows, [key]).withColumn("_hash", xxhash64(key))
    return semi_join(hashed, hashes, ["_hash"]).drop("_hash")


def drop_matching(rows: DataFrame, others: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose ``keys`` don't occur in ``others`` (left anti join)."""
    return _filter_by_keys(rows, others.select(*keys), "left_anti")


def _filter_by_keys(rows: DataFrame, others: DataFrame, how: str) -> DataFrame:
    keys = others.columns
    if fits_broadcast(others):
        return _join(rows, broadcast(others), keys, how, []).select(*rows.columns)
    hot = HotKeys(rows, keys)
    others = _drop_null_keys(others, keys).distinct()
    return _salted_join(rows, others, keys, how, [], hot, None).select(*rows.columns)


def _is_much_smaller(rows: DataFrame, others: DataFrame) -> bool:
    return estimated_bytes(rows) * _SELECTIVITY_RATIO <= estimated_bytes(others)


def _filter_by_key_bounds(rows: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Filter to the key range of ``keys_df``, enabling Parquet data skipping for increasing IDs."""
    if {dict(side.dtypes)[key] for side in (rows, keys_df)} not in (
        {"string"},
        {"bigint"},
    ):
        return rows
    min_key, max_key = keys_df.agg(F.min(key), F.max(key)).first()
    return rows.filter(col(key).between(lit(min_key), lit(max_key)))


def _drop_null_keys(side: DataFrame, keys: Sequence[str]) -> DataFrame:
    return side.filter(" AND ".join(f"`{key}` IS NOT NULL" for key in keys))


def _join(
    rows: DataFrame,
    side: DataFrame,
    keys: Sequence[str],
    how: str,
    conditions: Sequence[str],
) -> DataFrame:
    if not conditions:
        return rows.join(side, list(keys), how)
    key_aliases = {key: f"_other_{key}" for key in keys}
    key_conditions = (f"`{key}` = `{alias}`" for key, alias in key_aliases.items())
    on = expr(
        " AND ".join(f"({condition})" for condition in (*key_conditions, *conditions))
    )
    return rows.join(side.withColumnsRenamed(key_aliases), on, how).drop(
        *key_aliases.values()
    )


def _salted_join(
    rows: DataFrame,
    side: DataFrame,
    keys: Sequence[str],
    how: str,
    conditions: Sequence[str],
    hot: HotKeys,
    identity: Sequence[str] | None,
    tasks: int | None = None,
) -> DataFrame:
    def repartition_side(side: DataFrame, *salt_cols: str) -> DataFrame:
        # Spark shuffles the other side of the join to the same number of partitions.
        return side.repartition(tasks, *keys, *salt_cols) if tasks else side

    if not hot:
        return _join(rows, repartition_side(side), keys, how, conditions)
    replicated_side = repartition_side(
        side.selectExpr("*", f"{hot.every_part()} AS _row_part"), "_row_part"
    )
    salt_condition = f"{hot.one_part(identity or rows.columns)} = _row_part"
    return _join(rows, replicated_side, keys, how, [*conditions, salt_condition]).drop(
        "_row_part"
    )


def _deduplicate_unmatched(
    joined: DataFrame, row_columns: Sequence[str], side_hot_keys: HotKeys
) -> DataFrame:
    """Drop a row's unmatched replicas, keeping exactly one if it matched in no salt bucket."""
    is_unmatched_replica = f"(_met IS NULL AND {side_hot_keys.is_hot()})"
    unmatched = (
        joined.filter(is_unmatched_replica)
        .groupBy(*row_columns)
        .agg(
            expr("count(DISTINCT _side_part) AS _misses"),
            expr("count_if(_side_part = 0) AS _copies"),
        )
        .filter(f"_misses = {side_hot_keys.parts()}")
        .withColumn("_copy", expr("explode(sequence(1, _copies))"))
        .select(*row_columns)
    )
    return joined.filter(f"NOT {is_unmatched_replica}").unionByName(
        unmatched, allowMissingColumns=True
    )
