"""Skew detection: find keys with too many rows for a single task.

The detected hot keys only affect partitioning, never the results.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, desc, expr

from ledgermart.operators.sizing import (
    HOT_KEY_ROWS,
    is_small,
    get_setting,
    get_shuffle_partitions,
)

# Expected number of sampled rows for a key at the hot-key threshold.
_SAMPLE_HITS = 50


def key_hash(df: DataFrame, keys: Sequence[str]) -> str:
    """Return SQL for a 64-bit hash of ``keys``, consistent across DataFrames joined to ``df``."""
    dtypes = dict(df.dtypes)
    return (
        f"xxhash64({', '.join(f'try_cast(`{key}` AS {dtypes[key]})' for key in keys)})"
    )


@dataclass
class HotKeys:
    """The hot values of ``keys`` in ``rows``, including null. Falsy if there are none.

    Hot keys are estimated lazily from a small sample, so broadcast joins skip the sampling cost.
    The methods return SQL expressions for any DataFrame that has the key columns.

    Attributes:
        prepare: transformation applied to the sample, for work too expensive to run on all rows.
        weight: expected fan-out, in output rows per input row.
    """

    rows: DataFrame
    keys: Sequence[str]
    prepare: Callable[[DataFrame], DataFrame] = lambda df: df
    weight: int = 1

    def __bool__(self) -> bool:
        return bool(self._hashes_by_parts)

    def is_hot(self) -> str:
        """Return a non-nullable SQL predicate that is true for rows with a hot key."""
        return self._among(
            value for hashes in self._hashes_by_parts.values() for value in hashes
        )

    def parts(self) -> str:
        """Return SQL for the number of salt buckets for a row's key; 1 if the key is not hot."""
        when_clauses = (
            f"WHEN {self._among(hashes)} THEN {n}"
            for n, hashes in self._hashes_by_parts.items()
        )
        return f"CASE WHEN NOT {self.is_hot()} THEN 1 {' '.join(when_clauses)} END"

    def one_part(self, identity: Sequence[str]) -> str:
        """Return SQL for a row's salt bucket. It is deterministic, so task retries are safe."""
        return (
            f"pmod(hash({', '.join(f'`{name}`' for name in identity)}), {self.parts()})"
        )

    def every_part(self) -> str:
        """Return a SQL generator that replicates a row to every salt bucket of its key."""
        return f"explode(sequence(0, {self.parts()} - 1))"

    def _among(self, hashes: Iterable[int]) -> str:
        return f"{self._hash} IN ({', '.join(f'{value}L' for value in hashes)})"

    @cached_property
    def _hash(self) -> str:
        return key_hash(self.prepare(self.rows), self.keys)

    @cached_property
    def _hashes_by_parts(self) -> dict[int, list[int]]:
        if is_small(self.rows, self.weight):
            return {}
        spark = self.rows.sparkSession
        row_threshold = max(1, get_setting(spark, HOT_KEY_ROWS) // self.weight)
        sample_fraction = min(1.0, _SAMPLE_HITS / row_threshold)
        # Any key ranked beyond this limit has under a quarter of an average partition's rows.
        limit = 4 * get_shuffle_partitions(spark)
        top_keys = (
            self.prepare(self.rows.sample(sample_fraction, seed=0))
            .groupBy(expr(self._hash).alias("hash"))
            .agg((count("*") / (sample_fraction * row_threshold)).alias("loads"))
            .filter("loads > 1")
            .orderBy(desc("loads"), "hash")
            .take(limit)
        )
        hashes_by_bucket_count = defaultdict(list)
        for key in top_keys:
            hashes_by_bucket_count[
                min(limit, 2 ** math.ceil(math.log2(2 * key.loads)))
            ].append(key.hash)
        return dict(hashes_by_bucket_count)
