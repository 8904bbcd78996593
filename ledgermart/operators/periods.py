"""Point-in-interval joins of instants to periods, without a per-key cross join.

Each key's instants are numbered in time order, which maps each period to an index range.
A range decomposes exactly into a few aligned blocks of size 1, 2, 4, ... (dyadic intervals), and
an instant falls in one block of each size. An equi-join on the block therefore produces every
matching pair exactly once, and no other pairs.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, struct

from ledgermart.operators.joins import lookup
from ledgermart.operators.ordered import RunningTotal, with_window_columns
from ledgermart.storage.scratch import checkpoint, checkpoint_if_large

BLOCK_COLUMNS = ("_level", "_block")

# Tie-break order for events with the same time, which makes both period bounds inclusive.
_START, _INSTANT, _END = 0, 1, 2


def assign_blocks(
    instants: DataFrame,
    periods: DataFrame,
    keys: Sequence[str],
    time_col: str,
    start_col: str,
    end_col: str,
) -> tuple[DataFrame, DataFrame]:
    """Add ``BLOCK_COLUMNS`` to both inputs, exploding each row into one row per block.

    Neither input may contain duplicate rows. A null ``end_col`` means the period is open-ended.
    Rows with any other null key or time, and periods that end before they start, are dropped.
    """

    def to_events(
        df: DataFrame, payload_col: str, event_time_col: str, event_type: int
    ) -> DataFrame:
        return df.select(
            *keys,
            isnull(event_time_col).alias("_never"),
            col(event_time_col).alias("_time"),
            lit(event_type).alias("_kind"),
            struct(*(column for column in df.columns if column not in keys)).alias(
                payload_col
            ),
        )

    periods = periods.dropna(subset=[*keys, start_col]).filter(
        f"coalesce({end_col} >= {start_col}, true)"
    )
    timeline = to_events(
        instants.dropna(subset=[*keys, time_col]), "_instant", time_col, _INSTANT
    ).unionByName(
        to_events(periods, "_period", start_col, _START).union(
            to_events(periods, "_period", end_col, _END)
        ),
        allowMissingColumns=True,
    )
    order_by = ["_never", "_time", "_kind", "_instant", "_period"]
    instant_count = RunningTotal(f"int(_kind = {_INSTANT})")
    numbered = checkpoint_if_large(
        with_window_columns(timeline, keys, order_by, {"_number": instant_count})
    )

    instant_blocks = (
        numbered.filter(f"_kind = {_INSTANT}")
        .selectExpr("*", "explode(sequence(0, length(bin(_number)) - 1)) AS _level")
        .selectExpr(
            *keys, "_instant.*", "_level", "shiftright(_number, _level) AS _block"
        )
    )
    # A period covers the indices in (_after, _last]. At each level, emit its first and last fully
    # contained blocks, unless they merge with a sibling into a block of the next level.
    period_blocks = (
        numbered.filter(f"_kind <> {_INSTANT}")
        .groupBy(*keys, "_period")
        .agg(F.min("_number").alias("_after"), F.max("_number").alias("_last"))
        .selectExpr(
            "*", "explode(sequence(0, length(bin(_last - _after)) - 1)) AS _level"
        )
        .selectExpr(
            "*",
            "shiftright(_after, _level) + 1 AS _low",
            "shiftright(_last + 1, _level) - 1 AS _high",
        )
        .filter("_low <= _high")
        .selectExpr(
            *keys,
            "_period.*",
            "_level",
            "stack(2, if(_low & 1 = 1, _low, NULL), if(_high & 1 = 0, _high, NULL)) AS _block",
        )
        .filter("_block IS NOT NULL")
    )
    # Spark's size estimate ignores explode fan-out; checkpoint so a large result isn't broadcast.
    return instant_blocks, checkpoint(period_blocks)


def join_instants_to_periods(
    instants: DataFrame,
    periods: DataFrame,
    keys: Sequence[str],
    time_col: str,
    start_col: str,
    end_col: str,
) -> DataFrame:
    """Join each instant to every period with the same key that contains it, bounds inclusive."""
    instant_blocks, period_blocks = assign_blocks(
        instants, periods, keys, time_col, start_col, end_col
    )
    return lookup(
        instant_blocks, period_blocks, [*keys, *BLOCK_COLUMNS], required=True
    ).drop(*BLOCK_COLUMNS)
