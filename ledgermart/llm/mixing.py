"""Mix sources to target weights by upsampling or downsampling. Runs entirely in the JVM."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    floor,
    get,
    least,
    lit,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from ledgermart.llm.columns import (
    pack_rows,
    text_or_empty,
    deterministic_uniform,
    unpack_rows,
    word_count,
)
from ledgermart.operators.joins import lookup
from ledgermart.operators.ordered import RunningTotal, with_window_columns
from ledgermart.storage.scratch import checkpoint, checkpointed


def cyclic_weights(docs: DataFrame, cycle: Sequence[float] = (5, 2, 1)) -> DataFrame:
    """Assign each ``source`` the next ``weight`` in ``cycle``, in code point order, nulls last."""
    sources = (
        docs.select("source")
        .distinct()
        .selectExpr("*", "isnull(source) AS last", "0 AS all")
    )
    ranked = with_window_columns(
        sources, ["all"], ["last", "source"], {"place": RunningTotal("1")}
    )
    cycle_idx = ((col("place") - 1) % len(cycle)).cast("int")
    return ranked.select(
        "source", get(lit(list(map(float, cycle))), cycle_idx).alias("weight")
    )


def plan_mixture(
    docs: DataFrame,
    weights: DataFrame,
    *,
    total_share: float = 1.5,
    most_repeats: float = 2.0,
    seed: int = 0,
    trials: int = 32,
) -> DataFrame:
    """Add ``size`` (word count), ``source_size``, ``target`` and ``copies`` columns to each row.

    A budget of ``total_share`` times the corpus word count is allocated to sources by weight. Each
    is capped at ``most_repeats`` times its own size; the excess is redistributed, or dropped once
    all are capped. A source's sampling rate is its target divided by its size. Each row gets
    floor(rate) copies, plus one more with probability equal to the fractional part, sampled
    deterministically from a hash of ``seed``, ``doc_id`` and ``text``.

    Null text has size 0, and null is treated as a regular source. A source with no words or no
    positive weight gets no copies. Duplicate rows are each counted and get the same number of
    copies. Empty input yields empty output.

    Args:
        docs: rows with ``doc_id``, ``source`` and ``text``.
        weights: rows with ``source`` and ``weight``. Multiple weights for a source are summed.
        trials: the number of seeds to try per source, keeping the one closest to the target, which
            a source with few, unevenly sized documents can miss by chance. A document that
            dominates its source is then effectively rounded rather than sampled. Use 1 to keep all
            draws independent.
    """
    if total_share < 0 or most_repeats < 0 or trials < 1:
        raise ValueError("need total_share >= 0, most_repeats >= 0 and trials >= 1")
    rows = pack_rows(
        docs,
        key=struct("source"),
        size=word_count(text_or_empty()),
        hash=xxhash64(lit(seed), "doc_id", text_or_empty()),
    )
    sources = _plan_sources(
        rows.drop("row"), weights, total_share, most_repeats, trials
    )
    return unpack_rows(
        lookup(rows, sources, ["key"], few_per_key=True, identity=["hash"]),
        size=col("size"),
        source_size=col("source_size"),
        target=col("target"),
        copies=_sample_copy_count(col("trial")),
    )


def mix_sources(docs: DataFrame, weights: DataFrame, **options: float) -> DataFrame:
    """Resample rows using ``plan_mixture`` with ``options``, numbering copies in ``copy_no``."""
    rows = pack_rows(docs, doc_id=col("doc_id"), source=col("source"), text=col("text"))
    plan = plan_mixture(rows, weights, **options).filter("copies > 0")
    copies = plan.select("row", explode(sequence(lit(1), "copies")).alias("copy_no"))
    return unpack_rows(copies, copy_no=col("copy_no"))


def _sample_copy_count(trial: Column) -> Column:
    rate = coalesce(try_divide("target", "source_size"), lit(0.0))
    uniform_draw = deterministic_uniform(trial.cast("long"), col("hash"))
    return floor(rate) + (uniform_draw < rate - floor(rate)).cast("long")


@checkpointed
def _plan_sources(
    sizes: DataFrame,
    weights: DataFrame,
    total_share: float,
    most_repeats: float,
    trials: int,
) -> DataFrame:
    """Return each source's ``key``, ``source_size``, ``target`` and lowest-error ``trial``."""
    sizes = checkpoint(sizes)
    weight = col("weight").cast("double")
    valid_weights = weights.filter((weight > 0) & (weight < float("inf")))
    sources = checkpoint(
        sizes.select("key", "size", lit(0.0).alias("weight"))
        .union(valid_weights.select(struct("source"), lit(0), weight))
        .groupBy("key")
        .agg(F.sum("size").alias("source_size"), F.sum("weight").alias("weight"))
    )
    targets = _with_targets(sources, total_share, most_repeats)
    sampled_sizes = (
        F.sum(col("size") * _sample_copy_count(lit(trial)))
        for trial in range(1, trials + 1)
    )
    return (
        lookup(sizes, targets, ["key"], few_per_key=True, identity=["hash"])
        .groupBy("key", "source_size", "target")
        .agg(
            array(*(F.abs(size - col("target")) for size in sampled_sizes)).alias(
                "misses"
            )
        )
        .withColumn("trial", expr("array_position(misses, array_min(misses))"))
        .drop("misses")
    )


def _with_targets(
    sources: DataFrame, total_share: float, most_repeats: float
) -> DataFrame:
    """Add ``target`` by water-filling: raise words per unit weight until no new source is capped."""
    cap = col("source_size") * float(most_repeats)
    words_per_weight = 0.0
    while True:
        is_capped = (col("weight") > 0) & (cap <= col("weight") * words_per_weight)
        remaining_budget = F.sum("source_size") * total_share - F.sum(
            when(is_capped, cap).otherwise(0)
        )
        estimate = sources.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, col("weight"))))
        ).first()
        if estimate[0] is None or estimate[0] <= words_per_weight:
            return sources.withColumn(
                "target", least(cap, col("weight") * words_per_weight)
            )
        words_per_weight = estimate[0]
