"""Anomaly scores measuring how far a transaction deviates from its wallet's baseline.

A baseline is the leave-one-out mean and standard deviation of a measure over the wallet's
transactions of the same type, so an outlier can't mask itself. Short histories are smoothed towards
the peer group: all wallets with the same profile, for that type. Baselines need only sums.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import asinh, cos, expr, lit, sin

from ledgermart.functions.money import finite
from ledgermart.functions.timestamps import minute_of_day
from ledgermart.operators.joins import lookup
from ledgermart.sources.catalog import SourceLocation, Sources, open_sources
from ledgermart.sources.parties import current_wallets
from ledgermart.sources.transactions import CREATED, latest_versions
from ledgermart.storage.scratch import checkpoint, checkpoint_if_large

_MEASURES = ("amount", "fee", "clock_x", "clock_y")
# Weight of the peer group prior, as an equivalent number of the wallet's own transactions.
_PEER_WEIGHT = 5
# Prevents extreme z-scores when a near-constant measure changes by a few percent.
_MIN_STDDEV = 0.1


def txn_anomaly_scores(spark: SparkSession, source: SourceLocation) -> DataFrame:
    """Score each transaction's latest version for fraud and revenue review.

    ``amount_z``, ``fee_z`` and ``timing_z`` are z-scores, 0 where the value is missing.
    ``anomaly_score`` is their Euclidean norm, and ``main_cause`` names the largest in magnitude, or
    is null if all are 0. A transaction without a wallet is scored against its peer group only.
    """
    sources = open_sources(spark, source)
    txns = checkpoint_if_large(_extract_measures(sources["txn_dim"]))
    return (
        lookup(
            txns,
            _compute_baselines(txns, sources),
            ["habit"],
            few_per_key=True,
            identity=["txn_key"],
        )
        .selectExpr(
            "txn_key",
            "habit.*",
            f"{_z_score_sql('amount')} AS amount_z",
            f"{_z_score_sql('fee')} AS fee_z",
            f"hypot({_z_score_sql('clock_x')}, {_z_score_sql('clock_y')}) / sqrt(2) AS timing_z",
        )
        .selectExpr(
            "*",
            "hypot(hypot(amount_z, fee_z), timing_z) AS anomaly_score",
            """CASE WHEN amount_z = 0 AND fee_z = 0 AND timing_z = 0 THEN NULL
                    WHEN abs(amount_z) >= greatest(abs(fee_z), timing_z) THEN 'amount'
                    WHEN abs(fee_z) >= timing_z THEN 'fee'
                    ELSE 'timing' END AS main_cause""",
        )
    )


def _extract_measures(txns: DataFrame) -> DataFrame:
    """Scale amounts and fees with asinh (log-like, but signed) and encode time of day cyclically."""
    angle = minute_of_day(CREATED) * (2 * math.pi / (24 * 60))
    columns = [
        expr("id AS txn_key"),
        expr("struct(walletdetailsid, txntype) AS habit"),
        asinh(finite("amount")).alias("amount"),
        asinh(finite("service_fees")).alias("fee"),
        cos(angle).alias("clock_x"),
        sin(angle).alias("clock_y"),
    ]
    return latest_versions(txns, columns, lit(True))


def _expand_measure_templates(*templates: str) -> list[Column]:
    return [
        expr(template.format(m=measure))
        for measure in _MEASURES
        for template in templates
    ]


def _compute_baselines(txns: DataFrame, sources: Sources) -> DataFrame:
    """Compute each measure's count, sum, sum of squares and peer means per wallet and type."""
    sums = txns.groupBy("habit").agg(
        *_expand_measure_templates(
            "count({m}) AS {m}_count",
            "sum({m}) AS {m}_sum",
            "sum({m} * {m}) AS {m}_squares",
        )
    )
    profiles = (
        current_wallets(sources)
        .groupBy("walletdetailsid")
        .agg(expr("max_by(profileid, wallet_key) AS profileid"))
    )
    # Each wallet has one row per type here, so the join key is not skewed.
    wallet_stats = checkpoint(
        sums.selectExpr("*", "habit.walletdetailsid")
        .join(profiles, "walletdetailsid", "left")
        .selectExpr(*sums.columns, "struct(profileid, habit.txntype) AS peer_group")
    )
    peer_stats = wallet_stats.groupBy("peer_group").agg(
        *_expand_measure_templates(
            "try_divide(sum({m}_sum), sum({m}_count)) AS {m}_peer_mean",
            "try_divide(sum({m}_squares), sum({m}_count)) AS {m}_peer_square",
        )
    )
    return lookup(
        wallet_stats,
        checkpoint(peer_stats),
        ["peer_group"],
        few_per_key=True,
        identity=["habit"],
    )


def _z_score_sql(col: str) -> str:
    """Build the SQL expression for the z-score of the measure ``col``."""

    def pooled_sql(wallet_sum: str, peer_mean: str) -> str:
        return f"(if(habit.walletdetailsid IS NULL, 0, {wallet_sum}) + {_PEER_WEIGHT} * {peer_mean})"

    weight = pooled_sql(f"{col}_count - 1", "1")
    mean = f"({pooled_sql(f'{col}_sum - {col}', f'{col}_peer_mean')} / {weight})"
    mean_square = f"({pooled_sql(f'{col}_squares - {col} * {col}', f'{col}_peer_square')} / {weight})"
    stddev = f"sqrt(greatest({mean_square} - {mean} * {mean}, pow({_MIN_STDDEV}, 2)))"
    return f"coalesce(({col} - {mean}) / {stddev}, 0)"
