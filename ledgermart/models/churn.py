"""Churn prediction for active wallets."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from ledgermart.models.logistic import fit_logistic, with_probability
from ledgermart.sources.catalog import SourceLocation, open_sources
from ledgermart.sources.transactions import CREATED, has_wallet_and_time, is_billable
from ledgermart.storage.scratch import checkpoint

ACTIVE_DAYS = 90
INACTIVE_DAYS = 60

# Log features are binned to the nearest 0.25 so that many wallets share one training example.
_FEATURES = {
    "frequency": "round(4 * ln(recent_rows)) / 4",
    "momentum": "round(4 * ln(1 + last_month_rows)) / 4",
    "track_record": "round(4 * ln(1 + earlier_rows)) / 4",
    "silence": "round(4 * ln(silent_days)) / 4",
}


def wallet_churn_model(
    spark: SparkSession, source: SourceLocation, cutoff: date = date(2024, 11, 1)
) -> DataFrame:
    """Predict churn (60 inactive days) for each wallet active in the 90 days before ``cutoff``.

    The model is trained on a snapshot from 60 days earlier, whose labels are all known by the
    cutoff. The returned ``churned`` is the observed outcome and is not used in the prediction.
    """
    train_cutoff = cutoff - timedelta(days=INACTIVE_DAYS)
    wallets = checkpoint(
        _build_wallet_features(
            open_sources(spark, source)["txn_dim"], train_cutoff, cutoff
        )
    )
    model = fit_logistic(
        wallets.filter(f"cutoff = DATE '{train_cutoff}'"), list(_FEATURES), "churned"
    )
    active = wallets.filter(f"cutoff = DATE '{cutoff}'")
    scored = with_probability(active, model, "churn_probability")
    return scored.select("walletid", "recent_rows", "churned", "churn_probability")


def _build_wallet_features(txns: DataFrame, *cutoffs: date) -> DataFrame:
    """Build features and labels for the wallets active at each cutoff, in a single scan."""
    dates = ", ".join(f"DATE '{cutoff}'" for cutoff in cutoffs)
    return (
        txns.filter(is_billable() & has_wallet_and_time())
        .selectExpr(
            "walletdetailsid AS walletid", CREATED, f"explode(array({dates})) AS cutoff"
        )
        .withColumn("days_ago", expr(f"datediff(cutoff, date({CREATED}))"))
        .filter(f"days_ago BETWEEN {1 - INACTIVE_DAYS} AND {2 * ACTIVE_DAYS}")
        .groupBy("cutoff", "walletid")
        .agg(
            expr(f"count_if(days_ago BETWEEN 1 AND {ACTIVE_DAYS}) AS recent_rows"),
            expr("count_if(days_ago BETWEEN 1 AND 30) AS last_month_rows"),
            expr(f"count_if(days_ago > {ACTIVE_DAYS}) AS earlier_rows"),
            expr("min(days_ago) FILTER (WHERE days_ago > 0) AS silent_days"),
            expr("min(days_ago) > 0 AS churned"),
        )
        .filter("recent_rows > 0")
        .withColumns({name: expr(sql) for name, sql in _FEATURES.items()})
    )
