"""Transaction failure prediction from features available at creation time."""

from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, floor, hour, lit, log10

from ledgermart import codes
from ledgermart.functions.money import finite
from ledgermart.functions.timestamps import timestamp_ntz_literal
from ledgermart.models.logistic import fit_logistic, with_probability
from ledgermart.sources.catalog import SourceLocation, open_sources
from ledgermart.sources.transactions import CREATED, has_status
from ledgermart.storage.scratch import new_scratch_path

_FEATURES = (
    "txntype",
    "transactiondomain",
    "route",
    "hour",
    "amount_band",
    "magnitude",
)


def _with_features(txns: DataFrame) -> DataFrame:
    # Log10 bins of width 0.5, with bin 0 starting at 100; null for missing or non-positive amounts.
    amount_bin = floor(log10(finite("amount")) * 2) - 4
    return txns.withColumns(
        {
            "route": expr("concat_ws('/', txntype, transactiondomain)"),
            "hour": hour(CREATED).cast("string"),
            "amount_band": coalesce(amount_bin.cast("string"), lit("none")),
            "magnitude": amount_bin / 2,
        }
    )


def score_failures(txns: DataFrame, model: PipelineModel) -> DataFrame:
    """Add ``failure_probability`` to transactions. Use PipelineModel.load for a saved model."""
    scored = with_probability(_with_features(txns), model, "failure_probability")
    return scored.select(*txns.columns, "failure_probability")


def txn_failure_model(
    spark: SparkSession,
    source: SourceLocation,
    output_dir: str | None = None,
    cutoff: datetime = datetime(2024, 10, 1),
) -> DataFrame:
    """Train on failed and posted transactions created before ``cutoff`` and score the later ones.

    The model is saved to ``output_dir``, which must not already exist.
    """
    labeled = (
        open_sources(spark, source)["txn_dim"]
        .filter(has_status(codes.FAILED, codes.POSTED))
        .withColumn("failed", has_status(codes.FAILED))
    )
    is_train = col(CREATED) < timestamp_ntz_literal(cutoff)
    model = fit_logistic(_with_features(labeled.filter(is_train)), _FEATURES, "failed")
    model.save(output_dir or new_scratch_path(spark, "failure-model"))
    scored = score_failures(labeled.filter(~is_train), model)
    return scored.selectExpr("id AS txn_key", "failed", "failure_probability")
