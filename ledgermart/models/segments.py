"""Customer segmentation by each wallet's mix of transaction types."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr, isnotnull, lit

from ledgermart.operators.concurrency import run_concurrently
from ledgermart.sources.catalog import SourceLocation, open_sources
from ledgermart.sources.transactions import is_billable
from ledgermart.storage.scratch import checkpoint

# Each feature is the share of a wallet's rows whose type contains one of these keywords.
USAGE_SHARES = {
    "p2p_share": ("P2P",),
    "atm_share": ("ATM",),
    "business_share": ("SME", "BANK"),
    "bills_share": ("BILL", "TOP_UP"),
}
_MIN_TXN_ROWS = 5
# k-means can converge to a poor local optimum, so keep the best of several initializations.
_KMEANS_INITS = (("k-means||", 1), ("k-means||", 2), ("k-means||", 3), ("random", 4))


def wallet_segments(
    spark: SparkSession, source: SourceLocation, segments: int = 4
) -> DataFrame:
    """Return usage shares and a k-means ``segment`` for wallets with five or more billable rows."""
    shares = checkpoint(_compute_usage_shares(open_sources(spark, source)["txn_dim"]))
    if shares.isEmpty():
        return shares.withColumn("segment", lit(0))
    assembler = VectorAssembler(inputCols=list(USAGE_SHARES), outputCol="features")
    # Shares are ratios of small counts, so there are far fewer distinct points than wallets.
    points = assembler.transform(checkpoint(shares.groupBy(*USAGE_SHARES).count()))
    models = run_concurrently(
        spark,
        *(partial(_fit_kmeans, points, segments, *init) for init in _KMEANS_INITS),
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(assembler.transform(shares)).drop("features")


def _compute_usage_shares(txns: DataFrame) -> DataFrame:
    def share_sql(keywords: tuple[str, ...]) -> str:
        predicate = " OR ".join(
            f"contains(txntype, '{keyword}')" for keyword in keywords
        )
        return f"count_if({predicate}) / count(*)"

    return (
        txns.filter(is_billable() & isnotnull("walletdetailsid"))
        .groupBy(expr("walletdetailsid AS walletid"))
        .agg(
            count("*").alias("txn_rows"),
            *(
                expr(share_sql(keywords)).alias(name)
                for name, keywords in USAGE_SHARES.items()
            ),
        )
        .filter(f"txn_rows >= {_MIN_TXN_ROWS}")
        .drop("txn_rows")
    )


def _fit_kmeans(points: DataFrame, segments: int, start: str, seed: int) -> KMeansModel:
    return KMeans(
        k=segments,
        initMode=start,
        seed=seed,
        weightCol="count",
        predictionCol="segment",
        maxIter=100,
        tol=1e-3,
    ).fit(points)
