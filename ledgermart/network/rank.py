"""PageRank over the transfer graph, to find the wallets where transfers concentrate."""

from contextlib import closing
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, get, lit

from ledgermart.network.transfers import Transfers
from ledgermart.operators.concurrency import run_concurrently
from ledgermart.operators.hot_keys import HotKeys
from ledgermart.operators.joins import repartition_for_lookups, drop_matching, lookup
from ledgermart.operators.sizing import fits_broadcast
from ledgermart.sources.catalog import SourceLocation, open_sources
from ledgermart.storage.scratch import checkpoint, checkpoint_if_large


def wallet_transfer_rank(
    spark: SparkSession,
    source: SourceLocation,
    iterations: int = 20,
    damping: float = 0.85,
) -> DataFrame:
    """Compute each wallet's PageRank ``score`` and its number of distinct ``payers``.

    A wallet distributes its score to its payees in proportion to the references they share, or
    uniformly to all wallets if it has no payees (a dangling node). Scores sum to 1.
    """
    transfers = Transfers.of(open_sources(spark, source)["txn_dim"])
    scores, payers = run_concurrently(
        spark,
        lambda: _compute_score_contributions(transfers, iterations, damping),
        lambda: checkpoint(_payer_counts(transfers)),
    )
    return (
        scores.unionByName(payers, allowMissingColumns=True)
        .groupBy(expr("wallet AS walletid"))
        .agg(expr("sum(score) AS score"), expr("coalesce(sum(payers), 0) AS payers"))
    )


def _compute_score_contributions(
    transfers: Transfers, iterations: int, damping: float
) -> DataFrame:
    """Return ``wallet`` and ``score`` rows that sum to each wallet's final score.

    Each iteration propagates the scores, then adds a uniform teleport term that restores the
    total of 1. Propagation is linear, so it is enough to start with unit mass on every wallet
    and weight the result after k steps by the teleport term added k steps before the end.
    This way no iteration needs a global sum or the list of all wallets.
    """
    masses = [checkpoint(transfers.wallets().withColumn("amount", lit(1.0)))]
    with closing(
        _TransitionGraph(transfers, keep_in_place=not fits_broadcast(masses[0]))
    ) as graph:
        for _ in range(iterations):
            masses.append(checkpoint(graph.pass_on(masses[-1], damping)))
    mass_by_step = reduce(
        DataFrame.union,
        (df.selectExpr("*", f"{step} AS steps") for step, df in enumerate(masses)),
    )
    totals = dict(mass_by_step.groupBy("steps").sum("amount").collect())
    teleport_terms: list[float] = []
    for _ in masses:
        total_mass = sum(
            term * totals.get(step, 0.0) for step, term in enumerate(teleport_terms, 1)
        )
        teleport_terms.insert(0, (1 - total_mass) / totals.get(0, 1.0))
    weight = get(lit(teleport_terms), "steps")
    return mass_by_step.select("wallet", (col("amount") * weight).alias("score"))


class _TransitionGraph:
    """Transition probabilities between wallets, over direct edges and through hubs.

    With ``keep_in_place`` the edges are partitioned by payer and cached, so each step shuffles
    only the amounts.
    """

    def __init__(self, transfers: Transfers, keep_in_place: bool):
        weights = transfers.direct().groupBy(expr("src AS wallet"), "dst").count()
        hubs = transfers.hub_legs()
        hub_weights = hubs.filter("sends").selectExpr(
            "wallet", "receivers - int(receives) AS count"
        )
        out_degrees = (
            weights.drop("dst")
            .union(hub_weights)
            .groupBy("wallet")
            .agg(expr("sum(count) AS out"))
        )
        out_degrees = checkpoint_if_large(out_degrees)
        direct_edges = lookup(
            checkpoint_if_large(weights), out_degrees, ["wallet"], few_per_key=True
        )
        self._direct = checkpoint(
            direct_edges.selectExpr("wallet", "dst", "count / out AS share")
        )
        self._hot_payers = HotKeys(self._direct, ["wallet"])
        if keep_in_place:
            self._direct = repartition_for_lookups(self._hot_payers).persist()
        self._hubs = None
        if not hubs.isEmpty():
            self._hubs = checkpoint(
                lookup(hubs, out_degrees, ["wallet"], few_per_key=True).selectExpr(
                    "reference", "wallet", "receives", "if(sends, 1 / out, 0) AS share"
                )
            )

    def close(self) -> None:
        """Unpersist the cached edges."""
        self._direct.unpersist()

    def pass_on(self, mass: DataFrame, damping: float) -> DataFrame:
        """Propagate ``mass`` one step and return the damped ``amount`` each ``wallet`` receives."""
        contributions = lookup(
            self._direct,
            mass,
            ["wallet"],
            few_per_key=True,
            required=True,
            hot=self._hot_payers,
        ).selectExpr("dst AS wallet", "share * amount AS amount")
        if self._hubs is not None:
            contributions = contributions.union(self._through_hubs(mass))
        return contributions.groupBy("wallet").agg(
            expr(f"{damping}D * sum(amount) AS amount")
        )

    def _through_hubs(self, mass: DataFrame) -> DataFrame:
        """Give each receiver the sum of its hub's per-payee contributions, excluding its own."""
        legs = lookup(self._hubs, mass, ["wallet"], few_per_key=True).selectExpr(
            "reference", "wallet", "receives", "share * coalesce(amount, 0) AS paid"
        )
        legs = checkpoint_if_large(legs)
        hub_totals = legs.groupBy("reference").agg(expr("sum(paid) AS pooled"))
        return lookup(
            legs.filter("receives"), hub_totals, ["reference"], few_per_key=True
        ).selectExpr("wallet", "pooled - paid AS amount")


def _payer_counts(transfers: Transfers) -> DataFrame:
    """Return ``wallet`` and ``payers`` rows that sum to each wallet's distinct payer count.

    Wallets that receive through the same set of hubs form a receiver group (``circle``), and those
    that send through the same set a sender group (``guild``). Payers are counted once per receiver
    group: all senders of its largest hub, plus the remaining senders by sender group.
    """
    hubs = transfers.hub_legs()
    receiving_legs = hubs.filter("receives")
    sending_legs = hubs.filter("sends").selectExpr("reference", "wallet AS src")
    fingerprint = (
        "struct(bit_xor(xxhash64(1, reference)), bit_xor(xxhash64(2, reference)))"
    )
    receiver_groups = checkpoint(
        receiving_legs.groupBy("wallet").agg(
            expr(f"{fingerprint} AS circle"),
            expr("max_by(reference, struct(senders, reference)) AS main_hub"),
            expr("max(senders) - int(bool_or(sends)) AS payers"),
        )
    )
    sender_groups = checkpoint(
        sending_legs.groupBy("src").agg(expr(f"{fingerprint} AS guild"))
    )

    def with_receiver_group(df: DataFrame) -> DataFrame:
        return lookup(df, receiver_groups, ["wallet"], few_per_key=True)

    def with_sender_group(df: DataFrame) -> DataFrame:
        return lookup(df, sender_groups, ["src"], few_per_key=True)

    sender_counts = checkpoint(
        with_sender_group(sending_legs).groupBy("reference", "guild").count()
    )

    def exclude_main_hub_senders(df: DataFrame) -> DataFrame:
        main_hub_senders = sender_counts.withColumnRenamed("reference", "main_hub")
        unmatched = drop_matching(
            checkpoint_if_large(df), main_hub_senders, ["main_hub", "guild"]
        )
        return checkpoint_if_large(unmatched)

    secondary_hubs = with_receiver_group(receiving_legs).filter("reference <> main_hub")
    secondary_hubs = checkpoint(
        secondary_hubs.select("circle", "main_hub", "reference").distinct()
    )
    secondary_senders = lookup(
        secondary_hubs, sender_counts, ["reference"], required=True
    )
    extra_senders = exclude_main_hub_senders(
        secondary_senders.drop("reference").distinct()
    )
    extra_counts = extra_senders.groupBy("circle").agg(F.sum("count").alias("count"))
    hub_payer_counts = lookup(
        receiver_groups, extra_counts, ["circle"], few_per_key=True
    )

    direct_edges = with_sender_group(
        with_receiver_group(transfers.direct().toDF("src", "wallet").distinct())
    )
    direct_only = drop_matching(
        exclude_main_hub_senders(direct_edges), extra_senders, ["circle", "guild"]
    )
    return hub_payer_counts.selectExpr(
        "wallet", "payers + coalesce(count, 0) AS payers"
    ).union(direct_only.groupBy("wallet").count())
