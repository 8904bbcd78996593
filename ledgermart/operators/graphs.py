"""Connected components and shortest paths over a DataFrame of edges.

Both run until convergence, with no depth limit. Every iteration is checkpointed, which truncates
the lineage and limits recomputation after executor loss to one iteration. Superseded checkpoints
are released. A node's edges are never collected into a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit

from ledgermart.operators.hot_keys import HotKeys
from ledgermart.operators.joins import drop_matching, semi_join, lookup
from ledgermart.operators.sizing import is_small
from ledgermart.storage.scratch import RollingCheckpoint, checkpoint

# Most searches converge within this many hops. Those that don't are traversing long chains, so
# path halving is applied several times before each subsequent round.
_HOPS_PER_ROUND = 8
_HALVINGS_PER_ROUND = 5


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the edges (``src``, ``dst``) with its ``component``'s minimum node.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), which converge in a logarithmic number of iterations even on a
    single long chain. Self-loops are ignored.
    """
    links = edges.filter("src <> dst").selectExpr(
        "greatest(src, dst) AS node", "least(src, dst) AS lower"
    )
    link_checkpoint = RollingCheckpoint()
    node_checkpoint = RollingCheckpoint()
    links = link_checkpoint.advance(links.distinct)
    while True:
        nodes = node_checkpoint.advance(_summarize_neighbourhoods, links)
        if nodes.filter(
            "lower_links > 1 OR (lower_links = 1 AND has_higher)"
        ).isEmpty():
            return nodes.selectExpr("node", "least AS component")
        links = link_checkpoint.advance(_run_star_round, links, nodes)


def _run_star_round(links: DataFrame, nodes: DataFrame) -> DataFrame:
    return _small_star(_large_star(links, nodes)).distinct()


def _summarize_neighbourhoods(links: DataFrame) -> DataFrame:
    bidirectional_links = links.selectExpr(
        "stack(2, node, lower, lower, node) AS (node, other)"
    )
    return bidirectional_links.groupBy("node").agg(
        expr("least(node, min(other)) AS least"),
        expr("count_if(other < node) AS lower_links"),
        expr("bool_or(other > node) AS has_higher"),
    )


def _large_star(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """Replace each link's lower endpoint with the minimum of that node and its neighbours."""
    min_neighbours = nodes.selectExpr("node AS lower", "least")
    joined = lookup(links, min_neighbours, ["lower"], few_per_key=True, required=True)
    return checkpoint(joined.selectExpr("node", "least AS lower"))


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and all its lower neighbours to its minimum neighbour."""
    min_neighbours = links.groupBy("node").agg(F.min("lower").alias("least"))
    return lookup(
        links, min_neighbours, ["node"], few_per_key=True, required=True
    ).selectExpr("if(lower = least, node, lower) AS node", "least AS lower")


def nearest_origins(edges: DataFrame, origins: DataFrame) -> DataFrame:
    """Return each reachable ``node`` with its nearest ``origin`` and the ``distance`` from it.

    ``edges`` has ``src``, ``dst`` and a non-negative integer ``length``; ``origins`` has ``node``.
    An origin is always its own nearest origin. Other ties resolve to the smallest origin.
    """
    route_checkpoint = RollingCheckpoint()
    edge_checkpoint = RollingCheckpoint()
    seed_exprs = ("node", "0L AS distance", "node AS origin", "true AS is_new")
    reached = route_checkpoint.advance(origins.distinct().selectExpr, *seed_exprs)
    edges = edge_checkpoint.advance(
        drop_matching, edges, reached.selectExpr("node AS dst"), ["dst"]
    )
    while True:
        reached = route_checkpoint.advance(_expand_frontier, reached, edges)
        if reached.filter("is_new").isEmpty():
            return reached.drop("is_new")
        for _ in range(_HALVINGS_PER_ROUND):
            edges = edge_checkpoint.advance(_halve_chains, edges)


def _expand_frontier(reached: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the shortest routes after one round; ``is_new`` marks those found by the last hop.

    Each hop checkpoints only the routes it improves, which become the next hop's frontier.
    """
    hot, frontier = HotKeys(edges, ["src"]), reached
    for _ in range(_HOPS_PER_ROUND):
        known_routes = reached.withColumn("is_new", lit(False))
        src_routes = frontier.selectExpr("node AS src", "distance", "origin")
        candidates = lookup(
            edges, src_routes, ["src"], few_per_key=True, required=True, hot=hot
        ).selectExpr(
            "dst AS node", "distance + length AS distance", "origin", "true AS is_new"
        )
        if is_small(known_routes):
            baseline_routes = known_routes
        else:
            candidates = checkpoint(_select_shortest_routes(candidates))
            baseline_routes = semi_join(known_routes, candidates, ["node"])
        frontier = checkpoint(
            _select_shortest_routes(candidates.union(baseline_routes)).filter("is_new")
        )
        reached = known_routes.union(frontier)
        if frontier.isEmpty():
            break
    return _select_shortest_routes(reached)


def _select_shortest_routes(routes: DataFrame) -> DataFrame:
    """Select the shortest route per node. Ties keep the known one, so only improvements are new."""
    shortest = expr("min(struct(distance, origin, is_new)) AS best")
    return routes.groupBy("node").agg(shortest).select("node", "best.*")


def _halve_chains(edges: DataFrame) -> DataFrame:
    """Extend each edge back to its source's predecessor if the source has one incoming edge.

    No edges are added. The reverse edge is not counted, since no shortest route takes both.
    """
    incoming_edges = (
        edges.selectExpr("dst AS src", "struct(src, length) AS way")
        .groupBy("src")
        .agg(
            count("*").alias("ways"),
            F.min("way").alias("one"),
            F.max("way").alias("other"),
        )
        .filter("ways <= 2")
    )
    predecessor_sql = "CASE WHEN ways = 1 OR other.src = dst THEN one WHEN one.src = dst THEN other END"
    return (
        lookup(edges, incoming_edges, ["src"], few_per_key=True)
        .withColumn("way", expr(predecessor_sql))
        .groupBy(expr("coalesce(way.src, src) AS src"), "dst")
        .agg(expr("min(length + coalesce(way.length, 0L)) AS length"))
        .filter("src <> dst")
    )
