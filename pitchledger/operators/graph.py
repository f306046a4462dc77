"""Connected components and PageRank over a (source, target) edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchledger.functions.aggregates import named_columns
from pitchledger.operators.skew import find_hot_keys, fits_broadcast, skew_aware_join
from pitchledger.workspace import LoopState, materialize

ITERATIONS_PER_JOB = 5

# Each edge endpoint is an (id, flag) pair, so the virtual pool node cannot collide with a real one.
_SOURCE = ("source", "from_pool")
_TARGET = ("target", "to_pool")
_POOL = ("0L", "true")


def connected_components(nodes_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component`` (lowest connected node id) and component ``size``.

    Both endpoints of every edge must be in ``nodes_df``. Uses randomized contraction (Boegeholz,
    Brand and Todor, 2020): each node merges into its first neighbour in a pseudo-random order
    until no edges remain. The graph shrinks by a constant factor per iteration, so even a long
    chain converges in a logarithmic number of iterations.
    """
    contractions: list[DataFrame] = []
    state = LoopState("contracted-edges")
    edges_df = state.advance(_to_undirected_edges(edges_df, "source", "target"))
    while not edges_df.isEmpty():
        representatives_df = materialize(
            _choose_representatives(edges_df, seed=len(contractions)), "leaders"
        )
        contractions.append(representatives_df)
        relabelled_df = edges_df
        for endpoint, other_endpoint in (("source", "target"), ("target", "source")):
            relabelled_df = skew_aware_join(
                relabelled_df,
                representatives_df.toDF(endpoint, f"new_{endpoint}"),
                endpoint,
                spread_by=other_endpoint,
                hot=edges_df,
            )
        edges_df = state.advance(
            _to_undirected_edges(relabelled_df, "new_source", "new_target")
        )

    # Compose the contractions in reverse order, starting with the last and smallest.
    *earlier_contractions, labels_df = [
        nodes_df.selectExpr("node", "node AS leader"),
        *contractions,
    ]
    for representatives_df in reversed(earlier_contractions):
        final_labels_df = labels_df.toDF("leader", "final")
        joined_df = skew_aware_join(
            representatives_df, final_labels_df, "leader", "left", spread_by="node"
        )
        labels_df = materialize(
            joined_df.selectExpr("node", "nvl(final, leader) AS leader"), "labels"
        )
    components_df = labels_df.groupBy("leader").agg(
        *named_columns(component="min(node)", size="count(*)")
    )
    return skew_aware_join(labels_df, components_df, "leader", spread_by="node").drop(
        "leader"
    )


def page_rank(
    nodes_df: DataFrame, edges_df: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Return the PageRank ``score`` of each ``node`` after a fixed number of iterations.

    Scores sum to 1. Both endpoints of every edge must be in ``nodes_df``, and duplicate edges add
    weight. Dangling nodes (no outgoing edges) distribute their score uniformly across all nodes.

    The uniformly distributed mass is stored once, in a virtual *pool* node, and a node's score is
    its own mass plus the pool's. Each iteration is then one join and one aggregation with no global
    sum to compute first, so several iterations can share a query plan and reuse any edge shuffle.
    """
    node_count = max(nodes_df.count(), 1)
    transitions_df = _build_transition_edges(nodes_df, edges_df, damping, node_count)
    # Spark cannot infer from the chained joins that the mass table stays at one row per node.
    can_broadcast = fits_broadcast(nodes_df.selectExpr("node", "false", "0D"))
    hot = None if can_broadcast else find_hot_keys(transitions_df, _SOURCE)
    initial_mass_df = nodes_df.sparkSession.sql(
        f"SELECT {', '.join(_POOL)}, 1 / {node_count}D"
    )
    mass_df = initial_mass_df.toDF(*_SOURCE, "mass")
    state = LoopState("page-rank", every=ITERATIONS_PER_JOB)
    for _ in range(iterations):
        if can_broadcast:
            contributions_df = transitions_df.join(F.broadcast(mass_df), list(_SOURCE))
        else:
            contributions_df = skew_aware_join(
                transitions_df, mass_df, _SOURCE, spread_by="target", hot=hot
            )
        incoming_mass_df = contributions_df.groupBy(*_TARGET).agg(
            F.expr("sum(mass * share)")
        )
        mass_df = state.advance(incoming_mass_df.toDF(*_SOURCE, "mass"))

    pool_mass = mass_df.filter("from_pool").selectExpr("sum(mass)").scalar()
    node_mass_df = mass_df.filter("NOT from_pool").selectExpr("source AS node", "mass")
    score = pool_mass + F.expr("nvl(mass, 0)")
    return nodes_df.join(node_mass_df, "node", "left").select(
        "node", score.alias("score")
    )


def _build_transition_edges(
    nodes_df: DataFrame, edges_df: DataFrame, damping: float, node_count: int
) -> DataFrame:
    """Build the transition weights (``share``) between nodes, including the virtual pool node."""
    weighted_df = edges_df.groupBy("source", "target").agg(
        *named_columns(weight="count(*)")
    )
    weighted_df = materialize(weighted_df, "weighted-edges")
    out_weights_df = weighted_df.groupBy("source").agg(
        *named_columns(out_weight="sum(weight)")
    )
    edge_shares_df = skew_aware_join(
        weighted_df, out_weights_df, "source", spread_by="target"
    ).selectExpr(
        "source", "false", "target", "false", f"{damping}D * weight / out_weight"
    )
    teleport_expr = f"if(out_weight IS NULL, 1, 1 - {damping}D) / {node_count}"
    to_pool_df = (
        nodes_df.selectExpr("node AS source")
        .join(out_weights_df, "source", "left")
        .selectExpr("source", "false", *_POOL, teleport_expr)
    )
    from_nodes_df = edge_shares_df.union(to_pool_df).toDF(*_SOURCE, *_TARGET, "share")
    # Every node's score includes the pool's mass, so the pool's weights are the sum over all nodes.
    target_shares_df = from_nodes_df.groupBy(*_TARGET).agg(
        *named_columns(share="sum(share)")
    )
    from_pool_df = target_shares_df.selectExpr(*_POOL, "*")
    return materialize(from_nodes_df.union(from_pool_df), "rank-links")


def _to_undirected_edges(
    edges_df: DataFrame, source_col: str, target_col: str
) -> DataFrame:
    endpoints = f"{source_col}, {target_col}"
    non_loop_df = edges_df.filter(f"{source_col} != {target_col}")
    return non_loop_df.selectExpr(
        f"least({endpoints}) AS source", f"greatest({endpoints}) AS target"
    ).distinct()


def _choose_representatives(edges_df: DataFrame, seed: int) -> DataFrame:
    candidate_expr = (
        f"if(xxhash64({seed}, source) < xxhash64({seed}, target), source, target)"
    )
    candidates_df = edges_df.selectExpr(
        "explode(array(source, target)) AS node", f"{candidate_expr} AS offer"
    )
    return candidates_df.groupBy("node").agg(
        *named_columns(leader=f"min_by(offer, xxhash64({seed}, offer))")
    )
