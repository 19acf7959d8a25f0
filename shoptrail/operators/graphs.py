"""Graph algorithms implemented as joins and aggregations over an edge table.

Neighbour lists are never collected, and the edges of high-degree nodes are salted in every join. Intermediate
results are staged to shared storage, which truncates query plans and tolerates executor loss.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from shoptrail.operators.skew import HotKeys, find_hot_keys, salted_join
from shoptrail.runtime import staged, stage_with_metrics

# Extrapolation relies on this being a multiple of the most common cycle lengths.
_STEPS_PER_JOB = 6


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` of a two-column undirected edge table with its ``component`` and ``component_size``.

    A component is identified by its smallest node. The graph is contracted until no edges remain: each node is
    relabelled with the lowest-hash node among itself and its neighbours. Reseeding the hash in each iteration
    shrinks even a long chain by a constant factor (Bögeholz, Brand and Todor, "In-database connected component
    analysis", 2020).
    """
    edges = staged(edges.toDF("a", "b").distinct())
    iterations: list[tuple[DataFrame, HotKeys]] = []
    while True:
        label_mapping = staged(_min_neighbour_labels(edges, seed=len(iterations)))
        hot_nodes = find_hot_keys(label_mapping, ["node"], weight="degree")
        iterations.append((label_mapping.drop("degree"), hot_nodes))
        edges, metrics = stage_with_metrics(
            _contract_edges(edges, *iterations[-1]), links=count("*")
        )
        if not metrics["links"]:
            break

    # Later mappings are smaller, so composing them in reverse keeps the total work linear.
    labels, _ = iterations.pop()
    for label_mapping, hot_nodes in reversed(iterations):
        labels = _propagate_labels(label_mapping, hot_nodes, labels)
    labels = staged(labels)
    components = labels.groupBy("label").agg(
        F.min("node").alias("component"), count("*").alias("component_size")
    )
    return salted_join(labels, components, ["label"], spread_by="node").drop("label")


def _min_neighbour_labels(edges: DataFrame, seed: int) -> DataFrame:
    ranked_endpoints = (
        struct(xxhash64(lit(seed), endpoint).alias("rank"), col(endpoint).alias("name"))
        for endpoint in "ab"
    )
    candidates = edges.select(
        explode(array("a", "b")).alias("node"),
        least(*ranked_endpoints).alias("candidate"),
    )
    return candidates.groupBy("node").agg(
        F.min("candidate")["name"].alias("label"), count("*").alias("degree")
    )


def _contract_edges(
    edges: DataFrame, label_mapping: DataFrame, hot_nodes: HotKeys
) -> DataFrame:
    for endpoint, other_endpoint in ("ab", "ba"):
        edges = salted_join(
            edges,
            label_mapping.toDF(endpoint, f"new_{endpoint}"),
            [endpoint],
            spread_by=other_endpoint,
            hot=hot_nodes,
        )
    return (
        edges.filter(col("new_a") != col("new_b"))
        .select(
            least("new_a", "new_b").alias("a"), greatest("new_a", "new_b").alias("b")
        )
        .distinct()
    )


def _propagate_labels(
    label_mapping: DataFrame, hot_nodes: HotKeys, final_labels: DataFrame
) -> DataFrame:
    """Resolve each node's label to its final label.

    Only a node's neighbours can adopt it as their label, so ``hot_nodes`` also covers the skewed labels.
    """
    label_lookup = final_labels.toDF("label", "final_label")
    joined = salted_join(
        label_mapping, label_lookup, ["label"], "left", spread_by="node", hot=hot_nodes
    )
    return joined.select("node", coalesce("final_label", "label").alias("label"))


def pagerank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute each ``node``'s weighted PageRank ``score`` from edges with ``source``, ``target`` and ``weight``.

    The random walk follows an edge with probability ``damping``. Otherwise, or from a dangling node, it
    teleports to a random node. Every score has a relative error of at most ``tolerance``.

    Scores are proportional to the solution of ``mass = teleport + damping * inflow(mass)`` for any constant
    ``teleport``, so several steps can run in one job. Between jobs ``teleport`` is adjusted to conserve mass.
    Each iterate is the exact solution for a non-uniform teleport vector (``teleport`` minus the iterate's next
    delta), so the spread of that vector bounds its error.
    """
    if not 0 <= damping < 1:
        raise ValueError(f"damping must be at least 0 and below 1, not {damping}")
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("out_weight"))
    transition_prob = (col("weight") / col("out_weight") * damping).alias("share")
    hot_nodes = find_hot_keys(edges, ["source"])
    weighted_edges = salted_join(
        edges, out_weights, ["source"], spread_by="target", hot=hot_nodes
    )
    transitions = weighted_edges.select(
        "source", "target", transition_prob, lit(False).alias("is_stay")
    )
    # A zero-weight self-loop keeps each node in every step and carries its previous mass.
    links = staged(transitions.union(nodes.select("node", "node", lit(0.0), lit(True))))

    state = links.filter("is_stay").select(
        col("source").alias("node"), lit(1.0).alias("mass")
    )
    teleport = 1 - damping
    previous_error = math.inf
    has_extrapolated = False
    slowest_decay = damping**_STEPS_PER_JOB
    delta = col("mass") - col("previous")
    while True:
        previous_state = state
        for _ in range(_STEPS_PER_JOB):
            state = _run_pagerank_step(links, hot_nodes, state, teleport)
        state, metrics = stage_with_metrics(
            state,
            mass=F.sum("mass"),
            low=F.min(delta),
            high=F.max(delta),
            mean=avg(delta),
        )
        if not metrics["mass"] or (
            error := metrics["high"] - metrics["low"]
        ) <= tolerance * (teleport - metrics["high"]):
            return state.select(
                "node", (col("mass") / lit(metrics["mass"])).alias("score")
            )
        if not has_extrapolated and error > 0.9 * slowest_decay * previous_error:
            state = _extrapolate_scores(previous_state, state, slowest_decay)
            has_extrapolated = True
        teleport = teleport - metrics["mean"]
        previous_error = error


def _extrapolate_scores(
    previous_state: DataFrame, state: DataFrame, decay: float
) -> DataFrame:
    """Cancel the error component that shrank by exactly ``decay``, as the mass in closed cycles does.

    See Haveliwala et al., "Computing PageRank using power extrapolation", 2003.
    """
    joined = state.join(
        previous_state.select("node", col("mass").alias("earlier")), "node"
    )
    return joined.select(
        "node", ((col("mass") - decay * col("earlier")) / (1 - decay)).alias("mass")
    )


def _run_pagerank_step(
    links: DataFrame, hot_nodes: HotKeys, state: DataFrame, teleport: float
) -> DataFrame:
    source_masses = state.select(col("node").alias("source"), "mass")
    return (
        salted_join(links, source_masses, ["source"], spread_by="target", hot=hot_nodes)
        .groupBy(col("target").alias("node"))
        .agg(
            (F.sum(col("mass") * col("share")) + teleport).alias("mass"),
            F.max(when(col("is_stay"), col("mass"))).alias("previous"),
        )
    )
