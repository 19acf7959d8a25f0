"""Connected components for deduplication graphs, whose components are mostly star-shaped."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    least,
    when,
)

from shoptrail.operators.skew import find_hot_keys, salted_join
from shoptrail.runtime import staged, stage_with_metrics


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its component's smallest node, ``root``, given a two-column undirected edge list.

    Each node's parent is its smallest neighbor. Each iteration repoints nodes to their grandparents (pointer jumping)
    and moves all other edges to their endpoints' parents, until only stars remain. Stars centered on their smallest
    node, the common case here, need one iteration; a chain needs O(log n). See Liu and Tarjan, "Simple concurrent
    labeling algorithms for connected components", 2019.
    """
    edges = staged(_orient_edges(edges.toDF("node", "root")).distinct())
    while True:
        parents = edges.groupBy("node").agg(F.min("root").alias("lowest"))
        hot_nodes = find_hot_keys(
            edges.select(explode(array("node", "root")).alias("end")), ["end"]
        )
        with_parents = salted_join(
            edges, parents, ["node"], spread_by="root", hot=hot_nodes
        )
        with_parents = salted_join(
            with_parents,
            parents.toDF("root", "onward"),
            ["root"],
            "left",
            spread_by="node",
            hot=hot_nodes,
        )
        is_parent_edge = col("root") == col("lowest")
        rewired = with_parents.select(
            when(is_parent_edge, col("node")).otherwise(col("lowest")).alias("node"),
            coalesce("onward", "root").alias("root"),
            (~is_parent_edge | col("onward").isNotNull()).alias("has_moved"),
        )
        deduplicated = (
            _orient_edges(rewired)
            .groupBy("node", "root")
            .agg(bool_or("has_moved").alias("has_moved"))
        )
        deduplicated, metrics = stage_with_metrics(
            deduplicated, moved=count_if("has_moved")
        )
        edges = deduplicated.drop("has_moved")
        if not metrics["moved"]:
            return edges


def _orient_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and direct each remaining edge toward its smaller endpoint."""
    endpoints = {"node": greatest("node", "root"), "root": least("node", "root")}
    return edges.filter(col("node") != col("root")).withColumns(endpoints)
