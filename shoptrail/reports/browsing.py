"""Reports on product-to-product browsing transitions."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, zeroifnull

from shoptrail.models.journeys import count_product_transitions, get_event_products
from shoptrail.operators.graphs import pagerank
from shoptrail.operators.groups import top_per_group
from shoptrail.runtime import staged
from shoptrail.schemas import PRODUCT_VIEW
from shoptrail.settings import SESSION_GAP
from shoptrail.sources.dataset import read_silver, session_gap


def top_product_transitions(
    events: DataFrame, items: DataFrame, limit: int = 5, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """For each product, return the ``limit`` products most often viewed next in the same session."""
    order_by = [desc("moves"), "next_item_id"]
    ranked = top_per_group(
        count_product_transitions(events, items, gap),
        ["item_id"],
        order_by,
        limit,
        "next_rank",
    )
    return ranked.select("item_id", "next_rank", "next_item_id", "moves")


def browsing_centrality(
    events: DataFrame, items: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Compute each viewed product's PageRank and weighted in-degree in the product transition graph."""
    edges = staged(
        count_product_transitions(events, items, gap).toDF("source", "target", "weight")
    )
    nodes = (
        get_event_products(events, items, PRODUCT_VIEW)
        .select(col("item_id").alias("node"))
        .distinct()
    )
    in_weights = edges.groupBy(col("target").alias("node")).agg(
        F.sum("weight").alias("in_weight")
    )
    scores = pagerank(nodes, edges).join(in_weights, "node", "left")
    return scores.select(
        col("node").alias("item_id"),
        "score",
        zeroifnull("in_weight").alias("in_weight"),
    )


def next_viewed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the five products most often viewed after each product."""
    return top_product_transitions(
        *read_silver(spark, data_dir), gap=session_gap(spark, data_dir)
    )


def product_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each product's PageRank based on browsing transitions."""
    return browsing_centrality(
        *read_silver(spark, data_dir), gap=session_gap(spark, data_dir)
    )
