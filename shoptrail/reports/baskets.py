"""Market basket analysis. A basket is the set of products in one purchase event."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    stack,
    struct,
    when,
    xxhash64,
)

from shoptrail.functions.keys import fingerprint
from shoptrail.models.journeys import get_event_products
from shoptrail.operators.graphs import connected_components
from shoptrail.operators.skew import salted_join
from shoptrail.runtime import staged, stage_with_metrics
from shoptrail.schemas import PURCHASE
from shoptrail.sources.dataset import read_silver

_PRODUCTS_PER_BLOCK = 100


def association_rules(baskets: DataFrame) -> DataFrame:
    """Compute confidence and lift, in both directions, for product pairs that share at least two baskets.

    ``baskets`` holds distinct ``event_id`` and ``item_id`` pairs.

    A full self-join is quadratic in basket size, and most pairs from a bulk order never recur. Prefix filtering
    avoids that cost without losing any rules: each product is excluded from its largest basket, and two products
    that share two baskets still co-occur in the smaller one. The one basket that may have been missed is then
    looked up for those candidate pairs only.
    """
    baskets = staged(baskets)
    representatives, metrics = stage_with_metrics(
        _deduplicate_baskets(baskets), baskets=F.sum("copies")
    )
    basket_items = staged(
        baskets.join(representatives, "event_id").withColumn(
            "basket", struct("size", "event_id", "copies")
        )
    )
    candidates = _count_prefix_pairs(basket_items)
    in_excluded_basket = (col("event_id") == col("a.largest.event_id")) & (
        col("item_id") == col("b.item_id")
    )
    excluded_count = when(
        col("event_id").isNotNull(), col("a.largest.copies")
    ).otherwise(0)
    pairs = (
        candidates.join(
            basket_items.select("event_id", "item_id"), in_excluded_basket, "left"
        )
        .select("a", "b", (col("meetings") + excluded_count).alias("together"))
        .filter(col("together") >= 2)
    )

    directed_pairs = array(
        struct("a", "b"), struct(col("b").alias("a"), col("a").alias("b"))
    )
    confidence = col("together") / col("a.baskets")
    return pairs.select("together", inline(directed_pairs)).select(
        "a.item_id",
        col("b.item_id").alias("other_item_id"),
        "together",
        confidence.alias("confidence"),
        (confidence * lit(metrics["baskets"]) / col("b.baskets")).alias("lift"),
    )


def _deduplicate_baskets(baskets: DataFrame) -> DataFrame:
    """Collapse identical baskets into representatives, each with its ``size`` and a weight in ``copies``.

    This avoids generating pairs for every repeat of an order. A repeated basket keeps two representatives, one for
    the first occurrence and one for the rest, because the prefix filter only finds products that share two baskets.
    """
    basket_groups = (
        baskets.groupBy("event_id")
        .agg(count("*").alias("size"), fingerprint("item_id").alias("products"))
        .groupBy("size", "products")
        .agg(
            F.min("event_id").alias("first"),
            F.max("event_id").alias("last"),
            (count("*") - 1).alias("repeats"),
        )
    )
    representatives = stack(
        lit(2), "first", lit(1).cast("long"), "last", "repeats"
    ).alias("event_id", "copies")
    return basket_groups.select("size", representatives).filter(col("copies") > 0)


def _count_prefix_pairs(basket_items: DataFrame) -> DataFrame:
    """Count co-occurrences of products ``a`` and ``b``, excluding each product's largest basket.

    ``a`` is the product whose largest basket is smaller, so only that basket can be missing from the count.
    """
    product_stats = basket_items.groupBy("item_id").agg(
        F.sum("copies").alias("baskets"), F.max("basket").alias("largest")
    )
    items_with_stats = salted_join(
        basket_items, product_stats, ["item_id"], spread_by="event_id"
    )
    prefixes = items_with_stats.filter(col("basket") < col("largest"))
    product = struct("largest", "item_id", "baskets")
    # Split any remaining large basket, such as a bulk order loaded twice, into blocks to parallelize the self-join.
    num_blocks = ceil(col("size") / _PRODUCTS_PER_BLOCK)
    block_id = pmod(xxhash64("item_id"), num_blocks)
    left = prefixes.select(
        "event_id", block_id.alias("block"), product.alias("a"), "copies"
    )
    right = prefixes.select(
        "event_id",
        explode(sequence(lit(0), num_blocks - 1)).alias("block"),
        product.alias("b"),
    )
    pairs = left.join(right, ["event_id", "block"]).filter(col("a") < col("b"))
    return pairs.groupBy("a", "b").agg(F.sum("copies").alias("meetings"))


def find_product_families(baskets: DataFrame) -> DataFrame:
    """Find the connected components of the co-purchase graph, each identified by its minimum ``item_id``."""
    basket_items = staged(baskets)
    # Linking each product to its basket's minimum item_id yields the same components as linking every pair.
    hubs = basket_items.groupBy("event_id").agg(F.min("item_id").alias("hub"))
    edges = salted_join(basket_items, hubs, ["event_id"], spread_by="item_id").select(
        "item_id", "hub"
    )
    components = connected_components(edges)
    return components.withColumnsRenamed(
        {"node": "item_id", "component": "component_id"}
    )


def basket_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report association rules for product pairs that are repeatedly bought together."""
    return association_rules(
        get_event_products(*read_silver(spark, data_dir), PURCHASE)
    )


def copurchase_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each product's connected component in the co-purchase graph."""
    return find_product_families(
        get_event_products(*read_silver(spark, data_dir), PURCHASE)
    )
