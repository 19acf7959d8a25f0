"""Personalized recommendations from a category mixture model.

Users tend to shop in a few categories and favor the same products within each. The probability that a user
interacts with a product is therefore modeled as their category preference times its share of that category.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    sequence,
    struct,
    when,
)

from shoptrail.functions.measures import is_event
from shoptrail.models.silver import item_rows_with_product
from shoptrail.operators.groups import top_per_group
from shoptrail.operators.incremental import find_new_rows
from shoptrail.operators.ordered import with_row_number
from shoptrail.operators.skew import find_hot_keys, salted_join
from shoptrail.runtime import staged, stage_with_metrics
from shoptrail.schemas import CHECKOUT, PRODUCT_VIEW, PURCHASE
from shoptrail.sources.dataset import CUTOFF, read_silver

# Implicit feedback weight of each event type.
INTEREST_WEIGHTS = {PRODUCT_VIEW: 1, CHECKOUT: 2, PURCHASE: 3}

# Smoothing strength: at this total interest, the user's and global preferences have equal weight.
_PRIOR_INTEREST = 3.0

_RANKS_PER_BLOCK = 1_000


def recommend(events: DataFrame, items: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top ``limit`` unseen products for each user with a product view, checkout or purchase.

    Avoids a cross join of users and products. Candidates are the most popular products overall and in categories
    the user has interacted with, and each ranking is read only far enough to allow for already seen products.
    """
    interactions = staged(_build_interactions(events, items))
    product_stats = interactions.groupBy("item_id").agg(
        F.sum("interest").alias("popularity"),
        F.max("last_shown")["category"].alias("category"),
    )
    products, totals = stage_with_metrics(product_stats, popularity=F.sum("popularity"))
    preferences = staged(_compute_category_preferences(interactions, products))
    users = preferences.groupBy("user_id").agg(
        *(F.sum(name).alias(name) for name in ("taste", "products_seen"))
    )

    category_candidates = _get_popular_candidates(
        preferences, products, ["category"], limit
    )
    global_candidates = _get_popular_candidates(
        users.withColumn("affinity", lit(0.0)), products, [], limit
    )
    global_affinity = _PRIOR_INTEREST / (totals["popularity"] or 1)
    candidates = (
        find_new_rows(
            interactions,
            category_candidates.union(global_candidates),
            ["user_id", "item_id"],
        )
        .groupBy("user_id", "item_id")
        .agg(
            F.max((col("affinity") + global_affinity) * col("popularity")).alias(
                "weight"
            )
        )
    )
    top_candidates = top_per_group(
        candidates, ["user_id"], [desc("weight"), "item_id"], limit, "slot"
    )
    score = col("weight") / (col("taste") + _PRIOR_INTEREST)
    return top_candidates.join(users, "user_id").select(
        "user_id", "slot", "item_id", score.alias("score")
    )


def _build_interactions(events: DataFrame, items: DataFrame) -> DataFrame:
    """Return the maximum interest and latest non-null category (or ``''``) for each user and product."""
    interest = coalesce(
        *(when(is_event(name), weight) for name, weight in INTEREST_WEIGHTS.items())
    )
    category = col("item_category")
    category_by_recency = struct(
        category.isNotNull(),
        "event_timestamp",
        coalesce(category, lit("")).alias("category"),
    )
    return (
        item_rows_with_product(events.filter(is_event(*INTEREST_WEIGHTS)), items)
        .groupBy("user_id", "item_id")
        .agg(
            F.max(interest).alias("interest"),
            F.max(category_by_recency).alias("last_shown"),
        )
    )


def _compute_category_preferences(
    interactions: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute each user's total interest per category (``taste``) and share of the category total (``affinity``)."""
    categories = products.groupBy("category").agg(
        F.sum("popularity").alias("category_popularity")
    )
    preferences = (
        salted_join(interactions, products, ["item_id"], spread_by="user_id")
        .groupBy("user_id", "category")
        .agg(F.sum("interest").alias("taste"), count("*").alias("products_seen"))
    )
    hot_categories = find_hot_keys(products, ["category"], weight="popularity")
    joined = salted_join(
        preferences, categories, ["category"], spread_by="user_id", hot=hot_categories
    )
    return joined.withColumn("affinity", col("taste") / col("category_popularity"))


def _get_popular_candidates(
    users: DataFrame, products: DataFrame, keys: list[str], limit: int
) -> DataFrame:
    """For each user row, return enough top products matching on ``keys`` to include ``limit`` unseen ones."""
    ranked = with_row_number(products, keys, [desc("popularity"), "item_id"], "rank")
    # A shared user id may have seen the whole catalog, so repartition rank ranges in blocks to avoid skew.
    max_rank = col("products_seen") + limit
    first_rank = col("first_rank")
    user_ranks = (
        users.withColumn(
            "first_rank", explode(sequence(lit(1), max_rank, lit(_RANKS_PER_BLOCK)))
        )
        .repartition("user_id", *keys, first_rank)
        .withColumn(
            "rank",
            explode(
                sequence(first_rank, least(max_rank, first_rank + _RANKS_PER_BLOCK - 1))
            ),
        )
    )
    # Salt the join: the top ranks are hot keys because every user needs them.
    candidates = salted_join(user_ranks, ranked, [*keys, "rank"], spread_by="user_id")
    return candidates.select("user_id", "item_id", "popularity", "affinity")


def product_recommendations(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Recommend ten unseen products per user, based on events before ``cutoff``."""
    events, items = read_silver(spark, data_dir)
    return recommend(events.filter(col("event_timestamp") < cutoff), items)
