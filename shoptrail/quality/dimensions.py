"""Consistency checks for the values that reports group by: product attributes and list names."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    col,
    collate,
    count,
    desc,
    first,
    inline,
    lit,
    struct,
    trim,
)

from shoptrail.models.dimensions import aggregate_product_observations
from shoptrail.models.silver import item_rows_with_list
from shoptrail.schemas import PRODUCT_ATTRIBUTES
from shoptrail.sources.dataset import read_silver, read_table


def detect_attribute_drift(dim_items: DataFrame, observations: DataFrame) -> DataFrame:
    """Return one row per current dimension row and attribute that differs from the product's latest observed value."""
    comparisons = (
        struct(
            lit(name).alias("attribute"),
            col(f"stored.{name}").alias("stored_value"),
            col(f"latest.{name}").alias("latest_value"),
        )
        for name in PRODUCT_ATTRIBUTES
    )
    return (
        dim_items.filter("is_current")
        .alias("stored")
        .join(observations.alias("latest"), "item_id")
        .select(
            "item_sk",
            "item_id",
            col("latest.last_seen_at").alias("seen_at"),
            inline(array(*comparisons)),
        )
        .filter(~col("stored_value").eqNullSafe(col("latest_value")))
        .select(
            "item_sk", "attribute", "item_id", "stored_value", "latest_value", "seen_at"
        )
    )


def find_spelling_variants(events: DataFrame, items: DataFrame) -> DataFrame:
    """Find list names that differ from the most common spelling only in case, accents, Unicode form or surrounding spaces."""
    name_counts = (
        item_rows_with_list(events, items)
        .groupBy("item_list_name")
        .agg(count("*").alias("item_rows"))
    )
    name_window = Window.partitionBy(collate(trim("item_list_name"), "UNICODE_CI_AI"))
    canonical_name = first("item_list_name").over(
        name_window.orderBy(desc("item_rows"), "item_list_name")
    )
    return name_counts.withColumn("usual_name", canonical_name).filter(
        col("item_list_name") != col("usual_name")
    )


def list_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spelling variants that split a list's metrics across multiple report rows."""
    return find_spelling_variants(*read_silver(spark, data_dir))


def stale_product_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product dimension attributes that no longer match the values the app last displayed."""
    return detect_attribute_drift(
        read_table(spark, data_dir, "dim_items"),
        aggregate_product_observations(*read_silver(spark, data_dir)),
    )
