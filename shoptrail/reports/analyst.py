"""Temporary views, column profiling and ad hoc SQL for analysts."""

from collections.abc import Mapping
from datetime import UTC, datetime
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, inline, lit, struct

from shoptrail.models.facts import listed_items, listed_items_from_silver
from shoptrail.schemas import LAYER_TABLES
from shoptrail.sources.dataset import read_optional_table, session_gap

ENGAGEMENT_VIEW = "master_list_items_engagement"
QUERYABLE_TABLES = (*LAYER_TABLES["silver"], *LAYER_TABLES["gold"])

BRAND_TOTALS = """
    SELECT item_brand,
           count(*) AS item_rows,
           sum(quantity) AS units,
           count(DISTINCT user_id) AS users,
           CAST(coalesce(sum(price * quantity), 0) AS DECIMAL(38, 4)) AS amount
    FROM silver_items JOIN silver_events USING (event_id)
    WHERE event_name = :event_name AND platform = :platform
    GROUP BY item_brand
"""
IOS_PURCHASES = {"event_name": "purchase", "platform": "IOS"}


class MissingParameter(ValueError):
    """Raised when a SQL statement references a ``:name`` parameter with no bound value."""


def run_sql(
    spark: SparkSession, statement: str, parameters: Mapping[str, Any]
) -> DataFrame:
    """Run a SQL statement with ``:name`` parameters. Values are bound, never interpolated."""
    try:
        return spark.sql(statement, args=dict(parameters))
    except AnalysisException as error:
        if error.getCondition() != "UNBOUND_SQL_PARAMETER":
            raise
        raise MissingParameter(
            f"no value for :{error.getMessageParameters()['name']}"
        ) from error


def profile_columns(df: DataFrame) -> DataFrame:
    """Return the data type and null count of every column in a single pass."""
    column_stats = (
        struct(
            lit(field.name).alias("column_name"),
            lit(position).alias("column_number"),
            lit(field.dataType.simpleString()).alias("data_type"),
            count("*").alias("total_rows"),
            count(df[field.name]).alias("non_null_rows"),
        )
        for position, field in enumerate(df.schema, start=1)
    )
    profile = df.agg(array(*column_stats).alias("columns")).select(inline("columns"))
    return profile.withColumn("null_rows", col("total_rows") - col("non_null_rows"))


def list_items_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create or replace the temp view of listed items with their event time, user and session, and return it.

    The view reads the fact tables, or derives the facts from silver if none have been written yet.
    """
    facts = read_optional_table(spark, data_dir, "fact_events")
    if facts.inputFiles():
        view = listed_items(
            facts, read_optional_table(spark, data_dir, "fact_event_items")
        )
    else:
        events, items = (
            read_optional_table(spark, data_dir, name)
            for name in LAYER_TABLES["silver"]
        )
        view = listed_items_from_silver(
            events, items, datetime.now(UTC), session_gap(spark, data_dir)
        )
    view.createOrReplaceTempView(ENGAGEMENT_VIEW)
    return spark.table(ENGAGEMENT_VIEW)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the completeness of each column in the engagement view."""
    return profile_columns(list_items_engagement(spark, data_dir))


def adhoc_sql(
    spark: SparkSession,
    data_dir: str,
    statement: str | None = None,
    parameters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Run a SQL statement against the silver and gold tables. Defaults to iOS purchase totals by brand."""
    for name in QUERYABLE_TABLES:
        read_optional_table(spark, data_dir, name).createOrReplaceTempView(name)
    # Register the view only when referenced: without fact tables, defining it requires a scan of the events.
    if ENGAGEMENT_VIEW in f"{statement} {parameters}".lower():
        list_items_engagement(spark, data_dir)
    if statement is None:
        return run_sql(
            spark, BRAND_TOTALS, IOS_PURCHASES if parameters is None else parameters
        )
    return run_sql(spark, statement, parameters or {})
