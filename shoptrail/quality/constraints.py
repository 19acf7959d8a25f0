"""Checks for constraints that Parquet can't enforce: primary keys, foreign keys, not-null and accepted values."""

from collections.abc import Mapping
from datetime import UTC, datetime, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    lit,
    map_from_arrays,
)

from shoptrail.functions.measures import sum_counts, is_event
from shoptrail.models.facts import build_event_facts
from shoptrail.models.silver import item_rows
from shoptrail.operators.incremental import find_new_rows
from shoptrail.plans.gold import load_gold
from shoptrail.schemas import FUNNEL, PLATFORMS
from shoptrail.settings import SESSION_GAP
from shoptrail.sources.dataset import read_silver, read_table, create_working_store
from shoptrail.sources.store import Load, Store, is_store

_INPUT_TABLES = ("silver_events", "silver_items", "dim_items", "dim_users")

# Non-nullable columns per table. The first column listed is the table's primary key.
REQUIRED_COLUMNS = {
    "silver_events": (
        "event_id",
        "message_id",
        "event_timestamp",
        "event_timestamp_micros",
        "user_id",
        "event_name",
        "platform",
    ),
    "silver_items": ("item_record_id", "event_id"),
    "fact_events": (
        "event_id",
        "event_timestamp",
        "user_id",
        "event_name",
        "platform",
        "session_id",
        "event_date",
        "event_hour",
    ),
    "fact_event_items": ("event_item_id", "event_id"),
    "dim_items": ("item_sk", "item_id"),
    "dim_users": ("user_sk", "user_id"),
}


def violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per table and check with the table's row count and violation count, including passing checks."""
    events = tables["silver_events"]
    table_checks = {
        "silver_events": {
            "repeated_message": _count_duplicates(events, "message_id"),
            "event_name": count_if(~is_event(*FUNNEL)),
            "platform": count_if(~col("platform").isin(*PLATFORMS)),
        },
        "silver_items": {"foreign_key": _count_orphans(tables["silver_items"], events)},
        "dim_items": {
            "one_current_row": _count_current_row_violations(
                tables["dim_items"], "item_id"
            )
        },
        "dim_users": {
            "one_current_row": _count_current_row_violations(
                tables["dim_users"], "user_id"
            )
        },
    }
    return reduce(
        DataFrame.union,
        (
            _check_table(name, tables[name], checks)
            for name, checks in table_checks.items()
        ),
    )


def gold_violations(
    tables: Mapping[str, DataFrame], gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Check the star schema's constraints and consistency with silver, in the same format as ``violations``.

    ``missing`` counts the expected events, items, products or users absent from a table. ``out_of_date``
    counts the event facts whose session, date or hour doesn't match silver, and the current users with an
    event after their ``last_seen_at``.
    """
    events = tables["silver_events"]
    facts = tables["fact_events"]
    item_facts = tables["fact_event_items"]
    products, users = (
        tables[name].filter("is_current") for name in ("dim_items", "dim_users")
    )
    expected_facts = build_event_facts(events, datetime.now(UTC), gap)
    expected_items = item_rows(events, tables["silver_items"]).select(
        col("item_record_id").alias("event_item_id")
    )
    expected_products = item_facts.select("item_id").dropna().distinct()
    expected_users = facts.groupBy("user_id").agg(
        F.max("event_timestamp").alias("last_event_at")
    )
    is_stale = col("last_seen_at").isNull() | (
        col("last_seen_at") < col("last_event_at")
    )
    table_checks = {
        "fact_events": {
            "missing": _count_rows(find_new_rows(facts, events, ["event_id"])),
            "out_of_date": _count_rows(
                find_new_rows(
                    expected_facts,
                    facts,
                    ["event_id", "session_id", "event_date", "event_hour"],
                )
            ),
        },
        "fact_event_items": {
            "missing": _count_rows(
                find_new_rows(item_facts, expected_items, ["event_item_id"])
            ),
            "foreign_key": _count_orphans(item_facts, facts),
        },
        "dim_items": {
            "missing": _count_rows(
                find_new_rows(products, expected_products, ["item_id"])
            )
        },
        "dim_users": {
            "missing": _count_rows(find_new_rows(users, expected_users, ["user_id"])),
            "out_of_date": _count_rows(
                users.join(expected_users, "user_id").filter(is_stale)
            ),
        },
    }
    return reduce(
        DataFrame.union,
        (
            _check_table(name, tables[name], checks)
            for name, checks in table_checks.items()
        ),
    )


def _count_orphans(items: DataFrame, events: DataFrame) -> Column:
    """Count items with no parent event, pre-aggregating by event so that a large event can't skew the join."""
    return (
        find_new_rows(events, items.groupBy("event_id").count(), ["event_id"])
        .agg(sum_counts("count"))
        .scalar()
    )


def _count_rows(df: DataFrame) -> Column:
    return df.agg(count("*")).scalar()


def _check_table(
    name: str, df: DataFrame, extra_checks: Mapping[str, Column]
) -> DataFrame:
    has_null = reduce(or_, (col(column).isNull() for column in REQUIRED_COLUMNS[name]))
    checks = {
        "primary_key": _count_duplicates(df, REQUIRED_COLUMNS[name][0]),
        "not_null": count_if(has_null),
        **extra_checks,
    }
    counts = map_from_arrays(lit(list(checks)), array(*checks.values()))
    return (
        df.agg(count("*").alias("checked_rows"), counts.alias("counts"))
        .select("checked_rows", explode("counts").alias("check_name", "violations"))
        .select(
            lit(name).alias("table_name"), "check_name", "checked_rows", "violations"
        )
    )


def _count_duplicates(df: DataFrame, column: str) -> Column:
    """Count duplicate values in ``column``, excluding the first occurrence of each."""
    return df.groupBy(column).count().agg(sum_counts(col("count") - 1)).scalar()


def _count_current_row_violations(dimension: DataFrame, natural_key: str) -> Column:
    current_counts = dimension.groupBy(natural_key).agg(
        count_if("is_current").alias("current_rows")
    )
    return current_counts.agg(count_if(col("current_rows") != 1)).scalar()


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return violation counts for every constraint on the silver tables and the dimensions."""
    return violations(
        {name: read_table(spark, data_dir, name) for name in _INPUT_TABLES}
    )


def gold_audit(
    spark: SparkSession, data_dir: str, gap: timedelta | None = None
) -> DataFrame:
    """Audit the star schema's constraints and consistency with silver to show whether it needs a repair.

    An existing store is audited as is. A data directory has no facts, so gold is first loaded into a working copy.
    """
    if is_store(spark, data_dir):
        store = Store(spark, data_dir)
    else:
        store = create_working_store(spark, data_dir, *_INPUT_TABLES)
        load_gold(store, *read_silver(spark, data_dir), Load(), gap)
    return gold_violations(
        {name: store.read(name) for name in REQUIRED_COLUMNS}, gap or store.session_gap
    )
