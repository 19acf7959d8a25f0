"""Tests for cluster scalability: query plans, data skew and task retries."""

import re
from collections import Counter
from datetime import date

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, lit, spark_partition_id, when

from shoptrail.catalog import discover_queries
from shoptrail.functions.times import on_dates
from shoptrail.models.journeys import count_product_transitions
from shoptrail.operators import skew
from shoptrail.operators.ordered import with_next
from shoptrail.operators.sessions import with_session_number
from shoptrail.quality.deliveries import payloads
from shoptrail.reports.baskets import association_rules
from shoptrail.sources.dataset import read_deliveries, read_events, read_table
from shoptrail.sources.inbox import filter_by_arrival_date
from shoptrail.sources.tables import Table
from tests.builders import event, make_df, item, collect_sorted_tuples
from tests.comparing import assert_same_table

QUERIES = discover_queries()


@pytest.fixture
def plan_of(spark, odd_dir, like_a_cluster, capsys):
    def explain(name):
        QUERIES[name](spark, odd_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name",
    [
        name
        for name, query in QUERIES.items()
        if re.search("reports|quality", query.__module__)
    ],
)
def test_plan_has_no_python_udfs_or_cross_joins(plan_of, name):
    assert not re.search(
        "EvalPython|InPandas|InArrow|Cartesian|NestedLoop", plan_of(name)
    )


def test_scans_use_column_pruning_and_predicate_pushdown(plan_of):
    plan = plan_of("product_impressions")
    assert "EqualTo(event_name,view_item_list)" in plan
    assert (
        "ReadSchema: struct<event_id:string,item_id:string,item_list_name:string,item_list_index:int>"
        in plan
    )


def test_message_body_is_parsed_once_despite_downstream_filters(spark, odd_dir, capsys):
    payloads(read_deliveries(spark, odd_dir)).explain("formatted")
    assert capsys.readouterr().out.count('opening":"$1"') == 1


def test_date_filters_are_pushed_down(spark, odd_dir, capsys, configured):
    dates = [date(2024, 2, 28), date(2024, 2, 29)]
    with configured({"spark.sql.maxMetadataStringLength": "2000"}):
        filter_by_arrival_date(
            read_table(spark, odd_dir, "bronze_files"), *dates
        ).explain()
        read_events(spark, odd_dir).where(
            on_dates("event_timestamp", [*dates, date(1970, 1, 20)])
        ).explain()
    path_filters, timestamp_filters = re.findall(
        r"PushedFilters: \[(.*?)\]", capsys.readouterr().out
    )
    assert (
        "And(GreaterThanOrEqual(file_path,2024/02/28),LessThanOrEqual(file_path,2024/02/290))"
        in path_filters
    )
    assert timestamp_filters.count("GreaterThanOrEqual(event_timestamp") == 2


def test_transition_join_splits_large_view_events_across_partitions(spark, capsys):
    views = [event("u", 0), event("u", 1)]
    items_df = make_df(
        spark,
        "silver_items",
        [item(view, str(i)) for view in views for i in range(2_000)],
    )
    transitions_df = count_product_transitions(
        make_df(spark, "silver_events", views), items_df
    )
    assert collect_sorted_tuples(transitions_df.groupBy("moves").count()) == [
        (1, 2_000 * 1_999)
    ]
    transitions_df.explain()
    assert re.search(
        r"hashpartitioning\(next_event_id#\d+, block#\d+L, 4\), REPARTITION_BY_NUM",
        capsys.readouterr().out,
    )


@pytest.mark.usefixtures("like_a_cluster")
def test_sessionization_spreads_skewed_user_across_partitions(spark):
    burst_events = [event("bot", 0, event_id=str(i)) for i in range(700)]
    sessionized_df = with_session_number(
        make_df(spark, "silver_events", [*burst_events, event("bot", 7_200)])
    )
    assert collect_sorted_tuples(sessionized_df.groupBy("session_number").count()) == [
        (1, 700),
        (2, 1),
    ]
    row_counts = Counter(
        collect_sorted_tuples(
            sessionized_df.select(spark_partition_id().alias("task"), "session_number")
        )
    )
    assert max(row_counts.values()) < 200


def test_top_products_are_limited_before_shuffle(plan_of):
    assert re.search(
        r"row_number\(\), 10, Partial", plan_of("top_products_per_category")
    )


def test_bulk_order_does_not_cause_quadratic_pair_explosion(spark):
    bulk_order_df = spark.range(100_000).select(
        lit("bulk").alias("event_id"), col("id").cast("string").alias("item_id")
    )
    small_orders_df = bulk_order_df.select(
        when(col("item_id") == "1", "0").otherwise(col("item_id")), "item_id"
    )
    rules_df = association_rules(bulk_order_df.union(small_orders_df))
    assert collect_sorted_tuples(rules_df, "item_id", "other_item_id", "together") == [
        ("0", "1", 2),
        ("1", "0", 2),
    ]


@pytest.mark.usefixtures("like_a_cluster")
def test_repeated_bulk_order_yields_each_rule_once(spark):
    orders_df = spark.range(3 * 250).selectExpr(
        "string(id % 3) AS event_id", "string(id div 3) AS item_id"
    )
    assert collect_sorted_tuples(
        association_rules(orders_df).groupBy("together", "lift").count()
    ) == [(3, 1.0, 250 * 249)]


def test_identical_baskets_are_deduplicated_before_pairing(spark):
    orders_df = spark.range(2_000 * 300).selectExpr(
        "string(id div 300) AS event_id", "string(id % 300) AS item_id"
    )
    assert collect_sorted_tuples(
        association_rules(orders_df).groupBy("together", "lift").count()
    ) == [(2_000, 1.0, 300 * 299)]


@pytest.mark.parametrize(
    "name", ["position_bias_model", "product_recommendations", "similar_products"]
)
def test_salting_does_not_change_model_output(spark, odd_dir, monkeypatch, name):
    expected = QUERIES[name](spark, odd_dir).toArrow()
    monkeypatch.setattr(skew, "PIECE_ROWS", 2)
    assert_same_table(QUERIES[name](spark, odd_dir).toArrow(), expected)


@pytest.mark.usefixtures("like_a_cluster")
def test_task_retries_do_not_change_rows_or_counts(spark, tmp_path):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("executor lost")

    with_next_df = with_next(
        spark.range(50_000).withColumn("key", lit("hot")), ["key"], ["id"], ["id"]
    )
    table = Table(spark, str(tmp_path), with_next_df.schema)
    assert (
        table.append(
            with_next_df.mapInArrow(fail_on_first_attempt, with_next_df.schema)
        )
        == 50_000
    )
    assert table.read().where("next.id = id + 1").count() == 49_999
