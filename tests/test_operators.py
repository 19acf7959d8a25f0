"""Compare skew-resistant operators with pure Python reference implementations on multi-partition data."""

import math
import random
from datetime import timedelta
from itertools import accumulate, groupby, pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    desc,
    least,
    lit,
    spark_partition_id,
)

from shoptrail.operators import graphs, groups, incremental, ordered, sessions, skew
from tests.builders import at, event, make_df, records, collect_sorted_tuples

pytestmark = pytest.mark.usefixtures("like_a_cluster")


def generate_skewed_rows(count, seed):
    """Generate rows where most share a hot key and about half of those share a timestamp."""
    choice = random.Random(seed).choice
    keys = ["hot"] * 6 + ["a", "z", "", None]
    times = [5] * 9 + list(range(9))
    return [
        {
            "key": choice(keys),
            "time": choice(times),
            "id": n,
            "value": choice([1, 1, 1, 2, None]),
        }
        for n in range(count)
    ]


def as_frame(spark, rows):
    schema = pa.schema(
        {"key": pa.string(), "time": pa.int64(), "id": pa.int64(), "value": pa.int64()}
    )
    return spark.createDataFrame(pa.Table.from_pylist(rows, schema))


def group_by_key(rows):
    sorted_rows = sorted(
        rows, key=lambda row: (repr(row["key"]), row["time"], row["id"])
    )
    return [
        list(group) for _, group in groupby(sorted_rows, key=lambda row: row["key"])
    ]


@pytest.fixture(params=[0, 3, 400], ids="{} rows".format)
def rows(request):
    return generate_skewed_rows(request.param, seed=1)


def test_next_row(spark, rows):
    result = ordered.with_next(as_frame(spark, rows), ["key"], ["time", "id"], ["id"])
    expected = [
        (row["id"], next_row and next_row["id"])
        for group in group_by_key(rows)
        for row, next_row in pairwise([*group, None])
    ]
    assert collect_sorted_tuples(
        result, "id", col("next.id").alias("next_id")
    ) == sorted(expected)


def test_running_total(spark, rows):
    result = ordered.with_running_total(
        as_frame(spark, rows), ["key"], ["time", "id"], col("time"), "total"
    )
    expected = [
        (row["id"], total)
        for group in group_by_key(rows)
        for row, total in zip(
            group, accumulate(row["time"] for row in group), strict=True
        )
    ]
    assert collect_sorted_tuples(result, "id", "total") == sorted(expected)


def test_global_row_number(spark, rows):
    result = ordered.with_row_number(
        as_frame(spark, rows), [], [desc("time"), "id"], "number"
    )
    sorted_rows = sorted(rows, key=lambda row: (-row["time"], row["id"]))
    assert collect_sorted_tuples(result, "number", "id") == [
        (number, row["id"]) for number, row in enumerate(sorted_rows, start=1)
    ]


def test_partial_runs_combine_into_consecutive_value_runs(spark, rows):
    partial_runs = ordered.aggregate_partial_runs(
        as_frame(spark, rows), ["key"], ["time", "id"], ["value"]
    )
    result = partial_runs.groupBy("key", "run", "value").agg(
        F.sum("rows"), F.min("first_at"), F.max("last_at"), F.max("next_at")
    )
    expected = set()
    for group in group_by_key(rows):
        runs = [list(run) for _, run in groupby(group, key=lambda row: row["value"])]
        for run_number, (run, next_run) in enumerate(pairwise([*runs, None]), start=1):
            times = (run[0]["time"], run[-1]["time"], next_run and next_run[0]["time"])
            expected.add((run[0]["key"], run_number, run[0]["value"], len(run), *times))
    assert set(collect_sorted_tuples(result)) == expected


@pytest.mark.parametrize("offers", [2, 300])
def test_match_as_of(spark, rows, offers):
    right = [
        row | {"id": row["id"] + 1000} for row in generate_skewed_rows(offers, seed=2)
    ]

    def find_match_id(row):
        candidates = [
            other
            for other in right
            if other["key"] == row["key"] is not None and other["time"] <= row["time"]
        ]
        return (
            min(candidates, key=lambda other: (-other["time"], other["id"]))["id"]
            if candidates
            else None
        )

    sides = (
        ordered.AsOfSide(condition, ["id"])
        for condition in (col("id") < 1000, col("id") >= 1000)
    )
    result = ordered.match_as_of(as_frame(spark, rows + right), ["key"], "time", *sides)
    assert collect_sorted_tuples(result, "id", col("match.id").alias("match_id")) == [
        (row["id"], find_match_id(row)) for row in rows
    ]


def test_hot_key_with_single_timestamp_is_spread_across_partitions(spark, configured):
    skewed_df = spark.range(20_000).withColumns({"key": lit("hot"), "time": lit(5)})
    with configured({"spark.sql.shuffle.partitions": "32"}):
        result = ordered.with_next(skewed_df, ["key"], ["time", "id"], ["id"])
        sizes = [
            size
            for _, size in collect_sorted_tuples(
                result.groupBy(spark_partition_id()).agg(F.count("next"))
            )
        ]
    assert max(sizes) < 20_000 / 5


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    df = as_frame(spark, generate_skewed_rows(400, seed=1))
    lookup_rows = [
        ("hot", 5, "x"),
        ("hot", 5, "y"),
        ("a", 5, "z"),
        (None, 5, "no key"),
        ("unused", 0, "alone"),
    ]
    lookup = spark.createDataFrame(lookup_rows, "key string, time int, partner string")
    salted = skew.salted_join(df, lookup, ["key", "time"], how, spread_by="id")
    unsalted = df.join(lookup, ["key", "time"], how)
    assert (salted.columns, collect_sorted_tuples(salted)) == (
        unsalted.columns,
        collect_sorted_tuples(unsalted),
    )


def test_salted_join_to_own_aggregate_spreads_hot_key_across_partitions(spark):
    df = spark.range(3_000).withColumn("key", least("id", lit(100)))
    joined = skew.salted_join(df, df.groupBy("key").count(), ["key"], spread_by="id")
    sizes = [
        size
        for _, size in collect_sorted_tuples(
            joined.groupBy(spark_partition_id()).agg(F.count("count"))
        )
    ]
    assert sum(sizes) == 3_000
    assert max(sizes) < 3_000 / 5


@pytest.mark.parametrize("broadcast_keys", [0, 10_000])
def test_all_hot_keys_are_salted_regardless_of_broadcast_limit(
    spark, monkeypatch, broadcast_keys
):
    monkeypatch.setattr(skew, "BROADCAST_KEYS", broadcast_keys)
    df = spark.range(1_500 * 40).withColumn("key", col("id") % 1_500)
    joined = skew.salted_join(
        df, spark.range(1_500).toDF("key"), ["key"], spread_by="id"
    )
    per_key = joined.select("key", spark_partition_id().alias("task")).groupBy("key")
    key_stats = per_key.agg(F.count("*"), count_distinct("task") > 1).drop("key")
    assert collect_sorted_tuples(key_stats) == [(40, True)] * 1_500
    with pytest.raises(ValueError, match="full"):
        skew.salted_join(df, df, ["key"], "full", spread_by="id")


def test_skewed_history_is_salted_when_batch_is_too_large_to_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr(incremental, "MAX_BROADCAST_BYTES", 0)
    history = spark.range(1_000).withColumn("key", least("id", lit(9)))
    matched = incremental.filter_by_batch_keys(
        spark.range(8, 20).toDF("key"), history, ["key"], spread_by="id"
    )
    sizes = [
        size
        for _, size in collect_sorted_tuples(
            matched.groupBy(spark_partition_id()).count()
        )
    ]
    assert sum(sizes) == 992
    assert max(sizes) < 992 / 4


def test_exact_percentiles(spark, rows):
    result = groups.exact_percentiles(
        as_frame(spark, rows), "key", "time", {"low": 20, "high": 95, "top": 100}
    )
    expected = [
        (
            group[0]["key"],
            *(
                group[math.ceil(len(group) * percent / 100) - 1]["time"]
                for percent in (20, 95, 100)
            ),
        )
        for group in group_by_key(rows)
        if group[0]["key"] is not None
    ]
    assert collect_sorted_tuples(result) == sorted(expected)


@pytest.mark.parametrize(("limit", "is_broadcast"), [(10_000, True), (100, False)])
def test_batch_keys_are_broadcast_only_within_size_limit(
    spark, monkeypatch, capsys, limit, is_broadcast
):
    monkeypatch.setattr(incremental, "MAX_BROADCAST_BYTES", limit)
    matched = incremental.filter_by_batch_keys(
        spark.range(5), spark.range(3, 100), ["id"]
    )
    matched.explain()
    assert ("Broadcast" in capsys.readouterr().out) == is_broadcast
    assert collect_sorted_tuples(matched) == [(3,), (4,)]


@pytest.mark.parametrize(("limit", "is_broadcast"), [(10_000, True), (100, False)])
def test_orphans_are_broadcast_only_within_size_limit(
    spark, monkeypatch, capsys, limit, is_broadcast
):
    monkeypatch.setattr(incremental, "MAX_BROADCAST_BYTES", limit)
    children = spark.range(10).selectExpr("nullif(id div 2, 0) AS id")
    matched = incremental.drop_orphans(children, spark.range(4, 100), "id")
    matched.explain()
    assert ("Broadcast" in capsys.readouterr().out) == is_broadcast
    assert collect_sorted_tuples(matched) == [(4,), (4,)]


def test_session_ends_only_when_inactivity_exceeds_gap(spark):
    events = make_df(
        spark,
        "silver_events",
        [event("u", seconds) for seconds in (0, 0, 1800, 3600.000001, 5400.000001)],
    )
    result = sessions.sessions(events, events=sessions.count_measure())
    assert collect_sorted_tuples(result) == [
        ("u", 1, at(0), at(1800), 3),
        ("u", 2, at(3600.000001), at(5400.000001), 2),
    ]


@pytest.mark.parametrize("gap_seconds", [7, 1800, 100_000])
def test_session_numbering_handles_any_gap_and_pre_epoch_timestamps(spark, gap_seconds):
    choice = random.Random(3).choice
    intervals = [
        choice([0, 1, gap_seconds - 1, gap_seconds, gap_seconds + 1, 3 * gap_seconds])
        for _ in range(300)
    ]
    times = list(accumulate(intervals, initial=-1_707_559_200 - 100 * gap_seconds))
    events = make_df(spark, "silver_events", [event("u", seconds) for seconds in times])
    sessionized = sessions.with_session_number(events, timedelta(seconds=gap_seconds))
    expected = accumulate((interval > gap_seconds for interval in intervals), initial=1)
    assert collect_sorted_tuples(
        sessionized, "event_timestamp", "session_number"
    ) == list(zip(map(at, times), expected, strict=True))


def test_connected_components_of_long_chain_star_and_isolated_node(spark):
    chain = list(pairwise(f"c{i:04}" for i in range(3000)))
    edges = [*chain, *(("hub", f"s{i}") for i in range(500)), ("alone", "alone")]
    result = graphs.connected_components(
        spark.createDataFrame(pa.table(list(zip(*edges, strict=True)), ["x", "y"]))
    )
    assert collect_sorted_tuples(result.groupBy("component").count()) == [
        ("alone", 1),
        ("c0000", 3000),
        ("hub", 501),
    ]
    assert collect_sorted_tuples(result.drop("node").distinct()) == [
        ("alone", 1),
        ("c0000", 3000),
        ("hub", 501),
    ]


def test_pagerank_with_hub_dangling_nodes_and_closed_cycle(spark):
    rng, size = np.random.default_rng(4), 40
    weights = rng.integers(1, 9, (size, size)) * (rng.random((size, size)) < 0.05)
    weights[10:, 9] = 20
    weights[:6] = 0
    weights[0, 1] = weights[1, 0] = weights[9, 0] = 1
    sources, targets = weights.nonzero()
    edges = spark.createDataFrame(
        pa.table(
            {"source": sources, "target": targets, "weight": weights[sources, targets]}
        )
    )
    scores = [
        score
        for _, score in collect_sorted_tuples(
            graphs.pagerank(spark.range(size).toDF("node"), edges, tolerance=5e-4)
        )
    ]

    transition_matrix = weights / np.maximum(weights.sum(axis=1, keepdims=True), 1)
    exact = np.linalg.solve(np.eye(size) - 0.85 * transition_matrix.T, np.ones(size))
    assert scores == pytest.approx(exact / exact.sum(), rel=5e-4)


def test_first_per_key_keeps_whole_rows(spark, rows):
    result = groups.first_per_key(as_frame(spark, rows), ["key"], ["time", "id"])
    assert sorted(records(result), key=lambda row: repr(row["key"])) == [
        group[0] for group in group_by_key(rows)
    ]


def test_small_key_set_filter_handles_special_characters(spark, monkeypatch):
    monkeypatch.setattr(incremental, "MAX_LISTED_KEYS", 100)
    keys = ["plain", "", "it's", "back\\slash", "${spark.app.id}", "line\nbreak", "é😀"]
    batch, history = (
        spark.createDataFrame([(key,) for key in [*keys, *extra_keys]], "key string")
        for extra_keys in ([None], ["x", None])
    )
    assert collect_sorted_tuples(
        incremental.filter_by_batch_keys(batch, history, ["key"])
    ) == sorted((key,) for key in keys)
