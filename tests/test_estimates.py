"""Compare the approximate reports with exact counts."""

import pytest

from shoptrail.functions.times import week_start_date, utc_date
from shoptrail.models.silver import item_rows_with_list
from shoptrail.reports import estimates
from shoptrail.reports.visits import session_summary
from shoptrail.sources.dataset import read_silver
from tests.builders import collect_sorted_tuples


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request, data_root, odd_dir):
    return str(data_root / "sf0.1") if request.param == "sample" else odd_dir


def test_list_reach_is_within_five_percent(spark, data_dir):
    event_date = utc_date("event_timestamp")
    list_items_df = item_rows_with_list(*read_silver(spark, data_dir)).select(
        "item_list_name", "user_id", event_date, week_start_date(event_date)
    )
    users_by_group = {}
    for list_name, user_id, date, week_start in collect_sorted_tuples(list_items_df):
        for period in (("day", date), ("week", week_start), ("all", None)):
            users_by_group.setdefault((list_name, *period), []).append(user_id)
    actual = {
        row[:3]: row[3:]
        for row in collect_sorted_tuples(estimates.approx_list_reach(spark, data_dir))
    }
    assert actual == {
        key: (len(user_ids), pytest.approx(len(set(user_ids)), rel=0.05))
        for key, user_ids in users_by_group.items()
    }


def test_session_percentile_rank_error_is_within_one_percent(spark, data_dir):
    sessions = session_summary(spark, data_dir).toPandas()
    actual = collect_sorted_tuples(estimates.approx_session_quantiles(spark, data_dir))
    assert len(actual) == sessions.platform.nunique() * 8
    for platform, metric, percentile, count, estimate in actual:
        values = sessions[sessions.platform == platform][metric]
        assert count == len(values)
        assert estimate in set(values)
        assert (values <= estimate).mean() * 100 >= percentile - 1
        assert (values < estimate).mean() * 100 <= percentile + 1


def test_heavy_hitters_include_frequent_and_exclude_infrequent_values(spark, data_dir):
    events_df, items_df = read_silver(spark, data_dir)
    actual = collect_sorted_tuples(estimates.approx_heavy_hitters(spark, data_dir))
    for entity_type, values_df in (
        ("product", items_df.select("item_id").dropna()),
        ("user", events_df.select("user_id")),
    ):
        counts = dict(
            collect_sorted_tuples(values_df.groupBy(values_df.columns).count())
        )
        total = sum(counts.values())
        heavy_hitters = {row[1]: row[2:] for row in actual if row[0] == entity_type}
        assert {
            value for value, count in counts.items() if count >= 0.005 * total
        } <= heavy_hitters.keys()
        assert heavy_hitters == {
            value: (pytest.approx(counts[value], abs=0.001 * total), total)
            for value in heavy_hitters
        }
        assert min(counts[value] for value in heavy_hitters) >= 0.004 * total


@pytest.mark.usefixtures("like_a_cluster")
def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    values_df = spark.range(500_000).selectExpr(
        "CASE WHEN id % 200 = 0 THEN 'heavy' WHEN id % 400 = 1 THEN 'light' ELSE string(id) END AS value"
    )
    assert collect_sorted_tuples(estimates.find_heavy_hitters(values_df, "value")) == [
        ("heavy", pytest.approx(2500, abs=500), 500_000)
    ]
