"""Validate ML models against reference implementations or held-out data from after the training period."""

from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, mode

from shoptrail.learning import (
    attribution,
    clicks,
    demand,
    position_bias,
    propensity,
    recommendations,
    segments,
    similarity,
)
from shoptrail.reports.baskets import copurchase_components
from shoptrail.reports.browsing import product_pagerank
from shoptrail.sources.dataset import CUTOFF, read_silver
from tests.builders import (
    SECONDS_PER_DAY,
    event,
    make_df,
    item,
    records,
    collect_sorted_tuples,
)

INTERACTIONS = ("view_item", "begin_checkout", "purchase")


@pytest.fixture(scope="module")
def large_dir(data_root):
    return str(data_root / "sf0.1")


def build_reference_sessions(spark, data_dir):
    """Return each session as an ordered list of events, each with its ``items`` and its set of ``products``."""
    events, items = map(records, read_silver(spark, data_dir))
    items_by_event = defaultdict(list)
    for row in items:
        items_by_event[row["event_id"]].append(row)
    sessions = []
    for row in sorted(
        events, key=itemgetter("user_id", "event_timestamp", "message_id", "event_id")
    ):
        row["items"] = items_by_event[row["event_id"]]
        row["products"] = {item_row["item_id"] for item_row in row["items"]} - {None}
        prev_row = (
            sessions[-1][-1]
            if sessions and sessions[-1][-1]["user_id"] == row["user_id"]
            else None
        )
        if not prev_row or row["event_timestamp"] - prev_row[
            "event_timestamp"
        ] > timedelta(minutes=30):
            sessions.append([])
        sessions[-1].append(row)
    return sessions


@pytest.fixture(scope="module")
def odd_sessions(spark, odd_dir):
    return build_reference_sessions(spark, odd_dir)


@pytest.fixture(scope="module")
def large_sessions(spark, large_dir):
    return build_reference_sessions(spark, large_dir)


def filter_by_event_name(session, *names):
    return [row for row in session if row["event_name"] in names]


def build_reference_impressions(sessions):
    for session in sessions:
        for row, next_row in pairwise([*session, None]):
            clicked_ids = (
                next_row["products"]
                if next_row and next_row["event_name"] == "view_item"
                else ()
            )
            for item_row in (
                row["items"] if row["event_name"] == "view_item_list" else ()
            ):
                if item_row["item_id"] is not None:
                    yield item_row | {
                        "event_timestamp": row["event_timestamp"],
                        "clicked": item_row["item_id"] in clicked_ids,
                    }


def products_by_user(sessions, *, before_cutoff):
    seen = defaultdict(set)
    for row in (
        row
        for session in sessions
        for row in filter_by_event_name(session, *INTERACTIONS)
    ):
        if row["products"] and (row["event_timestamp"] < CUTOFF) == before_cutoff:
            seen[row["user_id"]] |= row["products"]
    return seen


def area_under_curve(labels, probabilities):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (probabilities.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_position_bias_matches_per_impression_em_reference(
    spark, odd_dir, odd_sessions
):
    impressions = [
        (
            ("position", str(row["item_list_index"])),
            ("product", row["item_id"]),
            row["clicked"],
        )
        for row in build_reference_impressions(odd_sessions)
    ]
    estimates = defaultdict(lambda: 0.5)
    for _ in range(10):
        posteriors = defaultdict(list)
        for position, product, clicked in impressions:
            for factor, other in ((position, product), (product, position)):
                no_click_posterior = (
                    estimates[factor]
                    * (1 - estimates[other])
                    / (1 - estimates[factor] * estimates[other])
                )
                posteriors[factor].append(1 if clicked else no_click_posterior)
        estimates = {key: np.mean(values) for key, values in posteriors.items()}
    actual = records(position_bias.position_bias_model(spark, odd_dir))
    assert {
        (row["kind"], row["key_value"]): row["estimate"] for row in actual
    } == pytest.approx(estimates)


def test_removal_effects_match_exact_markov_chain_solution(
    spark, odd_dir, odd_sessions
):
    start, converted, dropped = 0, 1, 2
    transitions = Counter()
    for session in odd_sessions:
        names = [row["event_name"] for row in session]
        end, outcome = (
            (names.index("purchase"), converted)
            if "purchase" in names
            else (None, dropped)
        )
        list_views = filter_by_event_name(session[:end], "view_item_list")
        lists = (
            {item_row["item_list_name"] for item_row in row["items"]} - {None}
            for row in list_views
        )
        transitions.update(
            pairwise(
                [
                    start,
                    *(min(list_names) for list_names in lists if list_names),
                    outcome,
                ]
            )
        )
    states = [
        start,
        converted,
        dropped,
        *{source for source, _ in transitions if source != start},
    ]
    counts = np.array(
        [[transitions[source, target] for target in states] for source in states]
    )

    def solve_conversion(removed_state):
        transition_matrix = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
        transition_matrix[states.index(removed_state)] = 0
        return np.linalg.inv(np.eye(len(states)) - transition_matrix)[start, converted]

    actual = collect_sorted_tuples(
        attribution.compute_removal_effects(*read_silver(spark, odd_dir))
    )
    assert [name for name, *_ in actual] == sorted(states[3:])
    for name, *metrics in actual:
        assert metrics == pytest.approx(
            [
                solve_conversion(dropped),
                solve_conversion(name),
                1 - solve_conversion(name) / solve_conversion(dropped),
            ]
        )


def test_expected_conversions_match_iterative_reference_on_large_chain(spark):
    chance, num_lists = np.random.default_rng(1), 2_000
    paths = [
        [first, *chance.integers(num_lists, size=chance.integers(8)).tolist(), None]
        for first in range(num_lists)
    ]
    counts = Counter(transition for path in paths for transition in pairwise(path))
    rows = [
        (f"{a:04}", None if b is None else f"{b:04}", n, int(b is None and a % 3 == 0))
        for (a, b), n in counts.items()
    ]
    transitions = spark.createDataFrame(
        rows, "source string, target string, steps long, conversions long"
    )
    actual = collect_sorted_tuples(
        attribution.compute_expected_conversions(transitions)
    )
    assert len(actual) == num_lists

    source, target, count, conversions = np.array(
        [(int(a), int(b or num_lists), *rest) for a, b, *rest in rows]
    ).T
    visits = np.bincount(source, count)[source]
    for removed in range(0, num_lists, 41):
        chance = np.zeros(num_lists + 1)
        for _ in range(300):
            chance = np.bincount(
                source, (conversions + count * chance[target]) / visits, num_lists + 1
            )
            chance[removed] = 0
        assert actual[removed][1] == pytest.approx(
            conversions.sum() - chance.sum(), abs=1e-9
        )


def test_pagerank_matches_stationary_distribution(spark, odd_dir, odd_sessions):
    views = [filter_by_event_name(session, "view_item") for session in odd_sessions]
    nodes = sorted(
        {product for session in views for row in session for product in row["products"]}
    )
    transitions = Counter(
        (a, b)
        for session in views
        for row, next_row in pairwise(session)
        for a in row["products"]
        for b in next_row["products"] - {a}
    )
    weights = np.array([[transitions[a, b] for b in nodes] for a in nodes])
    exact = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * weights.T / np.maximum(weights.sum(axis=1), 1),
        np.ones(len(nodes)),
    )
    names, scores, in_weights = zip(
        *collect_sorted_tuples(product_pagerank(spark, odd_dir)), strict=True
    )
    assert (list(names), list(in_weights)) == (nodes, list(weights.sum(axis=0)))
    assert scores == pytest.approx(exact / exact.sum(), rel=1e-3)


def test_copurchase_components_match_sequential_basket_merge(
    spark, large_dir, large_sessions
):
    component_by_product = {}
    for basket in (
        row["products"]
        for session in large_sessions
        for row in filter_by_event_name(session, "purchase")
    ):
        component = basket.union(
            *(component_by_product.get(product, ()) for product in basket)
        )
        component_by_product |= dict.fromkeys(component, component)
    expected = sorted(
        (product, min(component), len(component))
        for product, component in component_by_product.items()
    )
    assert collect_sorted_tuples(copurchase_components(spark, large_dir)) == expected


def test_click_predictions_meet_auc_and_calibration_thresholds(spark, large_dir):
    predictions = clicks.click_prediction(spark, large_dir).toPandas()
    assert area_under_curve(predictions.clicked, predictions.probability) >= 0.65
    assert predictions.probability.mean() == pytest.approx(
        predictions.clicked.mean(), abs=0.015
    )


def test_every_holdout_impression_has_label_and_probability(
    spark, odd_dir, odd_sessions
):
    predictions = clicks.click_prediction(spark, odd_dir).where(
        col("probability").between(0, 1)
    )
    holdout = (
        row
        for row in build_reference_impressions(odd_sessions)
        if row["event_timestamp"] >= CUTOFF
    )
    assert collect_sorted_tuples(predictions, "item_record_id", "clicked") == sorted(
        (row["item_record_id"], row["clicked"]) for row in holdout
    )


def test_purchase_predictions_meet_auc_and_calibration_thresholds(spark, large_dir):
    predictions = propensity.session_purchase_propensity(spark, large_dir).toPandas()
    assert area_under_curve(predictions.converted, predictions.probability) >= 0.63
    assert predictions.probability.mean() == pytest.approx(
        predictions.converted.mean(), abs=0.025
    )


def test_every_holdout_session_has_label_and_probability(spark, odd_dir, odd_sessions):
    predictions = propensity.session_purchase_propensity(spark, odd_dir).where(
        col("probability").between(0, 1)
    )
    expected = [
        (
            session[0]["user_id"],
            session[0]["event_timestamp"],
            bool(filter_by_event_name(session, "purchase")),
        )
        for session in odd_sessions
    ]
    assert collect_sorted_tuples(
        predictions, "user_id", "started_at", "converted"
    ) == sorted(row for row in expected if row[1] >= CUTOFF)


def test_purchase_prediction_uses_first_event_item_features(spark):
    first_events = [event(f"u{i}", i // 40 * 3 * SECONDS_PER_DAY) for i in range(60)]
    purchases = [
        event(f"u{i}", i // 40 * 3 * SECONDS_PER_DAY + 1, "purchase")
        for i in range(1, 60, 2)
    ]
    items = make_df(
        spark,
        "silver_items",
        [item(first, "A", in_stock=i % 2) for i, first in enumerate(first_events)],
    )
    predictions = records(
        propensity.predict_purchases(
            make_df(spark, "silver_events", first_events + purchases), items, CUTOFF
        )
    )
    assert len(predictions) == 20 and all(
        abs(row["probability"] - row["converted"]) < 0.1 for row in predictions
    )


def test_predictions_do_not_leak_future_data(spark, odd_dir):
    events, items = read_silver(spark, odd_dir)
    truncated_events = events.where(col("event_timestamp") < CUTOFF + timedelta(days=2))
    for predict, key_columns in (
        (lambda df: clicks.predict_clicks(df, items, CUTOFF), ["item_record_id"]),
        (
            lambda df: propensity.predict_purchases(df, items, CUTOFF),
            ["user_id", "started_at"],
        ),
    ):
        truncated_scores, full_scores = (
            {
                row[:-1]: row[-1]
                for row in collect_sorted_tuples(
                    predict(df), *key_columns, "probability"
                )
            }
            for df in (truncated_events, events)
        )
        assert 0 < len(truncated_scores) < len(full_scores)
        assert truncated_scores == pytest.approx(
            {key: full_scores[key] for key in truncated_scores}, abs=1e-6
        )


def test_recommendation_hit_rate_beats_popularity_baseline(
    spark, large_dir, large_sessions
):
    train, holdout = (
        products_by_user(large_sessions, before_cutoff=is_train)
        for is_train in (True, False)
    )
    popularity = Counter(product for products in train.values() for product in products)
    popular_products = [product for product, _ in popularity.most_common()]
    actual = collect_sorted_tuples(
        recommendations.product_recommendations(spark, large_dir)
    )
    recommended = {
        user: {row[2] for row in rows}
        for user, rows in groupby(actual, key=lambda row: row[0])
    }
    eval_users = [
        user for user in train if (holdout[user] - train[user]) & popularity.keys()
    ]
    hits = sum(bool(recommended[user] & holdout[user]) for user in eval_users)
    baseline_hits = sum(
        not holdout[user].isdisjoint(
            [product for product in popular_products if product not in train[user]][:10]
        )
        for user in eval_users
    )
    assert hits > max(baseline_hits, 0.3 * len(eval_users))


@pytest.mark.parametrize("slots", [2, 10])
def test_recommendations_fill_slots_with_available_unseen_products(
    spark, odd_dir, odd_sessions, slots
):
    seen = products_by_user(odd_sessions, before_cutoff=True)
    catalog = set().union(*seen.values())
    events, items = read_silver(spark, odd_dir)
    actual = collect_sorted_tuples(
        recommendations.recommend(
            events.where(col("event_timestamp") < CUTOFF), items, slots
        )
    )
    for user, seen_products in seen.items():
        user_rows = [row for row in actual if row[0] == user]
        assert [row[1] for row in user_rows] == list(
            range(1, min(slots, len(catalog - seen_products)) + 1)
        )
        assert len({row[2] for row in user_rows} & (catalog - seen_products)) == len(
            user_rows
        )
        assert all(row[3] >= next_row[3] > 0 for row, next_row in pairwise(user_rows))


def test_similar_products_share_a_category_more_often_than_random(spark, large_dir):
    events, items = read_silver(spark, large_dir)
    categories = dict(
        collect_sorted_tuples(items.groupBy("item_id").agg(mode("item_category")))
    )
    neighbors = similarity.find_related_products(events, items).toPandas()
    random_baseline = (pd.Series(categories).value_counts(normalize=True) ** 2).sum()
    assert (
        neighbors.item_id.map(categories) == neighbors.similar_item_id.map(categories)
    ).mean() > 4 * random_baseline
    assert (neighbors.item_id != neighbors.similar_item_id).all()
    assert neighbors.groupby("item_id").size().eq(10).all()


@pytest.mark.usefixtures("like_a_cluster")
@pytest.mark.parametrize(
    ("products", "directions"), [(5_001, 5_001), (3_001, 400), (1, 1)]
)
def test_nearest_neighbors_match_brute_force_search(spark, products, directions):
    vectors = np.random.default_rng(0).normal(size=(directions, 48))[
        np.arange(products) % directions
    ]
    item_ids = [f"p{i:05}" for i in range(products)]
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    cosines = (unit_vectors @ unit_vectors.T).round(9)
    np.fill_diagonal(cosines, -np.inf)
    nearest = np.argsort(-cosines, axis=1, kind="stable")[:, : min(10, products - 1)]
    expected = {
        (item_ids[i], item_ids[j]): cosines[i, j]
        for i, row in enumerate(nearest)
        for j in row
    }

    embeddings = spark.createDataFrame(
        pa.table({"item_id": item_ids, "vector": list(vectors)})
    )
    actual = collect_sorted_tuples(similarity._find_nearest_neighbors(embeddings, 10))
    assert len(expected.keys() - {row[:2] for row in actual}) == 0
    assert [row[2] for row in actual] == pytest.approx(
        [expected[pair] for pair in sorted(expected)], abs=2e-9
    )


def test_every_viewed_product_gets_full_neighbor_list_without_placeholders(spark):
    views_by_user = {
        "u": ["lamp", "bulb", "(not set)", None, "lamp"],
        "v": ["bulb", "cable"],
        "w": ["alone"],
        "x": ["pot", "pan"],
    }
    views = [
        (event(user, second), product)
        for user, products in views_by_user.items()
        for second, product in enumerate(products)
    ]
    events = make_df(spark, "silver_events", [view for view, _ in views])
    result = similarity.find_related_products(
        events, make_df(spark, "silver_items", [item(*view) for view in views])
    )
    neighbors = {
        product: [row[2::2] for row in rows]
        for product, rows in groupby(collect_sorted_tuples(result), itemgetter(0))
    }
    assert {
        product: len(related) for product, related in neighbors.items()
    } == dict.fromkeys(["alone", "bulb", "cable", "lamp", "pan", "pot"], 5)
    assert neighbors["lamp"][:2] == [("bulb", False), ("cable", False)]
    assert (neighbors["lamp"][-1], neighbors["alone"][0]) == (
        ("alone", True),
        ("bulb", True),
    )


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_segments_converge_with_low_within_cluster_variance(spark, data_root, size):
    users = segments.user_segments(spark, str(data_root / size)).toPandas()
    features = np.log1p(users[["sessions", *segments.STEP_COUNTS]])
    centroids = features.groupby(users.segment).mean()
    distances = ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (distances.argmin(axis=1) == users.segment).mean() >= 0.99
    assert (
        distances.min(axis=1).sum()
        <= 0.3 * ((features - features.mean()) ** 2).to_numpy().sum()
    )


def test_segmentation_handles_fewer_distinct_profiles_than_segments(spark):
    events = make_df(
        spark,
        "silver_events",
        [event("a", 0), event("b", 0), event("c", 0), event("c", 9000, "purchase")],
    )
    assert collect_sorted_tuples(
        segments.assign_segments(segments.build_activity_profiles(events))
    ) == [
        ("a", 1, 0, 1, 0, 0, 0),
        ("b", 1, 0, 1, 0, 0, 0),
        ("c", 2, 0, 1, 0, 1, 1),
    ]


def test_forecast_beats_seasonal_naive_baseline(spark, large_dir):
    result = demand.category_demand_forecast(spark, large_dir).toPandas()
    assert (result.forecast - result.actual).abs().sum() < (
        result.week_before - result.actual
    ).abs().sum()


def test_forecast_learns_weekly_seasonality_and_ignores_outlier_and_future_dates(spark):
    start = date(2024, 2, 19)
    weekly_pattern = [1000, 1000, 1000, 1000, 1500, 2500, 2000]
    rows = [
        ("toys", start + timedelta(days=day), weekly_pattern[day % 7])
        for day in range(-28, 0)
    ]
    rows += [
        ("toys", date(1970, 1, 20), 3),
        ("toys", start, 99_999),
        ("brand new", start, 5),
    ]
    daily_demand = spark.createDataFrame(
        pa.table(list(zip(*rows, strict=True)), ["item_category", "day", "demand"])
    )
    forecast = collect_sorted_tuples(demand.forecast_week(daily_demand, start))
    assert [row[:4] for row in forecast[:2]] == [
        ("toys", start, 99_999, 1000),
        ("toys", start + timedelta(days=1), 0, 1000),
    ]
    assert [row[4] for row in forecast] == pytest.approx(weekly_pattern, rel=0.1)


def test_forecast_is_robust_to_single_day_spike(spark):
    start = date(2024, 2, 19)
    rows = [
        ("toys", start + timedelta(days=day), 1700 if day == -3 else 100)
        for day in range(-35, 0)
    ]
    daily_demand = spark.createDataFrame(
        pa.table(list(zip(*rows, strict=True)), ["item_category", "day", "demand"])
    )
    assert [
        row[4]
        for row in collect_sorted_tuples(demand.forecast_week(daily_demand, start))
    ] == pytest.approx([100] * 7)


def test_forecast_adapts_to_level_shifts(spark):
    start = date(2024, 2, 19)
    rows = [
        ("toys", start + timedelta(days=day), 500 if day >= -10 else 100)
        for day in range(-35, 0)
    ]
    rows += [("sleds", start + timedelta(days=day), 1) for day in range(-35, -10)]
    daily_demand = spark.createDataFrame(
        pa.table(list(zip(*rows, strict=True)), ["item_category", "day", "demand"])
    )
    assert [
        row[4]
        for row in collect_sorted_tuples(demand.forecast_week(daily_demand, start))
    ] == pytest.approx([0] * 7 + [500] * 7)
