"""Markov chain attribution of conversions to item lists, based on removal effects.

Each session is a path from a start state, through the lists viewed before its first purchase, to a converted or
lost state. A list's removal effect is the share of conversions lost if every path entering that list drops off.
"""

import math
from collections.abc import Callable
from datetime import timedelta

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    lit,
    sequence,
    struct,
    when,
)

from shoptrail.functions.measures import is_event, safe_divide
from shoptrail.models.silver import item_rows_with_list
from shoptrail.operators.ordered import with_next
from shoptrail.operators.sessions import (
    SESSION_KEY,
    SLOT_KEY,
    Measure,
    session_slots,
    with_slot,
)
from shoptrail.operators.skew import find_hot_keys, salted_join
from shoptrail.runtime import staged, stage_with_metrics, distribute_package
from shoptrail.schemas import EVENT_ORDER, LIST_VIEW, PURCHASE
from shoptrail.settings import SESSION_GAP
from shoptrail.sources.dataset import read_silver, session_gap

_LISTS_PER_TASK = 100
_NEGLIGIBLE_EFFECT = 1e-9
_NEGLIGIBLE_MASS = 1e-12
# The solver's relative residual tolerance, and the number of search directions it keeps before restarting.
_TOLERANCE = 1e-14
_MAX_SEARCH_DIRECTIONS = 200


def compute_removal_effects(
    events: DataFrame, items: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """For each list on any path, compute the conversion rate with and without it, and the relative drop."""
    first_purchase = Measure(F.min, when(is_event(PURCHASE), struct(*EVENT_ORDER)))
    session_window = Window.partitionBy(SESSION_KEY)
    slots = session_slots(events, gap, purchase=first_purchase).withColumns(
        {
            "purchase": F.min("purchase").over(session_window),
            "opens": col("slot") == F.min("slot").over(session_window),
        }
    )
    is_first_slot = col("opens")
    slots, totals = stage_with_metrics(
        slots,
        sessions=count_if(is_first_slot),
        converted=count_if(is_first_slot & col("purchase").isNotNull()),
    )
    list_conversions = compute_expected_conversions(
        staged(_count_list_transitions(events, items, slots, gap))
    )
    # A chain fitted to complete paths reproduces the observed conversion rate exactly.
    converted = lit(totals["converted"])
    sessions = lit(totals["sessions"])
    is_on_every_path = col("conversions") > converted * (1 - _NEGLIGIBLE_MASS)
    lost_conversions = when(is_on_every_path, converted).otherwise(col("conversions"))
    effect = safe_divide(lost_conversions, converted)
    return list_conversions.select(
        "item_list_name",
        safe_divide(converted, sessions).alias("base_conversion"),
        safe_divide(converted - lost_conversions, sessions).alias("conversion_without"),
        when(effect < _NEGLIGIBLE_EFFECT, 0.0)
        .otherwise(effect)
        .alias("removal_effect"),
    )


def _count_list_transitions(
    events: DataFrame, items: DataFrame, slots: DataFrame, gap: timedelta
) -> DataFrame:
    """Count the transitions between consecutive list views as ``steps``.

    A null target marks the end of a path, and ``conversions`` counts the paths that end in a purchase.
    """
    list_views = (
        item_rows_with_list(events.filter(is_event(LIST_VIEW)), items)
        .groupBy("user_id", *EVENT_ORDER)
        .agg(F.min("item_list_name").alias("source"))
    )
    # Detect hot keys on the events; using list_views would join events and items a second time.
    hot_keys = find_hot_keys(
        with_slot(events.filter(is_event(LIST_VIEW)), gap), SLOT_KEY
    )
    touchpoints = (
        salted_join(
            with_slot(list_views, gap),
            slots,
            SLOT_KEY,
            spread_by="event_id",
            hot=hot_keys,
        )
        .filter(col("purchase").isNull() | (struct(*EVENT_ORDER) < col("purchase")))
        .withColumn("converts", col("purchase").isNotNull())
    )
    return (
        with_next(touchpoints, SESSION_KEY, EVENT_ORDER, ["source"])
        .groupBy("source", col("next.source").alias("target"))
        .agg(
            count("*").alias("steps"),
            count_if(col("next").isNull() & col("converts")).alias("conversions"),
        )
    )


def compute_expected_conversions(transitions: DataFrame) -> DataFrame:
    """Compute the expected ``conversions`` of the paths through each list from the transition counts.

    The counts table doesn't grow with traffic, so each task gets a copy and solves the sparse chain for a block of lists.
    """
    distribute_package(transitions.sparkSession)
    num_blocks = max(
        math.ceil(transitions.select("source").distinct().count() / _LISTS_PER_TASK), 1
    )
    replicated = transitions.withColumn(
        "block", explode(sequence(lit(0), lit(num_blocks - 1)))
    ).repartition(num_blocks, "block")
    schema = "item_list_name string, conversions double"
    return replicated.groupBy("block").applyInArrow(
        lambda counts: _solve_block(counts, num_blocks), schema
    )


def _solve_block(counts: pa.Table, num_blocks: int) -> pa.Table:
    """Solve for the expected conversions through each list in one block.

    The number of paths reaching a list is its total visits divided by the expected visits per path that reaches it.
    Normalizing transition counts by the square roots of source and target visits makes the system positive definite.
    """
    list_names = counts["source"].unique().sort()
    source, target = (
        pc.index_in(counts[column], list_names).fill_null(-1).to_numpy()
        for column in ("source", "target")
    )
    transitions, conversions = counts["steps"].to_numpy(), np.bincount(
        source, counts["conversions"].to_numpy()
    )
    sqrt_visits = np.sqrt(np.bincount(source, transitions))
    source, transitions, target = (
        column[target >= 0] for column in (source, transitions, target)
    )
    weights = transitions / sqrt_visits[source] / sqrt_visits[target]

    def matvec(vector: np.ndarray) -> np.ndarray:
        return vector - np.bincount(source, weights * vector[target], len(list_names))

    list_indices = np.arange(counts["block"][0].as_py(), len(list_names), num_blocks)
    visits_per_path = [
        _solve_gcr(matvec, np.eye(1, len(list_names), index)[0])[index]
        for index in list_indices
    ]
    converting_visits = sqrt_visits * _solve_gcr(matvec, conversions / sqrt_visits)
    return pa.table(
        {
            "item_list_name": list_names.take(list_indices),
            "conversions": converting_visits[list_indices] / visits_per_path,
        }
    )


def _solve_gcr(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray
) -> np.ndarray:
    """Solve the positive definite system ``matvec(x) = rhs`` with the generalized conjugate residual (GCR) method."""
    solution = np.zeros(len(rhs))
    residual = rhs
    directions = []
    while np.linalg.norm(residual) > _TOLERANCE * np.linalg.norm(rhs):
        direction, image = residual, matvec(residual)
        for prev_direction, prev_image in directions:
            projection = image @ prev_image
            direction = direction - projection * prev_direction
            image = image - projection * prev_image
        direction = direction / np.linalg.norm(image)
        image = image / np.linalg.norm(image)
        step_size = residual @ image
        solution = solution + step_size * direction
        residual = residual - step_size * image
        directions = (
            [*directions, (direction, image)]
            if len(directions) < _MAX_SEARCH_DIRECTIONS
            else []
        )
    return solution


def markov_list_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how much the conversion rate would drop if each list were removed."""
    return compute_removal_effects(
        *read_silver(spark, data_dir), session_gap(spark, data_dir)
    )
