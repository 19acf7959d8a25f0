"""Session purchase propensity, predicted at the session's first event."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    greatest,
    lag,
    lit,
    log1p,
    zeroifnull,
)

from shoptrail.functions.measures import discount_flag, is_event, stock_flag
from shoptrail.learning.logistic import fit_logistic_regression, smoothed_log_rate
from shoptrail.operators.sessions import first_event, sessions, count_measure
from shoptrail.runtime import stage_with_metrics
from shoptrail.schemas import CHECKOUT, FUNNEL, PURCHASE
from shoptrail.settings import SESSION_GAP
from shoptrail.sources.dataset import CUTOFF, read_silver, session_gap

# Smoothing strength: at this many sessions, the user's history and the global rate have equal weight.
_PRIOR_SESSIONS = 6


def predict_purchases(
    events: DataFrame, items: DataFrame, cutoff: datetime, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Train on events before ``cutoff`` and return the label and purchase probability of each later session.

    Features use only the session's first event, that event's items, and the outcomes of the user's earlier sessions.
    """
    user_sessions = sessions(
        events,
        gap,
        first=first_event("event_name"),
        checkouts=count_measure(is_event(CHECKOUT)),
        orders=count_measure(is_event(PURCHASE)),
        known_orders=count_measure(
            is_event(PURCHASE) & (col("event_timestamp") < cutoff)
        ),
    )
    converted = col("orders") > 0
    checked_out = col("checkouts") > 0
    user_window = Window.partitionBy("user_id").orderBy("session_number")
    history_window = user_window.rowsBetween(Window.unboundedPreceding, -1)
    enriched = user_sessions.withColumns(
        {
            "earlier_conversions": count_if(converted).over(history_window),
            "earlier_checkouts": count_if(checked_out).over(history_window),
            "left_a_basket": lag(checked_out & ~converted, default=False).over(
                user_window
            ),
        }
    )
    enriched = enriched.withColumn("event_id", col("first.event_id")).join(
        _aggregate_offers(items), "event_id", "left"
    )

    is_training = col("started_at") < cutoff
    label = col("known_orders") > 0
    enriched, totals = stage_with_metrics(
        enriched, sessions=count_if(is_training), conversions=count_if(label)
    )
    features = _build_features(
        conversion_rate=(totals["conversions"] + 1) / (totals["sessions"] + 2)
    )
    probability = fit_logistic_regression(enriched.filter(is_training), features, label)
    return enriched.filter(~is_training).select(
        "user_id",
        "started_at",
        converted.alias("converted"),
        probability.alias("probability"),
    )


def _aggregate_offers(items: DataFrame) -> DataFrame:
    """Compute each event's item count, mean log price, and fractions of discounted and sold-out items."""
    return items.groupBy("event_id").agg(
        log1p(count("*")).alias("items_shown"),
        avg(log1p(greatest("price", lit(0)))).alias("price_level"),
        avg(discount_flag().cast("int")).alias("discounted"),
        avg((~stock_flag()).cast("int")).alias("sold_out"),
    )


def _build_features(conversion_rate: float) -> dict[str, Column]:
    earlier_sessions = col("session_number") - 1
    return {
        **{f"enters_by_{name}": col("first.event_name") == name for name in FUNNEL},
        **{
            name: smoothed_log_rate(
                col(name), earlier_sessions, conversion_rate, _PRIOR_SESSIONS
            )
            for name in ("earlier_conversions", "earlier_checkouts")
        },
        "left_a_basket": col("left_a_basket"),
        **{
            name: zeroifnull(name)
            for name in ("items_shown", "price_level", "discounted", "sold_out")
        },
    }


def session_purchase_propensity(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Return predicted and actual conversions for sessions starting at or after ``cutoff``."""
    return predict_purchases(
        *read_silver(spark, data_dir), cutoff, session_gap(spark, data_dir)
    )
