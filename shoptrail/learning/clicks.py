"""Click-through prediction for product list impressions."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, greatest, lit, log

from shoptrail.functions.measures import discount_flag
from shoptrail.learning.logistic import fit_logistic_regression, smoothed_log_rate
from shoptrail.models.journeys import label_impressions
from shoptrail.operators.skew import salted_join
from shoptrail.runtime import staged, stage_with_metrics
from shoptrail.sources.dataset import CUTOFF, read_silver

# Smoothing strength: at this many impressions, the product and global click rates have equal weight.
_PRIOR_IMPRESSIONS = 50

_OUTPUT_COLUMNS = (
    "item_record_id",
    "item_id",
    "event_timestamp",
    "clicked",
    "clicked_at",
    "item_list_index",
    "in_stock",
)


def predict_clicks(events: DataFrame, items: DataFrame, cutoff: datetime) -> DataFrame:
    """Train on events before ``cutoff`` and return the label and click probability of each later impression.

    Features are the list position, the displayed discount and stock status, and the product's training click rate.
    """
    is_training = col("event_timestamp") < cutoff
    # Exclude clicks after the cutoff from training, even if the impression occurred before it.
    clicked_before_cutoff = (col("clicked_at") < cutoff).eqNullSafe(True)
    impressions = label_impressions(events, items).select(
        *_OUTPUT_COLUMNS, discount_flag()
    )
    impressions, totals = stage_with_metrics(
        impressions, shows=count_if(is_training), clicks=count_if(clicked_before_cutoff)
    )
    product_stats = staged(
        impressions.filter(is_training)
        .groupBy("item_id")
        .agg(count("*").alias("shows"), count_if(clicked_before_cutoff).alias("clicks"))
    )
    # Leave-one-out: subtract each training row from its product's counts to prevent label leakage.
    enriched = salted_join(
        impressions, product_stats, ["item_id"], "left", spread_by="item_record_id"
    ).withColumns(
        {
            "shows": col("shows") - is_training.cast("int"),
            "clicks": col("clicks") - clicked_before_cutoff.cast("int"),
        }
    )
    features = _build_features(
        click_rate=(totals["clicks"] + 1) / (totals["shows"] + 2)
    )
    probability = fit_logistic_regression(
        enriched.filter(is_training), features, clicked_before_cutoff
    ).alias("probability")
    return enriched.filter(~is_training).select(
        "item_record_id", "item_id", "clicked", probability
    )


def _build_features(click_rate: float) -> dict[str, Column]:
    position = col("item_list_index")
    return {
        "depth": log(greatest(position, lit(1))),
        "position_unknown": position < 1,
        "sold_out": col("in_stock").eqNullSafe(0),
        "discounted": col("has_discount"),
        "appeal": smoothed_log_rate(
            col("clicks"), col("shows"), click_rate, _PRIOR_IMPRESSIONS
        ),
    }


def click_prediction(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Return predicted and actual clicks for impressions at or after ``cutoff``."""
    return predict_clicks(*read_silver(spark, data_dir), cutoff)
