"""Separate product appeal from position bias in list clicks.

In the position-based click model, the click probability is the position's examination probability times the
product's appeal (attractiveness). Both are fitted by expectation maximization (EM).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    try_divide,
    zeroifnull,
)

from shoptrail.models.journeys import label_impressions
from shoptrail.operators.skew import find_hot_keys, salted_join
from shoptrail.runtime import staged
from shoptrail.sources.dataset import read_silver

ITERATIONS = 10
_INITIAL_ESTIMATE = 0.5


def fit_position_model(
    impressions: DataFrame, iterations: int = ITERATIONS
) -> DataFrame:
    """Estimate examination per position and appeal per product from the output of ``label_impressions``.

    Impressions with the same product and position contribute identically, so EM runs on aggregated counts.
    """
    group_cols = [
        col("item_list_index").cast("string").alias("position"),
        col("item_id").alias("product"),
    ]
    count_exprs = [count("*").alias("impressions"), count_if("clicked").alias("clicks")]
    pair_counts = staged(impressions.groupBy(group_cols).agg(*count_exprs))
    hot_positions = find_hot_keys(pair_counts, ["position"])
    estimates = _run_em_step(
        pair_counts.withColumns(
            dict.fromkeys(("examination", "appeal"), lit(_INITIAL_ESTIMATE))
        )
    )
    for _ in range(iterations - 1):
        estimates = staged(estimates)
        examination = _select_estimates(estimates, "position", "examination")
        appeal = _select_estimates(estimates, "product", "appeal")
        with_examination = salted_join(
            pair_counts,
            examination,
            ["position"],
            spread_by="product",
            hot=hot_positions,
        )
        estimates = _run_em_step(with_examination.join(appeal, "product"))
    return estimates


def _select_estimates(estimates: DataFrame, kind: str, output_col: str) -> DataFrame:
    return estimates.filter(col("kind") == kind).select(
        col("key_value").alias(kind), col("estimate").alias(output_col)
    )


def _run_em_step(pair_counts: DataFrame) -> DataFrame:
    """Run one EM iteration, updating position and product estimates in a single aggregation."""

    def posterior_given_no_click(kind: str, target_col: str, other_col: str) -> Column:
        posterior = try_divide(
            col(target_col) * (1 - col(other_col)), 1 - col(target_col) * col(other_col)
        )
        return struct(
            lit(kind).alias("kind"),
            col(kind).alias("key_value"),
            zeroifnull(posterior).alias("chance"),
        )

    posteriors = array(
        posterior_given_no_click("position", "examination", "appeal"),
        posterior_given_no_click("product", "appeal", "examination"),
    )
    expected_count = col("clicks") + (col("impressions") - col("clicks")) * col(
        "chance"
    )
    return (
        pair_counts.select("impressions", "clicks", inline(posteriors))
        .groupBy("kind", "key_value")
        .agg(
            F.sum("impressions").alias("impressions"),
            F.sum("clicks").alias("clicks"),
            (F.sum(expected_count) / F.sum("impressions")).alias("estimate"),
        )
    )


def position_bias_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each list position's examination probability and each product's click probability once examined."""
    return fit_position_model(label_impressions(*read_silver(spark, data_dir)))
