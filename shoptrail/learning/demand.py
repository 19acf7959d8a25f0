"""Seven-day forecast of daily purchases per category."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_add,
    datediff,
    desc,
    explode,
    inline,
    lit,
    median,
    pmod,
    sequence,
    struct,
    when,
    zeroifnull,
)

from shoptrail.functions.measures import sum_counts, is_event
from shoptrail.functions.times import utc_date
from shoptrail.models.silver import item_rows
from shoptrail.runtime import staged
from shoptrail.schemas import PURCHASE
from shoptrail.sources.dataset import read_silver

FORECAST_START = date(2024, 2, 19)

# Exponential decay: an observation's weight halves over this many days.
_HALF_LIFE_DAYS = 6
# Weekday seasonality changes more slowly, and each weekday is observed only once a week.
_WEEKDAY_HALF_LIFE_DAYS = 56


def aggregate_daily_demand(events: DataFrame, items: DataFrame) -> DataFrame:
    """Count purchased item rows per category and UTC day."""
    purchases = item_rows(
        events.filter(is_event(PURCHASE)),
        items.filter(col("item_category").isNotNull()),
    )
    return purchases.groupBy(
        "item_category", utc_date("event_timestamp").alias("day")
    ).agg(count("*").alias("demand"))


def forecast_week(demand: DataFrame, start: date) -> DataFrame:
    """Forecast the seven days from ``start`` using earlier data, alongside actual and prior-week demand.

    The forecast is the category's baseline level times a weekday factor. Both are recency-weighted medians over the
    full history, so they track sustained shifts but are robust to one-off spikes. Weekday factors are pooled across
    categories, since most are too sparse to estimate their own.
    """
    offset = col("offset")
    demand = staged(demand.withColumn("offset", datediff("day", lit(start))))
    factors = _estimate_weekday_factors(demand.filter(offset < 0))
    counts = demand.groupBy("item_category").agg(
        array(
            *(sum_counts(when(offset == day, col("demand"))) for day in range(-7, 7))
        ).alias("fortnight")
    )
    daily_forecasts = (
        struct(
            date_add(lit(start), day).alias("forecast_date"),
            col("fortnight")[day + 7].alias("actual"),
            col("fortnight")[day].alias("week_before"),
            (col("level") * factors[day]).alias("forecast"),
        )
        for day in range(7)
    )
    levels = _estimate_levels(demand.filter(offset < 0), factors)
    return counts.join(levels, "item_category").select(
        "item_category", inline(array(*daily_forecasts))
    )


def _estimate_levels(history: DataFrame, factors: list[float]) -> DataFrame:
    """Estimate each category's median deseasonalized demand. Missing days after its first sale count as zero."""
    deseasonalized = history.withColumns(
        {
            "value": col("demand") / lit(factors)[pmod("offset", 7)],
            "weight": _recency_weight(_HALF_LIFE_DAYS),
        }
    )
    decay = 0.5 ** (1 / _HALF_LIFE_DAYS)
    total_weight = (
        decay
        * (1 - F.min("weight").over(Window.partitionBy("item_category")))
        / (1 - decay)
    )
    medians = _compute_weighted_medians(deseasonalized, "item_category", total_weight)
    return medians.select("item_category", zeroifnull("median").alias("level"))


def _estimate_weekday_factors(history: DataFrame) -> list[float]:
    """For each forecast day, estimate the median ratio of its weekday's demand to the centered 7-day median."""
    daily_totals = history.groupBy("offset").agg(F.sum("demand").alias("demand"))
    window_rows = daily_totals.withColumn("shift", explode(sequence(lit(-3), lit(3))))
    center_demand = F.max(when(col("shift") == 0, col("demand")))
    ratios = (
        window_rows.groupBy((col("offset") + col("shift")).alias("offset"))
        .agg(
            (center_demand / median("demand")).alias("value"), count("*").alias("days")
        )
        .filter("days = 7")
        .withColumns(
            {
                "weekday": pmod("offset", 7),
                "weight": _recency_weight(_WEEKDAY_HALF_LIFE_DAYS),
            }
        )
    )
    factors = dict(
        _compute_weighted_medians(
            ratios, "weekday", F.sum("weight").over(Window.partitionBy("weekday"))
        ).collect()
    )
    return [factors.get(day, 1.0) for day in range(7)]


def _recency_weight(half_life_days: int) -> Column:
    return F.pow(2.0, col("offset") / half_life_days)


def _compute_weighted_medians(
    df: DataFrame, key: str, total_weight: Column
) -> DataFrame:
    """Return the upper weighted median ``value`` per key, or null if weights sum to under half of ``total_weight``."""
    cumulative_weight = F.sum("weight").over(
        Window.partitionBy(key).orderBy(desc("value"))
    )
    candidates = df.withColumn(
        "reached", when(2 * cumulative_weight >= total_weight, col("value"))
    )
    return candidates.groupBy(key).agg(F.max("reached").alias("median"))


def category_demand_forecast(
    spark: SparkSession, data_dir: str, start: date = FORECAST_START
) -> DataFrame:
    """Return forecast and actual purchases per category for the week beginning at ``start``."""
    return forecast_week(aggregate_daily_demand(*read_silver(spark, data_dir)), start)
