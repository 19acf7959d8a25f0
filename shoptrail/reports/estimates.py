"""Approximate reports built on fixed-size sketches with known error bounds."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    create_map,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import BinaryType

from shoptrail.functions.times import micros_between, week_start_date, utc_date
from shoptrail.models.silver import item_rows_with_list
from shoptrail.operators.sessions import first_event, sessions, count_measure
from shoptrail.runtime import new_work_dir
from shoptrail.schemas import DATE, LONG, STRING, build_schema
from shoptrail.settings import SESSION_GAP
from shoptrail.sources.dataset import read_events, read_silver, session_gap
from shoptrail.sources.tables import Table

REACH_SKETCH = build_schema(
    item_list_name=STRING, event_date=DATE, item_rows=LONG, users=BinaryType()
)

# 2^14 HyperLogLog registers: about 8 KB per sketch and a standard error of 0.8%.
_REGISTER_BITS = 14

PERCENTILES = (50, 90, 95, 99)
_RANK_ACCURACY = 10_000

# A frequent-items sketch of this size has a maximum error of 0.022% of all rows. A 0.45% threshold therefore
# finds every value with at least 0.5% of the rows and none below 0.4%, so at most 250 values can qualify.
_TRACKED_VALUES = 10_000
_HEAVY_HITTER_MIN_SHARE = 0.0045
_MAX_HEAVY_HITTERS = 250
_MERGE_GROUPS = 1_000


def reach_sketches(events: DataFrame, items: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of users per list and day. Sketches from separate loads can be appended."""
    return (
        item_rows_with_list(events, items).groupBy(
            "item_list_name", utc_date("event_timestamp").alias("event_date")
        )
        # Hash the IDs first because the sketch ignores empty strings.
        .agg(
            count("*").alias("item_rows"),
            hll_sketch_agg(xxhash64("user_id"), _REGISTER_BITS).alias("users"),
        )
    )


def reach_by_period(sketches: DataFrame) -> DataFrame:
    """Estimate each list's daily, weekly and overall distinct users by merging the output of ``reach_sketches``."""
    day = col("event_date")
    periods = create_map(
        lit("day"), day, lit("week"), week_start_date(day), lit("all"), lit(None)
    )
    return (
        sketches.select("*", explode(periods).alias("grain", "period_start"))
        .groupBy("item_list_name", "grain", "period_start")
        .agg(
            F.sum("item_rows").alias("item_rows"),
            hll_sketch_estimate(hll_union_agg("users")).alias("users_estimate"),
        )
    )


def session_percentiles(events: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Estimate percentiles of session duration and event count, grouped by the platform of the first event."""
    estimates = percentile_approx(
        "value", [percent / 100 for percent in PERCENTILES], _RANK_ACCURACY
    )
    return (
        sessions(events, gap, first=first_event("platform"), events=count_measure())
        .select(
            "first.platform",
            micros_between("started_at", "ended_at").alias("duration_micros"),
            "events",
        )
        .unpivot("platform", ["duration_micros", "events"], "measure", "value")
        .groupBy("platform", "measure")
        .agg(
            count("*").alias("sessions"),
            map_from_arrays(lit(list(PERCENTILES)), estimates).alias("estimates"),
        )
        .select("*", explode("estimates").alias("percentile", "estimate"))
        .select("platform", "measure", "percentile", "sessions", "estimate")
    )


def find_heavy_hitters(df: DataFrame, column: str) -> DataFrame:
    """Find values that occur in about 0.5% or more of non-null rows, in one pass that shuffles only sketches."""
    sketch_size = lit(_TRACKED_VALUES)
    merged_sketch = call_function("approx_top_k_combine", "sketch", sketch_size)
    frequent_items = call_function(
        "approx_top_k_estimate", merged_sketch, lit(_MAX_HEAVY_HITTERS)
    )
    return (
        df.filter(col(column).isNotNull())
        # Merge in two stages so that no single task receives the sketches of every input partition.
        .groupBy(spark_partition_id() % _MERGE_GROUPS)
        .agg(
            call_function("approx_top_k_accumulate", column, sketch_size).alias(
                "sketch"
            ),
            count("*").alias("rows"),
        )
        # Group by a constant: a global aggregate would also run on empty partitions, where the merge fails.
        .groupBy(lit("all"))
        .agg(frequent_items.alias("frequent"), F.sum("rows").alias("total_rows"))
        .select(inline("frequent").alias("key_value", "rows_estimate"), "total_rows")
        .filter(col("rows_estimate") >= col("total_rows") * _HEAVY_HITTER_MIN_SHARE)
    )


def approx_list_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each list's daily user sketches, and estimate its reach from them."""
    table = Table(spark, new_work_dir(spark, "reach_sketches"), REACH_SKETCH)
    table.append(reach_sketches(*read_silver(spark, data_dir)))
    return reach_by_period(table.read())


def approx_session_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report approximate percentiles of session duration and event count per platform."""
    return session_percentiles(
        read_events(spark, data_dir), gap=session_gap(spark, data_dir)
    )


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the products and users that dominate traffic."""
    events, items = read_silver(spark, data_dir)
    products = find_heavy_hitters(items, "item_id").select(
        lit("product").alias("kind"), "*"
    )
    return products.union(
        find_heavy_hitters(events, "user_id").select(lit("user"), "*")
    )
