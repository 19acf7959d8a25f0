"""Product and user dimensions and their SCD Type 2 histories.

Merges are upserts: they retain every stored row, update the current rows of observed ids, and insert a row for each
observed id without a current one. A stored row may reflect history that is no longer available, so by default it is
only rolled forward. Callers with the full history can *restate* it instead, in which case a late-arriving event can
change the first-seen timestamp or lower the session count.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    collect_list,
    count_if,
    explode,
    first,
    greatest,
    least,
    max_by,
    size,
    struct,
    when,
    zeroifnull,
)

from shoptrail.functions.keys import surrogate_key
from shoptrail.models.silver import item_rows_with_product
from shoptrail.operators.incremental import is_small_input
from shoptrail.operators.ordered import aggregate_partial_runs
from shoptrail.operators.sessions import Measure, first_event, last_event, sessions
from shoptrail.operators.sieve import BloomFilter
from shoptrail.runtime import checkpointed
from shoptrail.schemas import (
    DIM_ITEMS,
    DIM_USERS,
    EVENT_ORDER,
    ITEM_ROW_ORDER,
    PRODUCT_ATTRIBUTES,
)
from shoptrail.settings import SESSION_GAP


def aggregate_product_observations(events: DataFrame, items: DataFrame) -> DataFrame:
    """Return each product's first-seen and last-seen timestamps and the attributes from its latest item row.

    For large inputs, the timestamps are aggregated first, using only ids. Attributes are then shuffled only for events
    at a product's last-seen timestamp.
    """
    time_aggs = F.min("event_timestamp").alias("first_seen_at"), F.max(
        "event_timestamp"
    ).alias("last_seen_at")
    latest_attributes = max_by(
        struct(*PRODUCT_ATTRIBUTES), struct(*ITEM_ROW_ORDER)
    ).alias("latest")
    by_product = item_rows_with_product(events, items).groupBy("item_id")
    if is_small_input(events):
        observations = by_product.agg(*time_aggs, latest_attributes)
    else:
        time_ranges = checkpointed(by_product.agg(*time_aggs))
        last_seen = time_ranges.withColumnRenamed("last_seen_at", "event_timestamp")
        candidate_events = BloomFilter(last_seen, ["event_timestamp"]).passing(events)
        candidate_rows = item_rows_with_product(
            candidate_events, BloomFilter(candidate_events, ["event_id"]).passing(items)
        )
        latest_rows = BloomFilter(last_seen, ["item_id", "event_timestamp"]).passing(
            candidate_rows
        )
        observations = time_ranges.join(
            latest_rows.groupBy("item_id").agg(latest_attributes), "item_id"
        )
    return observations.select("item_id", "first_seen_at", "last_seen_at", "latest.*")


def merge_products(
    stored: DataFrame, sightings: DataFrame, *, restate: bool = False
) -> DataFrame:
    """Upsert the output of ``aggregate_product_observations`` into the product dimension.

    Existing products keep their stored attributes.
    """
    is_new = col("is_new")
    earliest = least("first_seen_at", "seen.first_seen_at")
    updates = {
        **{
            name: when(is_new, col("seen")[name]).otherwise(col(name))
            for name in PRODUCT_ATTRIBUTES
        },
        "first_seen_at": when(is_new | restate, earliest).otherwise(
            col("first_seen_at")
        ),
        "last_seen_at": greatest("last_seen_at", "seen.last_seen_at"),
    }
    return (
        _join_observations(stored, sightings, "item_id", "item_sk")
        .withColumns(updates)
        .select(DIM_ITEMS.names)
    )


def platform_measures() -> dict[str, Measure]:
    """Return the session measures required by ``merge_users``."""
    return {"first": first_event("platform"), "last": last_event("platform")}


def mask_non_boundary_ids(
    events: DataFrame, message_id_col: str = "message_id"
) -> DataFrame:
    """Null out the ids of events that cannot be a user's first or last, since they aren't needed as tiebreakers.

    These ids would otherwise account for most of the data shuffled for ``platform_measures``.
    """
    if is_small_input(events):
        return events
    time_col = "event_timestamp"
    time_ranges = events.groupBy("user_id").agg(
        array(F.min(time_col), F.max(time_col)).alias(time_col)
    )
    flagged = BloomFilter(
        time_ranges.withColumn(time_col, explode(time_col)), ["user_id", time_col]
    ).marked(events, "_at_end")
    needs_tiebreaker = col("_at_end") | col(time_col).isNull()
    masked_ids = {
        name: when(needs_tiebreaker, col(name)) for name in (message_id_col, "event_id")
    }
    return flagged.withColumns(masked_ids).drop("_at_end")


def user_sessions(events: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Sessionize events with ``platform_measures``. Ids break ties only at a user's first and last timestamps."""
    return sessions(mask_non_boundary_ids(events), gap, **platform_measures())


def merge_users(
    stored: DataFrame, visits: DataFrame, *, restate: bool = False
) -> DataFrame:
    """Upsert ``visits``, the output of ``user_sessions`` through each user's latest session, into the user dimension.

    An existing row's session count increases by the sessions that start strictly after its ``last_seen_at``. With
    ``restate``, sessions must be numbered over the user's full history, though unchanged early ones may be omitted.
    """
    # A user has at most one session per gap, so the collected list is bounded by time range rather than event volume.
    users = visits.groupBy("user_id").agg(
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.max("session_number").cast("int").alias("sessions"),
        collect_list("started_at").alias("starts"),
    )
    is_observed = col("seen").isNotNull()
    should_restate = is_observed & (col("is_new") | restate)
    is_earliest = should_restate & ~(
        col("seen.first.event_timestamp") > col("first_seen_at")
    ).eqNullSafe(True)
    new_session_starts = F.filter(
        "seen.starts",
        lambda start: col("last_seen_at").isNull() | (start > col("last_seen_at")),
    )
    incremented_total = zeroifnull("total_sessions") + col("later_sessions")
    updates = {
        "first_platform": when(is_earliest, col("seen.first.platform")),
        "first_seen_at": when(is_earliest, col("seen.first.event_timestamp")),
        "last_platform": when(is_observed, col("seen.last.platform")),
        "last_seen_at": when(
            is_observed, greatest("last_seen_at", "seen.last.event_timestamp")
        ),
        "total_sessions": when(should_restate, col("seen.sessions")).when(
            is_observed, incremented_total
        ),
    }
    merged_cols = {
        name: update.otherwise(col(name)) for name, update in updates.items()
    }
    joined = _join_observations(stored, users, "user_id", "user_sk").withColumn(
        "later_sessions", size(new_session_starts)
    )
    return joined.withColumns(merged_cols).select(DIM_USERS.names)


def product_versions(events: DataFrame, items: DataFrame) -> DataFrame:
    """Build the SCD Type 2 product history, with a new version whenever the name, brand or category changes."""
    return _build_scd2_history(
        item_rows_with_product(events, items),
        "item_id",
        ITEM_ROW_ORDER,
        PRODUCT_ATTRIBUTES,
        "item_rows",
    )


def platform_versions(events: DataFrame) -> DataFrame:
    """Build the SCD Type 2 user history, with a new version whenever the platform changes."""
    return _build_scd2_history(events, "user_id", EVENT_ORDER, ("platform",), "events")


def _build_scd2_history(
    df: DataFrame,
    key: str,
    order_cols: tuple[str, ...],
    tracked_cols: tuple[str, ...],
    count_col: str,
) -> DataFrame:
    """Build an SCD Type 2 history. Reverting to earlier values opens a new version, and zero-length versions are kept."""
    return (
        aggregate_partial_runs(df, [key], order_cols, tracked_cols)
        .groupBy(key, col("run").cast("int").alias("version"), *tracked_cols)
        .agg(
            F.min("first_at").alias("valid_from"),
            F.max("next_at").alias("valid_to"),
            F.max("next_at").isNull().alias("is_current"),
            F.sum("rows").alias(count_col),
        )
    )


def _join_observations(
    stored: DataFrame, observations: DataFrame, natural_key: str, surrogate_key_col: str
) -> DataFrame:
    """Return the stored rows plus a new row, flagged ``is_new``, for each observed id without a current row.

    ``observations`` must have one row per id, which is attached to that id's current rows as the ``seen`` struct.
    """
    incoming = observations.select(
        natural_key, struct(*observations.columns).alias("seen")
    )
    key_window = Window.partitionBy(natural_key)
    is_new = col("seen").isNotNull()
    is_current = col("is_current").eqNullSafe(True)
    # Including the number of expired rows keeps the surrogate key unique when an expired id reappears.
    new_key = surrogate_key(natural_key, count_if(~is_new).over(key_window))
    columns = {
        surrogate_key_col: when(is_new, new_key).otherwise(col(surrogate_key_col)),
        "is_new": is_new,
        "is_current": is_new | col("is_current"),
        "has_current": bool_or(is_current).over(key_window),
        "seen": when(
            is_new | is_current, first("seen", ignorenulls=True).over(key_window)
        ),
    }
    combined = stored.unionByName(incoming, allowMissingColumns=True)
    return combined.withColumns(columns).filter("NOT (is_new AND has_current)")
