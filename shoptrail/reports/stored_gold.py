"""Reports that read only the stored fact tables and use their existing session IDs."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    lit,
    struct,
)

from shoptrail.functions.measures import (
    sum_counts,
    ctr,
    is_event,
    safe_divide,
    step_counts,
)
from shoptrail.models.facts import listed_items
from shoptrail.operators.groups import first_per_key, values_to_df
from shoptrail.operators.skew import salted_join
from shoptrail.reports.traffic import totals_by_event_name
from shoptrail.runtime import staged
from shoptrail.schemas import PURCHASE
from shoptrail.sources.dataset import read_stored_facts

_SESSION_KEY = ["user_id", "session_id"]
_COUNT_COLUMNS = ("interactions", "impressions", "views", "purchases")


@dataclass(frozen=True)
class StoredGold:
    """Stored event and item facts. Sessions are keyed by user and non-null ``session_id``, ignoring inactivity gaps."""

    events: DataFrame
    items: DataFrame

    @classmethod
    def without_repeats(cls, events: DataFrame, items: DataFrame) -> "StoredGold":
        """Deduplicate both fact tables by ID, keeping the row with the smallest ``row_key``."""
        return cls(
            first_per_key(events, ["event_id"], ["row_key"]),
            first_per_key(items, ["event_item_id"], ["row_key"]),
        )

    def engagement_view(self) -> DataFrame:
        """Return the analyst-facing view of listed items with their event's timestamp, user and session."""
        return listed_items(self.events, self.items)

    def event_summary(self) -> DataFrame:
        """Return event, user and session counts and the time range for each event name."""
        return totals_by_event_name(self.events)

    def scorecard(self) -> DataFrame:
        """Compute CTR, bounce and conversion rates by ``kind`` (list, product or ``all``) and ``key_value``.

        Lists and products count sessions with a matching item row. ``all`` also counts sessions without items.
        """
        events = staged(self.events.select("event_id", "event_name", *_SESSION_KEY))
        session_flags = (count("*") == 1).alias("bounced"), (
            count_if(is_event(PURCHASE)) > 0
        ).alias("bought")
        sessions = (
            events.filter(isnotnull("session_id"))
            .groupBy(_SESSION_KEY)
            .agg(*session_flags)
        )

        grouping_keys = array(
            _grouping_key("list", col("item_list_name")),
            _grouping_key("product", col("item_id")),
            _grouping_key("all"),
        )
        per_session = staged(
            self.items.join(events, "event_id")
            .select("event_name", *_SESSION_KEY, inline(grouping_keys))
            .filter("key_value IS NOT NULL OR kind = 'all'")
            .groupBy("kind", "key_value", *_SESSION_KEY)
            .agg(count("*").alias("interactions"), *step_counts(*_COUNT_COLUMNS[1:]))
        )
        combined = salted_join(
            per_session.filter("kind != 'all'"),
            sessions,
            _SESSION_KEY,
            "left",
            spread_by="key_value",
        )
        total_placeholder = values_to_df(events.sparkSession, "kind", ["all"])
        for df in (
            per_session.filter("kind = 'all'"),
            sessions.withColumn("kind", lit("all")),
            total_placeholder,
        ):
            combined = combined.unionByName(df, allowMissingColumns=True)
        totals = combined.groupBy("kind", "key_value").agg(
            *(sum_counts(name).alias(name) for name in _COUNT_COLUMNS),
            count("bounced").alias("sessions"),
            safe_divide(count_if("bounced"), count("bounced")).alias("bounce_rate"),
            safe_divide(count_if("bought"), count("bounced")).alias("conversion_rate"),
        )
        return totals.select(
            "kind",
            "key_value",
            *_COUNT_COLUMNS,
            ctr(),
            "sessions",
            "bounce_rate",
            "conversion_rate",
        )


def _grouping_key(kind: str, value: Column | None = None) -> Column:
    return struct(lit(kind).alias("kind"), lit(value).cast("string").alias("key_value"))


def stored_gold_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report click-through, bounce and conversion rates per list, per product and overall from the stored facts."""
    events, items = read_stored_facts(spark, data_dir)
    events = events.select("row_key", "event_id", "event_name", *_SESSION_KEY)
    items = items.select(
        "row_key", "event_item_id", "event_id", "item_id", "item_list_name"
    )
    return StoredGold.without_repeats(events, items).scorecard()
