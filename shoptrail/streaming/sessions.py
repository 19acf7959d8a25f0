"""Sessions and the user dimension from an event stream, with exact results for arbitrarily late events.

Both jobs store user activity as *session fragments*, one per session and day. An event, late or not, changes
only the fragments of its own day, so a micro-batch reads only the affected day partitions, not the full history.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    sequence,
    timestamp_micros,
    unix_micros,
)

from shoptrail.functions.keys import surrogate_key
from shoptrail.functions.measures import is_event
from shoptrail.functions.times import to_micros, utc_date
from shoptrail.models.dimensions import platform_measures
from shoptrail.operators.incremental import BatchKeys
from shoptrail.operators.sessions import (
    Measure,
    activity_slots,
    merge_intervals,
    count_measure,
)
from shoptrail.runtime import cached, new_work_dir
from shoptrail.schemas import INT, LONG, PURCHASE, STRING, TIMESTAMP, build_schema
from shoptrail.settings import SESSION_GAP
from shoptrail.sources.dataset import read_events, session_gap
from shoptrail.sources.store import MAX_RETAINED_SNAPSHOTS
from shoptrail.sources.tables import KeyedTable, day_partitioned_table
from shoptrail.streaming.running import REPLAY_BATCHES, BatchwiseJob

_SESSION_SPAN_SCHEMA = build_schema(
    user_id=STRING, started_at=TIMESTAMP, ended_at=TIMESTAMP
)
SESSION_SCHEMA = build_schema(_SESSION_SPAN_SCHEMA, events=LONG, orders=LONG)
SESSION_COUNT_COLUMNS = ("events", "orders")
_EVENT_SCHEMA = build_schema(
    event_timestamp=TIMESTAMP, message_id=STRING, event_id=STRING, platform=STRING
)
_USER_SCHEMA = build_schema(
    user_id=STRING, first=_EVENT_SCHEMA, last=_EVENT_SCHEMA, total_sessions=INT
)


def session_count_measures() -> dict[str, Measure]:
    """Return the measures that compute ``SESSION_COUNT_COLUMNS``."""
    return {"events": count_measure(), "orders": count_measure(is_event(PURCHASE))}


class LiveSessionsJob(BatchwiseJob):
    """Maintains all sessions, including open ones. Those spanning midnight are stored per day and merged on read."""

    def __init__(
        self, spark: SparkSession, root: str, gap: timedelta = SESSION_GAP
    ) -> None:
        super().__init__(root)
        self.gap = gap
        self._parts = day_partitioned_table(spark, f"{root}/sessions", SESSION_SCHEMA)

    def update(self, batch: DataFrame, batch_id: int) -> None:
        """Open, extend and merge the sessions of the micro-batch's users."""
        slots = _build_dated_activity_slots(batch, self.gap, **session_count_measures())
        self._parts.fold_in(
            slots,
            lambda df: merge_intervals(
                df, ["user_id", "day"], self.gap, SESSION_COUNT_COLUMNS
            ),
            batch_id,
        )

    def read(self) -> DataFrame:
        """Return the sessions for all events processed so far."""
        return merge_intervals(
            self._parts.read(), ["user_id"], self.gap, SESSION_COUNT_COLUMNS
        )


class UserDimensionJob(BatchwiseJob):
    """Maintains the user dimension incrementally. Each micro-batch upserts only its own users."""

    def __init__(
        self, spark: SparkSession, root: str, gap: timedelta = SESSION_GAP
    ) -> None:
        super().__init__(root)
        self.gap = gap
        self._parts = day_partitioned_table(
            spark, f"{root}/sessions", _SESSION_SPAN_SCHEMA
        )
        storage_schema = build_schema(_USER_SCHEMA, batch_id=LONG)
        self._users = KeyedTable(
            spark,
            f"{root}/dim_users",
            storage_schema,
            keep=MAX_RETAINED_SNAPSHOTS,
            key="user_id",
        )

    def update(self, batch: DataFrame, batch_id: int) -> None:
        """Upsert the micro-batch's users, then store its session fragments."""
        if self._parts.has_revision(batch_id):
            return
        with cached(
            _build_dated_activity_slots(batch, self.gap, **platform_measures())
        ) as slots:
            user_keys = BatchKeys(slots, ["user_id"])
            existing_users = self._users.read(narrow=user_keys.narrow)
            changes = self._changes(slots, user_keys).withColumn(
                "batch_id", lit(None).cast(LONG)
            )
            # Skip rows that already have this batch id: an earlier attempt wrote them but stopped before storing the fragments.
            totals = (
                existing_users.unionByName(changes)
                .groupBy("user_id")
                .agg(*_user_aggregations(), F.max("batch_id").alias("was"))
            )
            pending = totals.filter(~col("was").eqNullSafe(batch_id))
            self._users.update(pending.withColumn("batch_id", lit(batch_id).cast(LONG)))
            spans = slots.select(*_SESSION_SPAN_SCHEMA.names, "day")
            self._parts.fold_in(
                spans,
                lambda df: merge_intervals(df, ["user_id", "day"], self.gap),
                batch_id,
            )

    def read(self) -> DataFrame:
        """Return the user dimension for all events processed so far."""
        return self._users.read().select(
            surrogate_key("user_id", lit(0)).alias("user_sk"),
            "user_id",
            *(
                col(name)["platform"].alias(f"{name}_platform")
                for name in ("first", "last")
            ),
            *(
                col(name)["event_timestamp"].alias(f"{name}_seen_at")
                for name in ("first", "last")
            ),
            "total_sessions",
            lit(True).alias("is_current"),
        )

    def _changes(self, slots: DataFrame, user_keys: BatchKeys) -> DataFrame:
        """Return delta rows to aggregate into the user totals.

        These hold each slot's first and last event, plus -1 per nearby session before the batch and +1 per session after it.
        """
        date_range = sequence(
            _date_after("started_at", -2 * self.gap), _date_after("ended_at", self.gap)
        )
        days = [
            day for (day,) in slots.select(explode(date_range)).distinct().collect()
        ]
        stored_spans = user_keys.narrow(self._parts.read_partitions(day=days)).select(
            _SESSION_SPAN_SCHEMA.names
        )
        signed_spans = stored_spans.withColumn("total_sessions", explode(lit([-1, 1])))
        all_spans = signed_spans.union(
            slots.select(*_SESSION_SPAN_SCHEMA.names, lit(1))
        )
        session_deltas = merge_intervals(
            all_spans, ["user_id", "total_sessions"], self.gap
        ).select("user_id", "total_sessions")
        return slots.select("user_id", "first", "last").unionByName(
            session_deltas, allowMissingColumns=True
        )


def _build_dated_activity_slots(
    events: DataFrame, gap: timedelta, /, **measures: Measure
) -> DataFrame:
    return (
        activity_slots(events, gap, **measures)
        .drop("slot")
        .withColumn("day", utc_date("started_at"))
    )


def _date_after(timestamp_column: str, offset: timedelta) -> Column:
    return utc_date(timestamp_micros(unix_micros(timestamp_column) + to_micros(offset)))


def _user_aggregations() -> list[Column]:
    total_sessions = F.sum("total_sessions").cast(INT).alias("total_sessions")
    return [F.min("first").alias("first"), F.max("last").alias("last"), total_sessions]


def stream_sessions(
    spark: SparkSession, data_dir: str, batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Stream the silver events, and return the final session table."""
    job = LiveSessionsJob(
        spark, new_work_dir(spark, "live_sessions"), session_gap(spark, data_dir)
    )
    job.replay(
        read_events(spark, data_dir).select(
            "user_id", "event_timestamp", "event_name", "received_at"
        ),
        batches,
    )
    return job.read()


def stream_dim_users(
    spark: SparkSession, data_dir: str, batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Stream the silver events into an empty user dimension, and return it."""
    job = UserDimensionJob(
        spark, new_work_dir(spark, "live_users"), session_gap(spark, data_dir)
    )
    job.replay(read_events(spark, data_dir), batches)
    return job.read()
