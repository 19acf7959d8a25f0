"""Append-only sessionization: emit each session once, on timeout, for consumers that can't handle updates."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, session_window, when
from pyspark.sql.streaming import StreamingQuery

from shoptrail.functions.measures import is_event
from shoptrail.functions.times import to_micros, micros_between
from shoptrail.operators.sessions import activity_slots, merge_intervals
from shoptrail.runtime import new_work_dir
from shoptrail.schemas import (
    LONG,
    PURCHASE,
    SILVER_EVENTS,
    STRING,
    TIMESTAMP,
    build_schema,
)
from shoptrail.settings import SESSION_GAP
from shoptrail.sources.dataset import read_events, session_gap
from shoptrail.sources.tables import Table
from shoptrail.streaming.running import (
    REPLAY_BATCHES,
    TRIGGER_INTERVAL,
    replay_in_batches,
    build_stream_writer,
)
from shoptrail.streaming.sessions import (
    SESSION_SCHEMA,
    SESSION_COUNT_COLUMNS,
    session_count_measures,
)

CLOSED_SESSION_SCHEMA = build_schema(SESSION_SCHEMA, timed_out_at=TIMESTAMP)
REJECTED_EVENT_SCHEMA = build_schema(SILVER_EVENTS, reason=STRING)

_MERGE_BEFORE_SHUFFLE_CONF = (
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition"
)


@dataclass(frozen=True)
class ClosedSessionsJob:
    """Appends each session to a table once no accepted event can extend it; only open sessions are kept in state.

    An event is rejected, with a reason, if it was received more than ``max_lateness`` after its event time
    or its event time is more than ``max_lead`` after it was received. Validating each event on its own timestamps
    makes the result independent of micro-batch boundaries, and prevents one fast client clock from closing all
    sessions. As long as events are processed in arrival order, the watermark never drops an accepted event.
    """

    spark: SparkSession
    root: str
    gap: timedelta = SESSION_GAP
    max_lateness: timedelta = timedelta(hours=2)
    max_lead: timedelta = timedelta(minutes=5)

    def start(
        self, events: DataFrame, interval: timedelta | None = TRIGGER_INTERVAL
    ) -> list[StreamingQuery]:
        """Start or resume the queries that write closed sessions and rejected events."""
        validated = events.withColumn("reason", self._reason())
        outputs = {
            "sessions": self._sessions(validated.filter(col("reason").isNull())),
            "set_aside": validated.filter(col("reason").isNotNull()),
        }
        with _enable_merge_before_shuffle(events.sparkSession):
            return [
                build_stream_writer(
                    df, f"{self.root}/checkpoint/{name}", interval
                ).start(f"{self.root}/{name}", "parquet")
                for name, df in outputs.items()
            ]

    def read(self) -> DataFrame:
        """Return the sessions closed so far."""
        return Table(self.spark, f"{self.root}/sessions", CLOSED_SESSION_SCHEMA).read()

    def read_set_aside(self) -> DataFrame:
        """Return the rejected events, each with its rejection ``reason``."""
        return Table(self.spark, f"{self.root}/set_aside", REJECTED_EVENT_SCHEMA).read()

    def account_for(self, events: DataFrame) -> DataFrame:
        """Reconcile the output with the streamed ``events``, returning session-like rows that count each event once.

        The ``state`` column is ``closed``, the rejection reason of a single event, or ``unreported``. The latter covers
        events in open sessions, and events that arrived so far out of order that their session closed without them.
        """
        closed = self.read().withColumn("state", lit("closed"))
        rejected = self.read_set_aside().select(
            "user_id",
            *(
                col("event_timestamp").alias(name)
                for name in ("started_at", "ended_at")
            ),
            *(
                measure.value.cast(LONG).alias(name)
                for name, measure in session_count_measures().items()
            ),
            col("reason").alias("state"),
        )
        accepted = activity_slots(
            events.filter(self._reason().isNull()), self.gap, **session_count_measures()
        )
        negated_closed = closed.withColumns(
            {name: -col(name) for name in SESSION_COUNT_COLUMNS}
        )
        signed_counts = accepted.select(SESSION_SCHEMA.names).union(
            negated_closed.select(SESSION_SCHEMA.names)
        )
        unreported = merge_intervals(
            signed_counts, ["user_id"], self.gap, SESSION_COUNT_COLUMNS
        ).filter("events > 0")
        not_closed = rejected.unionByName(
            unreported.withColumn("state", lit("unreported"))
        )
        return closed.unionByName(not_closed, allowMissingColumns=True)

    def _reason(self) -> Column:
        lag = micros_between("event_timestamp", "received_at")
        return when(lag > to_micros(self.max_lateness), "too_late").when(
            -lag > to_micros(self.max_lead), "clock_ahead"
        )

    def _sessions(self, accepted: DataFrame) -> DataFrame:
        # The extra second keeps a session open for an event that is exactly on both limits.
        watermark_delay = self.max_lateness + self.max_lead + timedelta(seconds=1)
        return (
            accepted.withWatermark(
                "event_timestamp", f"{to_micros(watermark_delay)} microseconds"
            )
            .groupBy(
                "user_id",
                session_window(
                    "event_timestamp", f"{to_micros(self.gap)} microseconds"
                ),
            )
            .agg(
                F.max("event_timestamp").alias("ended_at"),
                count("*").alias("events"),
                count_if(is_event(PURCHASE)).alias("orders"),
            )
            .withColumns(
                {
                    "started_at": col("session_window.start"),
                    "timed_out_at": col("session_window.end"),
                }
            )
            .select(CLOSED_SESSION_SCHEMA.names)
        )


@contextmanager
def _enable_merge_before_shuffle(spark: SparkSession) -> Iterator[None]:
    """Enable partition-local session merging for queries started in this block, to reduce skew from hot user keys."""
    previous = spark.conf.get(_MERGE_BEFORE_SHUFFLE_CONF)
    spark.conf.set(_MERGE_BEFORE_SHUFFLE_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_MERGE_BEFORE_SHUFFLE_CONF, previous)


def stream_closed_sessions(
    spark: SparkSession, data_dir: str, batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Stream the silver events, and return the closed sessions plus rows for rejected and unreported events."""
    job = ClosedSessionsJob(
        spark, new_work_dir(spark, "closed_sessions"), session_gap(spark, data_dir)
    )
    events = read_events(spark, data_dir)
    for stream in replay_in_batches(events, f"{job.root}/inbox", batches):
        for query in job.start(stream, interval=None):
            query.awaitTermination()
    return job.account_for(events)
