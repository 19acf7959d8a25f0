"""Streaming jobs over the raw queue: message deduplication and queue health metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, window

from shoptrail.functions.measures import safe_divide
from shoptrail.functions.times import utc_date
from shoptrail.models import messages
from shoptrail.operators.groups import first_per_key
from shoptrail.operators.incremental import find_new_rows, filter_by_batch_keys
from shoptrail.runtime import new_work_dir
from shoptrail.schemas import LONG, STRING, TIMESTAMP, build_schema
from shoptrail.sources.dataset import read_deliveries, read_events, read_table
from shoptrail.sources.tables import (
    KeyedTable,
    Table,
    bloom_filter_options,
    day_partitioned_table,
)
from shoptrail.streaming.running import REPLAY_BATCHES, BatchwiseJob

FIRST_DELIVERY_SCHEMA = build_schema(
    message_id=STRING, receipt_handle=STRING, received_at=TIMESTAMP, body=STRING
)
_WINDOW_COUNTS_SCHEMA = build_schema(
    window_start=TIMESTAMP,
    deliveries=LONG,
    invalid=LONG,
    redelivered=LONG,
    largest_body=LONG,
)


class DeliveryDeduplicationJob(BatchwiseJob):
    """Appends each message's earliest delivery to ``table``, unless the message is among the ``loaded`` events.

    Deduplicates against the output table and a one-time snapshot of the loaded ids. Unlike a state store, this needs
    no TTL and survives checkpoint loss. Both tables are indexed by ``message_id``, so a small micro-batch
    reads only the row groups that contain one of its messages.
    """

    def __init__(self, root: str, loaded: DataFrame) -> None:
        super().__init__(root)
        self.loaded = loaded
        self.table = Table(
            loaded.sparkSession,
            f"{root}/messages",
            FIRST_DELIVERY_SCHEMA,
            options=bloom_filter_options("message_id"),
        )
        self._loaded_ids = KeyedTable(
            loaded.sparkSession,
            f"{root}/loaded",
            build_schema(message_id=STRING),
            key="message_id",
        )

    def update(self, batch: DataFrame, batch_id: int) -> None:
        """Append the micro-batch's new messages."""
        if self._loaded_ids.is_new():
            self._loaded_ids.write(self.loaded)
        dedup_key = ["message_id"]
        existing_ids = filter_by_batch_keys(
            batch,
            self._loaded_ids.read().union(self.table.read().select(dedup_key)),
            dedup_key,
        )
        first_deliveries = first_per_key(
            batch.select(FIRST_DELIVERY_SCHEMA.names),
            dedup_key,
            ["received_at", "receipt_handle"],
        )
        self.table.append(find_new_rows(existing_ids, first_deliveries, dedup_key))


class QueueHealthJob(BatchwiseJob):
    """Counts invalid message bodies and redeliveries in one-hour windows that slide every 15 minutes.

    Each micro-batch's counts are merged into the stored windows exactly once, so deliveries may arrive in any order.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(root)
        self._table = day_partitioned_table(
            spark, f"{root}/windows", _WINDOW_COUNTS_SCHEMA
        )

    def update(self, batch: DataFrame, batch_id: int) -> None:
        """Add each delivery in the micro-batch to the four sliding windows that contain it."""
        is_redelivery = col("attributes")["ApproximateReceiveCount"].rlike(
            r"^(?!0*1?\z)\d+\z"
        )
        delivery_metrics = messages.decode_deliveries(batch, with_items=False).select(
            window("received_at", "60 minutes", "15 minutes")["start"].alias(
                "window_start"
            ),
            lit(1).alias("deliveries"),
            (~messages.is_valid()).cast(LONG).alias("invalid"),
            is_redelivery.eqNullSafe(True).cast(LONG).alias("redelivered"),
            octet_length("body").cast(LONG).alias("largest_body"),
        )
        self._table.fold_in(
            _aggregate_window_counts(delivery_metrics),
            _aggregate_window_counts,
            batch_id,
        )

    def read(self) -> DataFrame:
        """Return one row of metrics per non-empty window."""
        invalid_share = safe_divide("invalid", "deliveries").alias("invalid_share")
        return self._table.read().select(
            "window_start",
            "deliveries",
            "invalid",
            invalid_share,
            "redelivered",
            "largest_body",
        )


def _aggregate_window_counts(counts: DataFrame) -> DataFrame:
    sum_exprs = (
        F.sum(name).alias(name) for name in ("deliveries", "invalid", "redelivered")
    )
    totals = counts.groupBy("window_start").agg(
        *sum_exprs, F.max("largest_body").alias("largest_body")
    )
    return totals.withColumn("day", utc_date("window_start"))


def stream_dedup(
    spark: SparkSession, data_dir: str, batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Stream the queue, and return the first delivery of each message that is not already in silver."""
    job = DeliveryDeduplicationJob(
        new_work_dir(spark, "first_deliveries"), read_events(spark, data_dir)
    )
    job.replay(read_table(spark, data_dir, "queue_messages"), batches)
    return job.table.read()


def stream_ingest_health(
    spark: SparkSession, data_dir: str, batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Stream the queue, and return its health metrics per one-hour sliding window."""
    job = QueueHealthJob(spark, new_work_dir(spark, "queue_health"))
    job.replay(read_deliveries(spark, data_dir), batches)
    return job.read()
