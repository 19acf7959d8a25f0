"""Helpers for starting and stopping streaming queries, and replaying a stored table as a stream."""

import time
from abc import ABC, abstractmethod
from collections.abc import Iterator
from datetime import timedelta
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import percentile_approx, unix_micros
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

TRIGGER_INTERVAL = timedelta(seconds=5)
REPLAY_BATCHES = 3

# A row group can't be split across tasks, so keep it below Spark's 4 MB minimum file split size.
_INBOX_ROW_GROUP_BYTES = 2 << 20


def build_stream_writer(
    stream: DataFrame, checkpoint: str, interval: timedelta | None
) -> DataStreamWriter:
    """Build a checkpointed stream writer. With no interval, it processes the available data and stops."""
    writer = stream.writeStream.option("checkpointLocation", checkpoint)
    if interval is None:
        return writer.trigger(availableNow=True)
    return writer.trigger(
        processingTime=f"{interval // timedelta(milliseconds=1)} milliseconds"
    )


def stop_after_batch(query: StreamingQuery) -> None:
    """Wait for the in-flight micro-batch to commit, then stop the query."""

    def get_last_batch_id() -> int | None:
        progress = query.lastProgress
        return progress.batchId if progress else None

    initial_batch_id = get_last_batch_id()
    while (
        query.isActive
        and query.status["isTriggerActive"]
        and get_last_batch_id() == initial_batch_id
    ):
        time.sleep(0.05)
    query.stop()


class BatchwiseJob(ABC):
    """Base class for ``foreachBatch`` jobs that store their tables and checkpoint under ``root``.

    Spark retries the uncommitted micro-batch after a failure, so ``update`` must be idempotent.
    """

    def __init__(self, root: str) -> None:
        self.root = root

    @abstractmethod
    def update(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the job's tables."""

    def start(
        self, stream: DataFrame, interval: timedelta | None = TRIGGER_INTERVAL
    ) -> StreamingQuery:
        """Start the job, or resume it from its checkpoint. Empty micro-batches are skipped."""

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            if not batch.isEmpty():
                self.update(batch, batch_id)

        return (
            build_stream_writer(stream, f"{self.root}/checkpoint", interval)
            .foreachBatch(process_batch)
            .start()
        )

    def replay(self, df: DataFrame, batches: int = REPLAY_BATCHES) -> None:
        """Replay a stored table through the job in arrival order."""
        for stream in replay_in_batches(df, f"{self.root}/inbox", batches):
            self.start(stream, interval=None).awaitTermination()


def replay_in_batches(
    df: DataFrame, inbox_dir: str, batches: int = REPLAY_BATCHES
) -> Iterator[DataFrame]:
    """Append ``df`` to ``inbox_dir`` in batches by ``received_at``, yielding a file stream on the directory after each.

    Batches are roughly equal in size and may span many files. Rows with the same ``received_at`` share a batch.
    If the input is stored in arrival order, a batch has only a few files, so small row groups keep them splittable.
    """
    received_micros = unix_micros("received_at")
    quantiles = [index / batches for index in range(batches)]
    lower_bounds = sorted(
        set(
            df.agg(percentile_approx(received_micros, quantiles, accuracy=100)).first()[
                0
            ]
            or ()
        )
    )
    for start, end in pairwise([None, *lower_bounds[1:], None]):
        batch = df if start is None else df.filter(received_micros >= start)
        batch = batch if end is None else batch.filter(received_micros < end)
        batch.write.option("parquet.block.size", _INBOX_ROW_GROUP_BYTES).parquet(
            inbox_dir, mode="append"
        )
        yield df.sparkSession.readStream.schema(df.schema).parquet(inbox_dir)
