"""Streaming medallion pipeline: each micro-batch of deliveries updates bronze, silver and gold."""

import logging
from collections.abc import Callable
from functools import reduce

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from shoptrail.functions.measures import sum_counts
from shoptrail.operators.groups import row_counts
from shoptrail.operators.skew import salted_join
from shoptrail.plans.drills import PlannedStop, stop_after
from shoptrail.plans.exports import LayerExport
from shoptrail.plans.load_log import logged_totals
from shoptrail.plans.medallion import run_layers
from shoptrail.runtime import new_work_dir
from shoptrail.schemas import LAYER_TABLES
from shoptrail.settings import COMPRESSION, DEFAULT_SETTINGS, Settings
from shoptrail.sources import folders
from shoptrail.sources.dataset import read_deliveries, create_working_store
from shoptrail.sources.store import Load, Store
from shoptrail.streaming.running import REPLAY_BATCHES, BatchwiseJob, replay_in_batches

logger = logging.getLogger(__name__)


class LayerStream(BatchwiseJob):
    """Loads a stream of deliveries into a store, up to the target layer.

    Each micro-batch is one load, and is complete only when its last table is written. There is no watermark:
    late events are written to their event-date partition, and the final tables match those of a single batch load.
    If an ``export`` is given, it is synced with the store after each micro-batch.
    """

    def __init__(
        self,
        store: Store,
        settings: Settings = DEFAULT_SETTINGS,
        on_written: Callable[[str], None] = lambda table: None,
        export: LayerExport | None = None,
    ) -> None:
        super().__init__(f"{store.root}/stream")
        self.store = store
        self.settings = settings
        self.on_written = on_written
        self.export = export
        store.create_tables(settings.target_layer)
        self.totals: dict[str, int] = {}
        self._name = self._lasting_name()

    def update(self, batch: DataFrame, batch_id: int) -> None:
        """Run the micro-batch through the layers, reusing the same load id on retries.

        The first micro-batch after startup also processes any backlog that earlier loads left in an upstream layer.
        """
        load_id = f"{self._name}-{batch_id:09d}"
        is_first_batch = not self.totals
        load = Load(
            load_id,
            scope=None if is_first_batch else (load_id,),
            on_written=self.on_written,
        )
        added_counts = run_layers(self.store, batch, load, self.settings)
        if self.export and self.settings.reaches("silver"):
            self.export.follow(self.store, self.settings.target_layer)
        if is_first_batch:
            self.totals = logged_totals(self.store)
        else:
            self.totals |= {
                name: self.totals[name] + count for name, count in added_counts.items()
            }
        logger.info("Totals after micro-batch %d: %s", batch_id, self.totals)

    def _lasting_name(self) -> str:
        """Get or create the load id prefix, stored with the checkpoint so a fresh stream can't reuse earlier load ids."""
        spark = self.store.spark
        name_dir = f"{self.root}/checkpoint/name"
        if not folders.list_version_ids(spark, name_dir):
            folders.create(spark, f"{name_dir}/{folders.new_stamp()}")
        return folders.list_version_ids(spark, name_dir)[0]


def stream_medallion(
    spark: SparkSession, data_dir: str, batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Stream the queue into a new store, and return a per-session summary of the final fact tables."""
    store = create_working_store(spark, data_dir)
    LayerStream(store).replay(read_deliveries(spark, data_dir), batches)
    return (
        store.fact_events.read()
        .join(
            store.fact_event_items.read().groupBy("event_id").count(),
            "event_id",
            "left",
        )
        .groupBy("user_id", "session_id")
        .agg(
            F.min("event_timestamp").alias("started_at"),
            F.max("event_timestamp").alias("ended_at"),
            F.count("*").alias("events"),
            sum_counts("count").alias("item_rows"),
        )
    )


def stream_exports(
    spark: SparkSession,
    data_dir: str,
    batches: int = REPLAY_BATCHES,
    compression: str = COMPRESSION,
) -> DataFrame:
    """Stream the queue into a new store with export enabled, and summarize each session using only the exported tables."""
    export = LayerExport(spark, new_work_dir(spark, "export"), compression)
    LayerStream(create_working_store(spark, data_dir), export=export).replay(
        read_deliveries(spark, data_dir), batches
    )

    session_key = ["event_date", "user_id", "session_id"]
    facts = export.read("fact_events").select("event_id", *session_key)
    count_aliases = {
        "fact_events": "events",
        "silver_events": "silver_event_rows",
        "silver_items": "silver_item_rows",
        "fact_event_items": "item_rows",
    }
    tagged_tables = (
        export.read(name).select("event_id", lit(name).alias("table"))
        for name in count_aliases
    )
    tagged_rows = reduce(DataFrame.union, tagged_tables)
    counts = tagged_rows.groupBy("event_id").agg(
        *(count_if(col("table") == name).alias(name) for name in count_aliases)
    )
    sessions = (
        facts.join(counts, "event_id")
        .groupBy(session_key)
        .agg(*(F.sum(name).alias(count_aliases[name]) for name in count_aliases))
    )

    session_items = (
        export.read("fact_event_items")
        .join(facts, "event_id")
        .select(*session_key, "item_id")
        .distinct()
    )
    matched_items = salted_join(
        session_items,
        export.read("dim_items").filter("is_current"),
        ["item_id"],
        spread_by="session_id",
    )
    summary = sessions.join(
        matched_items.groupBy(session_key).agg(F.count("*").alias("products")),
        session_key,
        "left",
    ).fillna(0)
    users = export.read("dim_users").select("user_id", "total_sessions")
    return summary.join(users, "user_id", "left").select(
        *summary.columns, "total_sessions"
    )


def stream_resume(
    spark: SparkSession, data_dir: str, batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Stream the queue, interrupt one micro-batch between silver and gold, restart, and return each table's row count."""
    store = create_working_store(spark, data_dir)
    job = LayerStream(store)
    for batch_index, stream in enumerate(
        replay_in_batches(
            read_deliveries(spark, data_dir), f"{job.root}/inbox", batches
        )
    ):
        if batch_index == batches // 2:
            _run_until_stopped(
                LayerStream(store, on_written=stop_after("silver_items")), stream
            )
        job.start(stream, interval=None).awaitTermination()
    table_names = (
        "bronze",
        "quarantine",
        *LAYER_TABLES["silver"],
        *LAYER_TABLES["gold"],
    )
    return row_counts({name: store.read(name) for name in table_names})


def _run_until_stopped(job: LayerStream, stream: DataFrame) -> None:
    try:
        job.start(stream, interval=None).awaitTermination()
    except StreamingQueryException as error:
        # The Python exception comes back from the JVM as text only.
        if f"{PlannedStop.__name__}:" not in str(error):
            raise
