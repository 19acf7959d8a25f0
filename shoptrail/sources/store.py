"""Storage for the bronze, silver and gold layers under one root directory, with per-load progress tracking."""

from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass, field
from datetime import UTC, date, datetime, timedelta
from urllib.parse import parse_qsl, urlencode

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64

from shoptrail import schemas
from shoptrail.functions.times import in_date_range, to_micros
from shoptrail.schemas import LAYER_TABLES, TABLES
from shoptrail.settings import LAYERS, SESSION_GAP
from shoptrail.sources import folders
from shoptrail.sources.inbox import filter_by_arrival_date
from shoptrail.sources.tables import (
    INHERITED,
    KeyedTable,
    LoadTable,
    Table,
    empty_table,
    bloom_filter_options,
)

# Spark's default format would truncate timestamps to milliseconds.
_JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"}

# Retain enough snapshots for an in-flight dimension read to finish while a stream writes newer ones.
MAX_RETAINED_SNAPSHOTS = 20


@dataclass(frozen=True)
class Load:
    """A single run of a load job.

    Attributes:
        id: Load ID, used to name the directories that the load appends to.
        time: Audit timestamp for all rows the load writes.
        scope: IDs of the loads whose pending work this run completes, including its own; ``None`` means all.
        on_written: Callback invoked with each table's name after that table is written.
    """

    id: str = field(default_factory=folders.new_stamp)
    time: datetime = field(default_factory=lambda: datetime.now(UTC))
    scope: tuple[str, ...] | None = None
    on_written: Callable[[str], None] = field(default=lambda table_name: None)


def is_store(spark: SparkSession, path: str) -> bool:
    """Return whether a directory is the root of a store."""
    return folders.exists(spark, f"{path}/bronze/deliveries")


class Store:
    """The bronze, silver and gold tables under ``root``. Concurrent writers are not supported.

    ``inherited`` maps table names to data from a legacy system: ``bronze_files``, the silver tables or the
    dimensions. The store acts as a working copy of these tables and never modifies the originals.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        inherited: Mapping[str, DataFrame] | None = None,
    ) -> None:
        self.spark = spark
        self.root = root
        self.inherited = inherited = inherited or {}

        def make_silver_table(name: str, key: str) -> LoadTable:
            return LoadTable(
                spark,
                f"{root}/silver/{name}",
                TABLES[name],
                inherited.get(name),
                bloom_filter_options(key),
            )

        def make_dimension_table(name: str, key: str) -> KeyedTable:
            return KeyedTable(
                spark,
                f"{root}/gold/{name}",
                TABLES[name],
                inherited.get(name),
                MAX_RETAINED_SNAPSHOTS,
                key=key,
            )

        self.bronze_files = inherited.get("bronze_files")
        self.bronze = Table(
            spark,
            f"{root}/bronze/deliveries",
            schemas.LANDED_DELIVERY,
            partition_by=("ingest_date", "load_id"),
            rebalance=False,
            file_format="json",
            options=_JSON_OPTIONS,
        )
        self.quarantine = Table(
            spark,
            f"{root}/bronze/quarantine",
            schemas.QUARANTINE,
            options=bloom_filter_options("source"),
        )
        self.silver_events = make_silver_table("silver_events", "message_id")
        self.silver_items = make_silver_table("silver_items", "event_id")
        self.dim_items = make_dimension_table("dim_items", "item_id")
        self.dim_users = make_dimension_table("dim_users", "user_id")
        self.load_log = Table(spark, f"{root}/load_log", schemas.LOAD_LOG)
        self.repair_log = LoadTable(spark, f"{root}/repair_log", schemas.REPAIR_LOG)

    @property
    def fact_events(self) -> Table:
        """The event fact table of the current edition."""
        return self.facts_of(self.edition)[0]

    @property
    def fact_event_items(self) -> LoadTable:
        """The item fact table of the current edition."""
        return self.facts_of(self.edition)[1]

    @property
    def edition(self) -> str | None:
        """The version of the fact tables written by the latest repair that rebuilt them, if any."""
        return self._noted("edition")

    @property
    def session_gap(self) -> timedelta:
        """The inactivity gap used to build the stored sessions."""
        return timedelta(
            microseconds=int(self._noted("gap_micros") or to_micros(SESSION_GAP))
        )

    @property
    def has_whole_history(self) -> bool:
        """Whether the dimensions derive only from events in this store, and so can be rebuilt from them."""
        return not (
            {"dim_items", "dim_users"} & self.inherited.keys()
            or self._noted("partial_history")
        )

    @property
    def has_sound_tails(self) -> bool:
        """Whether the user dimension reliably records the end of each user's latest stored session."""
        return self.has_whole_history and not self._noted("in_repair")

    def facts_of(self, edition: str | None) -> tuple[Table, LoadTable]:
        """Return the event and item fact tables for an edition."""
        base_dir = (
            f"{self.root}/gold/editions/{edition}" if edition else f"{self.root}/gold"
        )
        events_table = Table(
            self.spark,
            f"{base_dir}/fact_events",
            schemas.FACT_EVENTS,
            partition_by=("event_date",),
        )
        return events_table, LoadTable(
            self.spark, f"{base_dir}/fact_event_items", schemas.FACT_EVENT_ITEMS
        )

    def adopt_gap(self, gap: timedelta | None) -> timedelta:
        """Set the session gap, if given, and return the effective gap. Once facts exist, only a repair can change it."""
        current_gap = self.session_gap
        if gap in (None, current_gap):
            return current_gap
        if not self.fact_events.is_new():
            raise ValueError(
                f"the store's sessions have a gap of {current_gap}; only a repair can change it to {gap}"
            )
        self._note(gap_micros=to_micros(gap))
        return gap

    def begin_repair(self) -> None:
        """Mark a repair as in progress. Facts and dimensions may be inconsistent until it ends."""
        self._note(in_repair=True)

    def end_repair(self, edition: str | None, gap: timedelta) -> None:
        """Atomically switch to the given fact edition and its session gap, and clear the repair flag."""
        self._note(edition=edition or "", gap_micros=to_micros(gap), in_repair="")

    def note_partial_history(self) -> None:
        """Persist a flag telling later runs that the dimensions also cover events outside this store."""
        if not self._noted("partial_history"):
            self._note(partial_history=True)

    def read(self, table_name: str) -> DataFrame:
        """Read a table by name."""
        return getattr(self, table_name).read()

    def keyed_facts(self) -> tuple[DataFrame, DataFrame]:
        """Read the event and item facts, adding a row hash as ``row_key`` to break ties between duplicates."""
        events, items = (
            table.read().withColumn("row_key", xxhash64("*"))
            for table in self.facts_of(self.edition)
        )
        return events, items

    def bronze_between(
        self, start: date | None, end: date | None
    ) -> tuple[DataFrame, DataFrame]:
        """Read the deliveries and single-message files that arrived from ``start`` to ``end``; ``None`` is unbounded."""
        deliveries = self.bronze.read().filter(
            in_date_range(col("ingest_date"), start, end)
        )
        files = (
            empty_table(self.spark, schemas.MESSAGE_FILE)
            if self.bronze_files is None
            else self.bronze_files
        )
        return deliveries, filter_by_arrival_date(files, start, end)

    def own_rows(self, table_name: str) -> int:
        """Count the rows added to a table since it was created or inherited."""
        return self.read(table_name).count() - (
            self.inherited[table_name].count() if table_name in self.inherited else 0
        )

    def create_tables(self, last_layer: str = "gold") -> None:
        """Create missing tables in all layers through ``last_layer``. They read as empty, with their declared schemas."""
        tables_by_layer = {"bronze": ("bronze", "quarantine"), **LAYER_TABLES}
        for layer in LAYERS[: LAYERS.index(last_layer) + 1]:
            for table_name in tables_by_layer[layer]:
                folders.create(self.spark, getattr(self, table_name).path)

    def mark(self, stage: str, *load_ids: str) -> None:
        """Record that loads reached a stage: ``started``, ``silver``, ``entered_gold``, ``gold`` or ``logged``."""
        for load_id in load_ids:
            folders.create(self.spark, f"{self.root}/progress/{stage}/{load_id}")

    def has_reached(self, stage: str, load_id: str) -> bool:
        """Return whether a load has a progress marker for ``stage``."""
        return folders.exists(self.spark, f"{self.root}/progress/{stage}/{load_id}")

    def loads_at(self, stage: str) -> set[str]:
        """Return the IDs of loads with a progress marker for ``stage``."""
        return set(
            folders.list_data_entries(self.spark, f"{self.root}/progress/{stage}")
        )

    def unfinished(self, stage: str) -> tuple[str, ...]:
        """Return the IDs of started or inherited loads that have not yet reached ``stage``."""
        return tuple(
            sorted({INHERITED, *self.loads_at("started")} - self.loads_at(stage))
        )

    def announce_dates(self, load_id: str, dates: Collection[str]) -> None:
        """Record write-ahead markers for the event fact date partitions that a load is about to modify."""
        self.mark(f"dates/{load_id}", *dates)

    def announced_dates(self, load_id: str) -> set[str]:
        """Return the dates of the event fact partitions that a load modified or was about to modify."""
        return self.loads_at(f"dates/{load_id}")

    def _note(self, **settings: object) -> None:
        """Persist settings atomically by encoding them in the name of an empty directory."""
        folders.create(
            self.spark,
            f"{self.root}/settings/{urlencode({'at': folders.new_stamp(), **settings})}",
        )

    def _noted(self, setting_name: str) -> str | None:
        entries = sorted(folders.list_data_entries(self.spark, f"{self.root}/settings"))
        return dict(parse_qsl("&".join(entries), keep_blank_values=True)).get(
            setting_name
        )
