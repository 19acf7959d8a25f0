"""Parquet exports for downstream tools: full layers, snapshots and incremental updates."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, lit, zeroifnull

from shoptrail.functions.times import utc_date
from shoptrail.operators.groups import values_to_df
from shoptrail.runtime import checkpointed, new_work_dir, run_together
from shoptrail.schemas import (
    FACT_EVENTS,
    LAYER_TABLES,
    SILVER_EVENTS,
    TABLES,
    STRING,
    build_schema,
)
from shoptrail.settings import COMPRESSION
from shoptrail.sources import folders
from shoptrail.sources.dataset import CUTOFF, read_events, read_layers, split_by_arrival
from shoptrail.sources.store import Store
from shoptrail.sources.tables import SnapshotTable, Table, empty_table

_DATE_PARTITIONED_SCHEMAS = {
    "silver_events": build_schema(SILVER_EVENTS, event_date=STRING),
    "fact_events": FACT_EVENTS,
}


@dataclass(frozen=True)
class LayerExport:
    """Exports tables to ``<root>/<timestamp>/<layer>/<table>``, with the event tables partitioned by date.

    Each export is a complete set of plain Parquet directories. ``write`` creates a new version, isolated from
    earlier ones. ``follow`` incrementally syncs a version with a store.
    """

    spark: SparkSession
    root: str
    compression: str = COMPRESSION

    def write(self, tables: Mapping[str, DataFrame]) -> str:
        """Export silver and gold tables, keyed by name, and return the export directory."""
        version_id = folders.new_stamp()
        jobs = {
            name: partial(
                self._table(version_id, name).append,
                with_event_date(df) if name in _DATE_PARTITIONED_SCHEMAS else df,
            )
            for name, df in tables.items()
        }
        run_together(self.spark, jobs)
        return f"{self.root}/{version_id}"

    def follow(self, store: Store, up_to: str = "gold") -> None:
        """Incrementally export the changes from loads completed since the last call.

        New events and items go to one partition per load, and only the changed date partitions of the event facts
        are rewritten. A changed dimension is overwritten, since plain Parquet readers can't apply updates. Every
        step is idempotent, so the next call completes an interrupted one. A repair of the store starts a new export
        version.
        """
        version_id = self._following(store)
        jobs, progress_markers = {}, []
        for layer in ("silver", "gold")[: 1 + (up_to == "gold")]:
            exported_loads = set(
                folders.list_data_entries(self.spark, self._progress(version_id, layer))
            )
            if pending_loads := store.loads_at(layer) - exported_loads:
                jobs |= self._jobs(
                    store, version_id, layer, pending_loads, is_first=not exported_loads
                )
                progress_markers += [f"{layer}/{load_id}" for load_id in pending_loads]
        run_together(self.spark, jobs)
        for marker in progress_markers:
            folders.create(self.spark, self._progress(version_id, marker))

    def read(self, name: str) -> DataFrame:
        """Read the latest complete export of a table, or return an empty DataFrame if there is none."""
        for version_id in folders.list_version_ids(self.spark, self.root):
            table = self._table(version_id, name)
            has_synced = folders.has_data(
                self.spark, self._progress(version_id, _get_layer(name))
            )
            if has_synced or folders.is_complete(self.spark, table.path):
                return table.read()
        return empty_table(
            self.spark, _DATE_PARTITIONED_SCHEMAS.get(name, TABLES[name])
        )

    def _following(self, store: Store) -> str:
        """Get or create the export version that tracks the current edition of the store's facts."""
        edition_marker = f"edition/{store.edition or 'first'}"
        for version_id in folders.list_version_ids(self.spark, self.root)[:1]:
            if folders.exists(self.spark, self._progress(version_id, edition_marker)):
                return version_id
        folders.create(
            self.spark,
            self._progress(version_id := folders.new_stamp(), edition_marker),
        )
        return version_id

    def _jobs(
        self,
        store: Store,
        version_id: str,
        layer: str,
        load_ids: set[str],
        *,
        is_first: bool,
    ) -> dict[str, Callable]:
        """Build one write job per table in a layer to export the changes from ``load_ids``."""
        jobs = {}
        for name in LAYER_TABLES[layer]:
            source = getattr(store, name)
            target = self._table(version_id, name)
            if name == "fact_events":
                missing_dates = set(source.partitions()) - set(
                    () if is_first else target.partitions()
                )
                df = source.read_partitions(
                    event_date=missing_dates.union(
                        *map(store.announced_dates, load_ids)
                    )
                )
            elif name.startswith("dim_"):
                df = source.read().withColumn("snapshot", lit("latest"))
                target = _with_partition_column(target, "snapshot")
            else:
                df = source.read_by_load(load_ids)
                target = _with_partition_column(target, "load_id")
            jobs[name] = partial(
                target.replace_partitions,
                with_event_date(df) if name == "silver_events" else df,
            )
        return jobs

    def _progress(self, version_id: str, marker: str) -> str:
        return f"{self.root}/{version_id}/_progress/{marker}"

    def _table(self, version_id: str, name: str) -> Table:
        return export_table(
            self.spark,
            f"{self.root}/{version_id}/{_get_layer(name)}/{name}",
            name,
            self.compression,
        )


def _get_layer(name: str) -> str:
    return "silver" if name in LAYER_TABLES["silver"] else "gold"


def _with_partition_column(table: Table, column: str) -> Table:
    """Return a table at the same path with ``column`` as an additional partition column."""
    schema = build_schema(table.schema, **{column: STRING})
    partition_cols = (*table.partition_by, column)
    return replace(
        table,
        schema=schema,
        partition_by=partition_cols,
        rebalance=bool(table.partition_by),
    )


def export_table(
    spark: SparkSession, path: str, name: str, compression: str = COMPRESSION
) -> Table:
    """Return the export ``Table`` at ``path`` for the named table."""
    partition_by = ("event_date",) if name in _DATE_PARTITIONED_SCHEMAS else ()
    return Table(
        spark,
        path,
        _DATE_PARTITIONED_SCHEMAS.get(name, TABLES[name]),
        partition_by,
        options={"compression": compression},
    )


def with_event_date(events: DataFrame) -> DataFrame:
    """Add ``event_date``, the UTC date as ``yyyy-MM-dd``, by which event exports are partitioned."""
    return events.withColumn("event_date", utc_date("event_timestamp").cast(STRING))


def refresh_date_partitions(export: Table, events: DataFrame) -> list[str]:
    """Upsert events into an export, rewriting only the affected date partitions, and return those dates."""
    return export.upsert(with_event_date(events), ["event_id"])


def export_layers(
    spark: SparkSession, data_dir: str, compression: str = COMPRESSION
) -> DataFrame:
    """Export all six tables twice, and count the rows and distinct keys read back per table and date."""
    tables = read_layers(spark, data_dir)
    export = LayerExport(spark, new_work_dir(spark, "export"), compression)
    export.write(tables)
    export.write(tables)

    def read_keys(name: str) -> DataFrame:
        event_date = (
            col("event_date")
            if name in _DATE_PARTITIONED_SCHEMAS
            else lit(None).cast(STRING)
        )
        return export.read(name).select(lit(name), event_date, TABLES[name].names[0])

    exported_keys = reduce(DataFrame.union, map(read_keys, tables)).toDF(
        "table_name", "event_date", "key"
    )
    # Report unpartitioned tables even when they are empty.
    placeholders = values_to_df(
        spark,
        "table_name",
        [name for name in tables if name not in _DATE_PARTITIONED_SCHEMAS],
    )
    return (
        exported_keys.withColumn("is_row", lit(True))
        .unionByName(placeholders, allowMissingColumns=True)
        .groupBy("table_name", "event_date")
        .agg(
            count("is_row").alias("row_count"),
            count_distinct("key").alias("distinct_keys"),
        )
    )


def snapshot_export_read(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Snapshot the silver events as of ``cutoff`` and as of now; return the latest, flagging rows present in both."""
    events = read_events(spark, data_dir)
    snapshots = SnapshotTable(spark, new_work_dir(spark, "snapshots"), SILVER_EVENTS)
    snapshots.write(split_by_arrival(events, cutoff)[0])
    snapshots.write(events)
    previous = snapshots.read(back=1).select("event_id", lit(True).alias("in_previous"))
    return (
        snapshots.read()
        .join(previous, "event_id", "left")
        .fillna({"in_previous": False})
    )


def partition_refresh(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Export the events received before ``cutoff``, upsert the rest, and report the change per date partition."""
    initial_batch, incremental_batch = split_by_arrival(
        read_events(spark, data_dir), cutoff
    )
    export = export_table(spark, new_work_dir(spark, "event_export"), "silver_events")

    def count_rows_by_date(count_col: str) -> DataFrame:
        return export.read().groupBy("event_date").agg(count("*").alias(count_col))

    export.append(with_event_date(initial_batch))
    counts_before = checkpointed(count_rows_by_date("rows_before"))
    rewritten_dates = refresh_date_partitions(export, incremental_batch)
    return (
        count_rows_by_date("rows_after")
        .join(counts_before, "event_date", "left")
        .select(
            col("event_date").cast("date"),
            zeroifnull("rows_before").alias("rows_before"),
            "rows_after",
            col("event_date").isin(rewritten_dates).alias("rewritten"),
        )
    )
