"""Directory-backed tables with a declared schema.

Parquet has no in-place updates, so a table is modified in one of four ways: appending rows, overwriting whole
partitions, writing a new snapshot alongside the old ones, or writing changed rows as a delta to a snapshot.
"""

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field, replace
from itertools import islice

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit
from pyspark.sql.types import StructType

from shoptrail.operators.incremental import find_new_rows, filter_by_batch_keys
from shoptrail.runtime import DENSE_CODEC, cached
from shoptrail.schemas import DATE, STRING, build_schema
from shoptrail.sources import folders

# Sentinel load ID for a table's inherited rows.
INHERITED = "inherited"
# Compact a keyed table into a new snapshot after this many updates to keep reads cheap.
UPDATES_PER_SNAPSHOT = 64


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame. ``limit(0)`` lets Catalyst detect the empty relation and eliminate joins with it."""
    return spark.createDataFrame([], schema).limit(0)


def bloom_filter_options(key: str) -> dict[str, str]:
    """Return Parquet options for a Bloom filter on ``key``, selective enough to skip row groups for thousands of lookups."""
    return {
        "parquet.bloom.filter.max.bytes": str(4 << 20),
        "parquet.bloom.filter.adaptive.enabled": "true",
        f"parquet.bloom.filter.enabled#{key}": "true",
        f"parquet.bloom.filter.fpp#{key}": "1e-8",
        f"parquet.bloom.filter.candidates.number#{key}": "12",
    }


@dataclass(frozen=True)
class Table:
    """A directory-backed table that supports appends and partition overwrites.

    Attributes:
        rebalance: Shuffle by the partition columns before writing, so small partitions produce one file and
            large ones are split across tasks. Not worth the shuffle if the input is already in partition order.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: Sequence[str] = ()
    rebalance: bool = True
    file_format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    def is_new(self) -> bool:
        """Return whether no data has been written yet."""
        return not folders.has_data(self.spark, self.path)

    def read(self) -> DataFrame:
        """Read the current rows, or return an empty DataFrame if the directory is missing."""
        return self._read([] if self.is_new() else [self.path])

    def partitions(self) -> list[str]:
        """List the values of the first partition column as strings."""
        return sorted(
            name.partition("=")[2]
            for name in folders.list_data_entries(self.spark, self.path)
        )

    def read_partitions(self, **values: Collection) -> DataFrame:
        """Read the partitions matching the given dates or IDs per column, without listing files in other partitions."""
        patterns = {
            name: folders.build_glob_pattern(partition_values)
            for name, partition_values in values.items()
        }
        path_segments = (
            f"{name}={patterns.get(name, '*')}" for name in self.partition_by
        )
        return self._read(
            folders.glob_paths(
                self.spark, "/".join([folders.escape_glob(self.path), *path_segments])
            )
        )

    def append(self, df: DataFrame) -> int:
        """Append ``df`` and return the number of rows written."""
        return self._write(df, "append")

    def append_missing(self, df: DataFrame, key: str) -> int:
        """Idempotently append rows whose key is not yet in the table, and return the number of rows written."""
        return self.append(
            df
            if self.is_new()
            else find_new_rows(filter_by_batch_keys(df, self.read(), [key]), df, [key])
        )

    def replace_partitions(self, df: DataFrame) -> int:
        """Overwrite the partitions present in ``df``, leaving all other partitions untouched.

        A crash can lose these partitions until the call is retried, so ``df`` must not be derived from this table.
        """
        if not self.partition_by:
            raise ValueError(f"{self.path} has no partitions to replace")
        return self._write(df, "overwrite")

    def revise_partitions(self, df: DataFrame, revision: int | str = "") -> None:
        """Overwrite partitions with rows derived from this table. Call ``recover`` before reading those rows.

        The rows are staged first, after which ``recover`` can complete an interrupted overwrite. For a change that
        must not be applied twice, pass a ``revision`` ID that can later be checked with ``has_revision``.
        """
        staging_table = replace(
            self, path=f"{self.path}/_staged/{folders.new_stamp()}_{revision}"
        )
        staging_table.append(df)
        self._apply(staging_table, revision)
        folders.delete_run_folder(self.spark, staging_table.path)

    def recover(self) -> None:
        """Apply any revisions that were interrupted after staging. Only the table's writer may call this."""
        for name in sorted(
            folders.list_data_entries(self.spark, f"{self.path}/_staged")
        ):
            staging_table = replace(self, path=f"{self.path}/_staged/{name}")
            if folders.is_complete(
                self.spark, staging_table.path
            ) and not folders.exists(self.spark, f"{staging_table.path}/_applied"):
                self._apply(staging_table, name.partition("_")[2])

    def has_revision(self, revision: int | str) -> bool:
        """Recover interrupted revisions, then return whether ``revision`` has been applied."""
        self.recover()
        return folders.exists(self.spark, f"{self.path}/_revisions/{revision}")

    def upsert(self, df: DataFrame, keys: Sequence[str]) -> list:
        """Upsert ``df`` on ``keys`` and return the dates of the rewritten partitions.

        The table must be partitioned by one date column, which is never null and never changes for a key.
        """
        self.recover()
        (date_col,) = self.partition_by
        df = df.selectExpr(*self.schema.names)
        with cached(df):
            affected_dates = [
                row[date_col] for row in df.select(date_col).distinct().collect()
            ]
            if affected_dates:
                unchanged_df = find_new_rows(
                    df, self.read_partitions(**{date_col: affected_dates}), keys
                )
                self.revise_partitions(unchanged_df.unionByName(df))
        return affected_dates

    def fold_in(
        self,
        df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        revision: int | str,
    ) -> None:
        """Overwrite the date partitions in ``df`` with ``merge_fn`` of their existing and new rows, once per ``revision``."""
        if self.has_revision(revision):
            return
        (date_col,) = self.partition_by
        with cached(df):
            existing_df = self.read_partitions(
                **{
                    date_col: [
                        value for (value,) in df.select(date_col).distinct().collect()
                    ]
                }
            )
            self.revise_partitions(
                merge_fn(existing_df.select(df.columns).union(df)), revision
            )

    def _apply(self, staging_table: "Table", revision: int | str) -> None:
        replace(self, rebalance=False).replace_partitions(staging_table.read())
        folders.create(self.spark, f"{self.path}/_revisions/{revision}")
        folders.create(self.spark, f"{staging_table.path}/_applied")

    def _read(self, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return empty_table(self.spark, self.schema)
        reader = self.spark.read.options(basePath=self.path, **self.options)
        df = reader.load(
            [folders.escape_glob(path) for path in paths], self.file_format, self.schema
        )
        return df.selectExpr(*self.schema.names)

    def _write(self, df: DataFrame, mode: str) -> int:
        df = df.selectExpr(*self.schema.names)
        if self.partition_by and self.rebalance:
            df = df.hint("rebalance", *self.partition_by)
        observation = Observation()
        writer = df.observe(observation, count("*").alias("rows")).write.partitionBy(
            list(self.partition_by)
        )
        if self.file_format == "parquet" and "compression" not in self.options:
            writer = writer.option("compression", DENSE_CODEC)
        writer.save(
            self.path,
            self.file_format,
            mode,
            partitionOverwriteMode="dynamic",
            **self.options,
        )
        return observation.get["rows"]


def day_partitioned_table(spark: SparkSession, path: str, schema: StructType) -> Table:
    """Return a table suitable for ``upsert``, partitioned by an additional ``day`` date column."""
    return Table(spark, path, build_schema(schema, day=DATE), partition_by=("day",))


@dataclass(frozen=True)
class LoadTable:
    """An append-only table partitioned by load ID, so a load can be read without a full table scan.

    Attributes:
        inherited: External rows that serve as the table's initial contents. They are read in place and never
            modified, which allows a zero-copy clone of a large table.
    """

    spark: SparkSession
    path: str
    schema: StructType
    inherited: DataFrame | None = None
    options: Mapping[str, str] = field(default_factory=dict)

    def is_new(self, load_ids: Collection[str] | None = None) -> bool:
        """Return whether the given loads (all by default) have no written or inherited data."""
        return not self._inherits(load_ids) and not self._written(load_ids)

    def read(self, load_ids: Collection[str] | None = None) -> DataFrame:
        """Read the rows of the given loads (all by default)."""
        if paths := self._written(load_ids):
            df = (
                self.spark.read.schema(self.schema)
                .parquet(*paths)
                .selectExpr(*self.schema.names)
            )
        else:
            df = empty_table(self.spark, self.schema)
        return df.unionByName(self.inherited) if self._inherits(load_ids) else df

    def read_by_load(self, load_ids: Collection[str]) -> DataFrame:
        """Read the rows of the given loads, including the ``load_id`` column."""
        df = self._by_load().read_partitions(load_id=load_ids)
        if self._inherits(load_ids):
            return df.unionByName(self.inherited.withColumn("load_id", lit(INHERITED)))
        return df

    def read_stream(self) -> DataFrame:
        """Stream the rows written to the table, picking up new loads as they arrive."""
        return self.spark.readStream.load(
            folders.escape_glob(self.path),
            "parquet",
            self.schema,
            recursiveFileLookup=True,
        )

    def append(self, load_id: str, df: DataFrame) -> int:
        """Append ``df`` to a load's partition and return the number of rows written."""
        return Table(
            self.spark, self._folder(load_id), self.schema, options=self.options
        ).append(df)

    def replace(self, load_id: str, df: DataFrame) -> int:
        """Overwrite a load's partition, replacing any earlier attempt, and return the number of rows written."""
        return self._by_load().replace_partitions(
            df.withColumn("load_id", lit(load_id))
        )

    def _by_load(self) -> Table:
        schema = build_schema(self.schema, load_id=STRING)
        return Table(
            self.spark,
            self.path,
            schema,
            ("load_id",),
            rebalance=False,
            options=self.options,
        )

    def _folder(self, load_id: str) -> str:
        return f"{self.path}/load_id={load_id}"

    def _written(self, load_ids: Collection[str] | None) -> list[str]:
        paths = [self.path] if load_ids is None else map(self._folder, load_ids)
        return [
            folders.escape_glob(path)
            for path in paths
            if folders.has_data(self.spark, path)
        ]

    def _inherits(self, load_ids: Collection[str] | None) -> bool:
        return self.inherited is not None and (
            load_ids is None or INHERITED in load_ids
        )


@dataclass(frozen=True)
class SnapshotTable:
    """A table that stores each write as a full snapshot in a new timestamped directory.

    Readers see the latest committed snapshot, so a failed write leaves the table unchanged.

    Attributes:
        inherited: External rows that serve as the table's contents until the first snapshot is written.
        keep: Number of snapshots written by this instance to retain; ``None`` retains all. This bounds
            storage growth in streaming jobs. Snapshots from other runs are never deleted.
    """

    spark: SparkSession
    path: str
    schema: StructType
    inherited: DataFrame | None = None
    keep: int | None = None
    _own_snapshots: list[str] = field(default_factory=list, init=False)

    def read(self, back: int = 0) -> DataFrame:
        """Read the committed snapshot ``back`` versions before the latest, falling back to inherited or no rows."""
        return self._read_snapshot(self._stamp(back))

    def write(self, df: DataFrame) -> int:
        """Write ``df`` as a new snapshot and return the number of rows written."""
        snapshot_path = f"{self.path}/{folders.new_stamp()}"
        row_count = self._folder(snapshot_path).append(df)
        self._own_snapshots.append(snapshot_path)
        if self.keep and len(self._own_snapshots) > self.keep:
            folders.delete_run_folder(self.spark, self._own_snapshots.pop(0))
        return row_count

    def _stamp(self, back: int = 0) -> str | None:
        snapshot_ids = folders.list_version_ids(self.spark, self.path)
        committed_ids = (
            snapshot_id
            for snapshot_id in snapshot_ids
            if folders.is_complete(self.spark, f"{self.path}/{snapshot_id}")
        )
        return next(islice(committed_ids, back, None), None)

    def _read_snapshot(self, snapshot_id: str | None) -> DataFrame:
        if snapshot_id:
            return self._folder(f"{self.path}/{snapshot_id}").read()
        return (
            empty_table(self.spark, self.schema)
            if self.inherited is None
            else self.inherited
        )

    def _folder(self, path: str) -> Table:
        return Table(self.spark, path, self.schema)


@dataclass(frozen=True, kw_only=True)
class KeyedTable(SnapshotTable):
    """A merge-on-read snapshot table that supports upserts by key without a full rewrite.

    Each update is a small delta directory attached to the latest snapshot, and becomes visible once its write
    commits. For each ``key``, readers see the rows from the latest update that contains it.
    """

    key: str

    def is_new(self) -> bool:
        """Return whether the table has no written or inherited data."""
        return self.inherited is None and not self._stamp()

    def read(
        self, back: int = 0, narrow: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> DataFrame:
        """Read a snapshot merged with its updates. ``narrow`` can filter by key before versions are compared."""
        snapshot_id = self._stamp(back)
        df = narrow(self._read_snapshot(snapshot_id))
        update_ids = self._updates(snapshot_id)
        if update_ids:
            update_log = Table(
                self.spark,
                self._update_folder(snapshot_id),
                build_schema(self.schema, version=STRING),
                ("version",),
            )
            versioned_df = narrow(
                update_log.read_partitions(version=update_ids)
            ).unionByName(df.withColumn("version", lit("")))
            latest_version = F.max("version").over(Window.partitionBy(self.key))
            df = versioned_df.withColumn("newest", latest_version).filter(
                "version = newest"
            )
        return df.selectExpr(*self.schema.names)

    def update(self, df: DataFrame) -> int:
        """Upsert ``df``, replacing all existing rows for its keys, and return the number of rows upserted."""
        if self.is_new():
            return self.write(df)
        if len(self._updates(self._stamp())) >= UPDATES_PER_SNAPSHOT:
            self.write(self.read())
        return self._folder(
            f"{self._update_folder(self._stamp())}/version={folders.new_stamp()}"
        ).append(df)

    def _updates(self, snapshot_id: str | None) -> list[str]:
        success_markers = folders.glob_paths(
            self.spark,
            f"{folders.escape_glob(self._update_folder(snapshot_id))}/version=*/_SUCCESS",
        )
        return [
            path.removesuffix("/_SUCCESS").rpartition("=")[2]
            for path in success_markers
        ]

    def _update_folder(self, snapshot_id: str | None) -> str:
        return f"{self.path}/updates/{snapshot_id or INHERITED}"

    def _folder(self, path: str) -> Table:
        return Table(
            self.spark, path, self.schema, options=bloom_filter_options(self.key)
        )
