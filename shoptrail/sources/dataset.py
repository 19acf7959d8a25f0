"""Readers for the input data directory of a query.

The directory contains one Parquet file or directory per table, named ``<table>.parquet``. A store root is also
accepted, in which case its bronze deliveries provide both the queue messages and the single-message files.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shoptrail.models.facts import build_event_facts, build_item_facts
from shoptrail.models.messages import to_message_files
from shoptrail.runtime import checkpointed, new_work_dir
from shoptrail.schemas import LAYER_TABLES, TABLES
from shoptrail.settings import SESSION_GAP
from shoptrail.sources import folders
from shoptrail.sources.store import Store, is_store
from shoptrail.sources.tables import empty_table

# Default timestamp for splitting a dataset by time: into two loads for the incremental jobs,
# or into training and evaluation sets for the ML models.
CUTOFF = datetime(2024, 2, 12, tzinfo=UTC)

_ROW_GROUP_BYTES = 128 << 20


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from the data directory with its declared schema."""
    if not is_store(spark, data_dir):
        return spark.read.schema(TABLES[table_name]).parquet(
            _table_path(data_dir, table_name)
        )
    if table_name == "bronze_files":
        return to_message_files(Store(spark, data_dir).bronze.read())
    return (
        Store(spark, data_dir)
        .read("bronze" if table_name == "queue_messages" else table_name)
        .selectExpr(*TABLES[table_name].names)
    )


def read_optional_table(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    """Read a table, or return an empty DataFrame if it doesn't exist yet. The data directory must exist."""
    if folders.exists(spark, _table_path(data_dir, table_name)) or is_store(
        spark, data_dir
    ):
        return read_table(spark, data_dir, table_name)
    if not folders.exists(spark, data_dir):
        raise FileNotFoundError(f"no such data folder: {data_dir}")
    return empty_table(spark, TABLES[table_name])


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the silver events table."""
    return read_table(spark, data_dir, "silver_events")


def read_silver(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the silver events and silver items tables."""
    return read_events(spark, data_dir), read_table(spark, data_dir, "silver_items")


def read_layers(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the silver and dimension tables, build the facts from silver, and return all six tables by name."""
    tables = {
        name: read_table(spark, data_dir, name)
        for name in (*LAYER_TABLES["silver"], "dim_items", "dim_users")
    }
    event_facts = checkpointed(
        build_event_facts(
            tables["silver_events"], datetime.now(UTC), session_gap(spark, data_dir)
        )
    )
    return tables | {
        "fact_events": event_facts,
        "fact_event_items": build_item_facts(tables["silver_items"], event_facts),
    }


def has_facts(spark: SparkSession, data_dir: str) -> bool:
    """Return whether the directory is a store with event facts in its gold layer."""
    return is_store(spark, data_dir) and not Store(spark, data_dir).fact_events.is_new()


def read_stored_facts(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read event and item facts from a store or the ``old_fact_*`` tables, with a ``row_key`` to order duplicates."""
    if is_store(spark, data_dir):
        return Store(spark, data_dir).keyed_facts()
    return read_table(spark, data_dir, "old_fact_events"), read_table(
        spark, data_dir, "old_fact_event_items"
    )


def session_gap(spark: SparkSession, data_dir: str) -> timedelta:
    """Return the session gap for reports. A store's gap overrides the default so that reports match its facts."""
    return (
        Store(spark, data_dir).session_gap if is_store(spark, data_dir) else SESSION_GAP
    )


def read_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the queued deliveries."""
    return _read_repartitioned(spark, data_dir, "queue_messages")


def read_bronze_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the bronze single-message files as ``file_path`` and ``file_content``."""
    return _read_repartitioned(spark, data_dir, "bronze_files")


def create_working_store(
    spark: SparkSession, data_dir: str, *table_names: str
) -> Store:
    """Create a store in the shared work directory that inherits the named tables from the data directory."""
    inherited_tables = {
        name: (
            read_bronze_files(spark, data_dir)
            if name == "bronze_files"
            else read_table(spark, data_dir, name)
        )
        for name in table_names
    }
    store = Store(spark, new_work_dir(spark, "store"), inherited_tables)
    store.adopt_gap(session_gap(spark, data_dir))
    return store


def split_by_arrival(
    events: DataFrame, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    """Split events into those received before ``cutoff`` and those received at or after it."""
    is_before_cutoff = col("received_at") < cutoff
    return events.filter(is_before_cutoff), events.filter(~is_before_cutoff)


def _read_repartitioned(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    """Read a table and repartition it if too small for one row group per core, as parsing costs far more than scanning."""
    df = read_table(spark, data_dir, table_name)
    parallelism = spark.sparkContext.defaultParallelism
    if is_store(spark, data_dir) or len(df.inputFiles()) >= parallelism:
        return df
    return (
        df.repartition(parallelism)
        if folders.size(spark, _table_path(data_dir, table_name))
        < parallelism * _ROW_GROUP_BYTES
        else df
    )


def _table_path(data_dir: str, table_name: str) -> str:
    return f"{data_dir}/{table_name}.parquet"
