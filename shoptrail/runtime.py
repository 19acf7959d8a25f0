"""Spark session setup, the shared scratch directory, and helpers for materializing intermediate results."""

import io
import tempfile
import uuid
import zipfile
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial
from pathlib import Path
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from shoptrail.sources import folders

Result = TypeVar("Result")

_PACKAGE_DIR = Path(__file__).parent
_applications_with_package: set[str] = set()

# Stored rows are mostly random IDs, which zstd nearly halves in size and Snappy does not compress.
DENSE_CODEC = "zstd"

# Configuration that must be set before the session starts.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # A load compiles a few hundred classes. With the default cache size of 100, every load recompiles them all.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site costs several JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Let Spark clean up checkpoints that a long-running stream no longer references.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

# Defaults that apply unless the cluster or the caller overrides them.
SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Unlike the default INT96, this type has min/max statistics and is widely supported by other tools.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use a shuffled hash join to avoid sorting when every partition of one side is within this size at runtime.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Evaluate a limit on a small batch in one job, rather than in several that scan progressively more partitions.
    "spark.sql.limit.initialNumPartitions": "32",
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a Spark session with the recommended settings. They improve performance but do not affect results."""
    builder = SparkSession.builder.appName("shoptrail").config(
        map={**STARTUP_SETTINGS, **(conf or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    spark_conf = spark.sparkContext.getConf()
    for key, value in SQL_DEFAULTS.items():
        if not spark_conf.contains(key) and key not in (conf or {}):
            spark.conf.set(key, value)
    return spark


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as the cluster names it in ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        shared_dir = tempfile.mkdtemp(prefix="shoptrail-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_work_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under this application's subdirectory of the shared directory."""
    return f"{get_shared_dir(spark)}/shoptrail-{spark.sparkContext.applicationId}/{prefix}-{uuid.uuid4().hex}"


def distribute_package(spark: SparkSession) -> None:
    """Ship this package to the executors once per application, so they do not need it installed.

    Does nothing if the package was submitted as an archive, since the executors already have it.
    """
    sc = spark.sparkContext
    if sc.applicationId in _applications_with_package or not _PACKAGE_DIR.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for source in _PACKAGE_DIR.rglob("*.py"):
            archive.writestr(
                source.relative_to(_PACKAGE_DIR.parent).as_posix(), source.read_bytes()
            )
    file_system, zip_path = folders.resolve_path(
        spark, new_work_dir(spark, "library") + ".zip"
    )
    stream = file_system.create(zip_path)
    try:
        stream.write(zip_buffer.getvalue())
    finally:
        stream.close()
    sc.addPyFile(file_system.makeQualified(zip_path).toString())
    _applications_with_package.add(sc.applicationId)


def checkpointed(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory, so the result survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``rows`` and return the result with the aggregate metrics observed in the same pass."""
    return _materialize_with_metrics(checkpointed, rows, metrics)


def staged(rows: DataFrame, codec: str | None = None) -> DataFrame:
    """Write ``rows`` as Parquet to a new path in the shared directory, and read them back.

    Unlike a checkpoint, the result has accurate size statistics and supports column pruning, but Spark never
    cleans it up. Iterative algorithms must use it: a checkpoint inherits its plan's size estimate, and joins
    multiply estimates, so after about a dozen iterations the estimate has enough digits to stall the optimizer.
    """
    spark = rows.sparkSession
    staging_dir = new_work_dir(spark, "staged")
    rows.write.parquet(staging_dir, compression=codec)
    return spark.read.schema(rows.schema).parquet(staging_dir)


def stage_with_metrics(
    rows: DataFrame, codec: str | None = None, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Stage ``rows`` as Parquet and return the result with the aggregate metrics observed in the same pass."""
    return _materialize_with_metrics(partial(staged, codec=codec), rows, metrics)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block. Lineage is preserved, so lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_together(
    spark: SparkSession, jobs: Mapping[str, Callable[[], Result]]
) -> dict[str, Result]:
    """Run independent Spark actions concurrently. Wait for all to finish, then raise the first failure, if any."""
    with ThreadPoolExecutor(max_workers=max(len(jobs), 1)) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(job))
            for name, job in jobs.items()
        }
    return {name: future.result() for name, future in futures.items()}


def _materialize_with_metrics(
    materialize: Callable[[DataFrame], DataFrame],
    rows: DataFrame,
    metrics: Mapping[str, Column],
) -> tuple[DataFrame, dict[str, Any]]:
    observation = Observation()
    materialized = materialize(
        rows.observe(observation, *(expr.alias(name) for name, expr in metrics.items()))
    )
    return materialized, observation.get
