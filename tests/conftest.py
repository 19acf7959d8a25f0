import os
from contextlib import contextmanager
from itertools import chain
from pathlib import Path

import pytest

from shoptrail.operators import incremental, skew
from shoptrail.plans.medallion import run_batch
from shoptrail.runtime import build_session
from shoptrail.settings import Settings
from shoptrail.sources.store import Store
from tests.builders import make_df, write_data_dir
from tests.odd_shop import generate_edge_case_tables
from tests.story import BATCHES, collect_store_tables


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        # Four threads, and one retry for a failed task.
        "local[4,2]",
        {
            "spark.sql.shuffle.partitions": "4",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
            # The tests run thousands of tiny jobs that are too short to benefit from the optimizing JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            # A time zone with a half-hour offset exposes any date or hour that isn't computed in UTC.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root():
    """Return the root directory of the sample datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR names no folder of sample data")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Return a data directory containing the edge-case dataset."""
    return write_data_dir(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.fixture(scope="session")
def loaded_at_once(spark, tmp_path_factory):
    """Return the store's tables after loading all of ``BATCHES`` in a single uninterrupted run."""
    store = Store(spark, str(tmp_path_factory.mktemp("at_once")))
    run_batch(
        store,
        make_df(spark, "queue_messages", list(chain(*BATCHES))),
        Settings(export=False),
    )
    return collect_store_tables(store)


@pytest.fixture
def configured(spark):
    """Return a context manager that temporarily overrides Spark settings."""

    @contextmanager
    def override_conf(settings):
        previous = {key: spark.conf.get(key) for key in settings}
        try:
            for key, value in settings.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in previous.items():
                spark.conf.set(key, value)

    return override_conf


@pytest.fixture
def like_a_cluster(configured, monkeypatch):
    """Simulate a cluster on small inputs by forcing multiple partitions, shuffle joins and salting of repeated keys."""
    monkeypatch.setattr(skew, "PIECE_ROWS", 2)
    monkeypatch.setattr(incremental, "MAX_LISTED_KEYS", 2)
    settings = {
        "spark.sql.shuffle.partitions": "7",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with configured(settings):
        yield
