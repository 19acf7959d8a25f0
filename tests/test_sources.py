from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import assert_true, col, length

from shoptrail.plans.exports import (
    LayerExport,
    export_table,
    refresh_date_partitions,
    with_event_date,
)
from shoptrail.plans.silver import load_files
from shoptrail.runtime import get_shared_dir
from shoptrail.schemas import LONG, STRING, build_schema
from shoptrail.sources import tables
from shoptrail.sources.inbox import read_message_files
from shoptrail.sources.store import Load, Store
from shoptrail.sources.tables import INHERITED, KeyedTable, LoadTable, SnapshotTable
from tests.builders import SECONDS_PER_DAY, event, make_df, collect_sorted_tuples

ID_SCHEMA = build_schema(id=LONG)


def list_parquet_files(directory):
    return {path.relative_to(directory) for path in Path(directory).rglob("*.parquet")}


def test_missing_table_reads_as_empty_df_with_schema(spark, tmp_path):
    df = SnapshotTable(spark, str(tmp_path / "missing"), ID_SCHEMA).read()
    assert (df.schema, df.count()) == (ID_SCHEMA, 0)


def test_failed_write_leaves_last_snapshot_readable(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path), ID_SCHEMA)
    table.write(spark.range(1))
    table.write(spark.range(2))
    with pytest.raises(Exception, match="disk full"):
        table.write(
            spark.range(9).filter(assert_true(col("id") < 8, "disk full").isNull())
        )
    assert (table.read().count(), table.read(back=1).count()) == (2, 1)


def test_retention_removes_only_snapshots_from_same_run(spark, tmp_path):
    SnapshotTable(spark, str(tmp_path), ID_SCHEMA).write(spark.range(100))
    table = SnapshotTable(spark, str(tmp_path), ID_SCHEMA, keep=2)
    for row_count in (1, 2, 3):
        table.write(spark.range(row_count))
    assert [table.read(versions_back).count() for versions_back in range(4)] == [
        3,
        2,
        100,
        0,
    ]


def test_load_table_reads_all_or_selected_loads(spark, tmp_path):
    table = LoadTable(
        spark, str(tmp_path / "odd [name]"), ID_SCHEMA, inherited=spark.range(1)
    )
    assert table.append("a", spark.range(10, 12)) == 2
    assert table.append("b", spark.range(0)) == 0
    assert collect_sorted_tuples(table.read()) == [(0,), (10,), (11,)]
    assert collect_sorted_tuples(table.read(["a", "never written"])) == [(10,), (11,)]
    assert collect_sorted_tuples(table.read([INHERITED, "b"])) == [(0,)]


def test_partition_refresh_is_idempotent_and_preserves_other_dates(spark, tmp_path):
    export = export_table(spark, str(tmp_path), "silver_events")
    export.append(
        with_event_date(
            make_df(
                spark, "silver_events", [event("u", 0), event("u", SECONDS_PER_DAY)]
            )
        )
    )
    unaffected_files = list_parquet_files(tmp_path / "event_date=2024-02-11")
    late_events_df = make_df(
        spark, "silver_events", [event("u", 1), event("u", -SECONDS_PER_DAY)]
    )
    for _ in range(2):
        assert sorted(refresh_date_partitions(export, late_events_df)) == [
            "2024-02-09",
            "2024-02-10",
        ]
    assert collect_sorted_tuples(export.read().groupBy("event_date").count()) == [
        ("2024-02-09", 1),
        ("2024-02-10", 2),
        ("2024-02-11", 1),
    ]
    assert list_parquet_files(tmp_path / "event_date=2024-02-11") == unaffected_files


def test_export_writes_parquet_by_layer_table_and_date(spark, tmp_path):
    export_dir = LayerExport(spark, str(tmp_path), "zstd").write(
        {"silver_events": make_df(spark, "silver_events", [event("u", 0)])}
    )
    (parquet_file,) = list_parquet_files(export_dir)
    assert parquet_file.match(
        "silver/silver_events/event_date=2024-02-10/*.zstd.parquet"
    )


def test_reads_whole_message_files_with_relative_paths(spark, tmp_path):
    root = tmp_path / "old bronze"
    (root / "2024/02/28").mkdir(parents=True)
    (root / "2024/02/28/a b.json").write_text(
        '{\n  "message_id": "é"\n}', encoding="utf-8"
    )
    (root / "notes.txt").write_text("not a message")
    (root / "2024/02/28/100% empty.json").touch()
    (root / "2024/02/28/_no time.json").write_text("{}")
    files_df = read_message_files(spark, str(root))
    assert collect_sorted_tuples(files_df) == [
        ("2024/02/28/100% empty.json", ""),
        ("2024/02/28/_no time.json", "{}"),
        ("2024/02/28/a b.json", '{\n  "message_id": "é"\n}'),
    ]
    assert load_files(Store(spark, str(tmp_path / "store")), files_df, Load())[
        "quarantine"
    ] == (3, 3)


@pytest.mark.parametrize("only_hadoop_opens_it", [False, True])
def test_reads_empty_and_hidden_message_files_at_any_depth_and_size(
    spark, tmp_path, only_hadoop_opens_it
):
    # Synthetic files; only their names and sizes matter.
    file_sizes = {
        "a.json": 1,
        "_a=b.json": 2,
        ".c.json": 3,
        "_old é/d.json": 4,
        "x/2024/02/28/09/_e.json": 5,
    }
    file_sizes |= {"x/2024/02/28/09/100% empty.json": 0, "_empty.json": 0}
    file_sizes |= {f"2024/02/28/_{i}.json": 5 << 20 for i in range(13)}
    root = tmp_path / "é 100%"
    for name, size in (file_sizes | {"_SUCCESS": 0}).items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_text("x" * size)
    if only_hadoop_opens_it:
        spark._jsc.hadoopConfiguration().set(
            "fs.viewfs.mounttable.messages.link./in", tmp_path.as_uri()
        )
        root = f"viewfs://messages/in/{root.name}"
    files_df = read_message_files(spark, str(root))
    assert collect_sorted_tuples(
        files_df.select("file_path", length("file_content"))
    ) == sorted(file_sizes.items())


def test_keyed_table_returns_latest_committed_update_per_key(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "UPDATES_PER_SNAPSHOT", 2)
    schema = build_schema(name=STRING, value=LONG)
    table = KeyedTable(
        spark,
        str(tmp_path),
        schema,
        spark.createDataFrame([("a", 1), ("a", 2), ("b", 3)], schema),
        key="name",
    )
    for rows in ([("a", 4)], [("a", 5), ("c", 6)], [("c", 7), ("c", 8)]):
        table.update(spark.createDataFrame(rows, schema))
    failing_df = spark.range(9).filter(assert_true(col("id") < 8, "disk full").isNull())
    with pytest.raises(Exception, match="disk full"):
        table.update(failing_df.selectExpr("'b' AS name", "id AS value"))
    assert collect_sorted_tuples(table.read()) == [
        ("a", 5),
        ("b", 3),
        ("c", 7),
        ("c", 8),
    ]


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
