"""Check that loads parallelize expensive message body processing across all cores, using synthetic deliveries."""

import re

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, lit, sha2, spark_partition_id, udf

from shoptrail.models import silver
from shoptrail.plans.silver import load_silver
from shoptrail.sources.store import Load, Store
from shoptrail.streaming.running import replay_in_batches, build_stream_writer
from tests.builders import (
    at,
    body,
    delivery,
    make_df,
    make_bronze_file,
    collect_sorted_tuples,
)


def bronze_records(spark, deliveries):
    return silver.deliveries_to_records(
        make_df(spark, "queue_messages", deliveries).withColumn("load_id", lit("only"))
    )


def test_single_partition_input_is_streamed_by_multiple_tasks(spark, tmp_path):
    df = spark.range(120_000, numPartitions=1).select(
        sha2(col("id").cast("string"), 512).alias("body"),
        lit(at(0)).alias("received_at"),
    )
    rows_per_task = []

    def record_partition_sizes(batch, _):
        rows_per_task.extend(
            row["count"]
            for row in batch.groupBy(spark_partition_id()).count().collect()
        )

    for stream in replay_in_batches(df, str(tmp_path / "inbox")):
        build_stream_writer(stream, str(tmp_path / "checkpoint"), None).foreachBatch(
            record_partition_sizes
        ).start().awaitTermination()
    assert sum(rows_per_task) == 120_000
    assert max(rows_per_task) < 60_000


def test_records_are_parsed_in_one_stage_despite_quarantine_lookup(
    spark, tmp_path, configured
):
    store = Store(spark, str(tmp_path))
    store.quarantine.append(bronze_records(spark, [delivery("earlier", "junk")]))
    stage_id_udf = udf(lambda: str(TaskContext.get().stageId()))
    deliveries = [
        delivery("sound", body("u", 0)),
        *(delivery("broken", "junk") for _ in range(40)),
    ]
    records = (
        bronze_records(spark, deliveries)
        .repartition(8)
        .localCheckpoint()
        .withColumn("receipt_handle", stage_id_udf())
    )
    with configured({"spark.sql.limit.initialNumPartitions": "1"}):
        assert load_silver(store, records, Load(), with_items=False) == {
            "quarantine": 40,
            "silver_events": 1,
        }
    assert (
        len(
            set(
                collect_sorted_tuples(
                    store.quarantine.read().filter("message_id = 'broken'"),
                    "receipt_handle",
                )
            )
        )
        == 1
    )


def test_duplicates_are_pruned_before_shuffle_without_aggregation(spark, capsys):
    silver.deduplicate_valid_records(
        bronze_records(spark, [delivery("m", body("u", 0))]).repartition(2)
    ).explain()
    plan = capsys.readouterr().out
    assert re.search(r"row_number\(\), 1, Partial", plan)
    assert "Aggregate" not in plan


@pytest.mark.usefixtures("like_a_cluster")
def test_deduplication_keeps_one_record_per_message_despite_ties(spark):
    deliveries = [
        *(
            delivery("earliest", content, second)
            for second, content in enumerate(["junk", body("b", 0), body("a", 0)])
        ),
        *(delivery("same time", body(user, 0)) for user in "cbbd"),
        delivery("same path", body("a", 0)),
    ]
    files = make_df(
        spark,
        "bronze_files",
        [make_bronze_file("path", "same path", body(user, 0)) for user in "cbbd"],
    )
    deduplicated = silver.deduplicate_valid_records(
        bronze_records(spark, deliveries).unionByName(silver.files_to_records(files))
    )
    assert collect_sorted_tuples(deduplicated, "message_id", "event.user_id") == [
        ("earliest", "b"),
        ("same path", "b"),
        ("same time", "b"),
    ]
