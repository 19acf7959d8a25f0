import json
from pathlib import Path

import pytest

from shoptrail.catalog import discover_queries
from shoptrail.cli import main
from tests.builders import body, make_bronze_file, collect_sorted_tuples
from tests.story import BATCHES


def test_load_stream_and_query_end_to_end(spark, tmp_path, capsys):
    store_path = str(tmp_path / "store")
    output_path = str(tmp_path / "result")
    for folder, rows in (("first", BATCHES[0]), ("second", BATCHES[1])):
        (tmp_path / folder).mkdir()
        (tmp_path / folder / "poll.json").write_text(
            "\n".join(json.dumps(row, default=str) for row in rows)
        )
    (tmp_path / "old").mkdir()
    bronze_file = make_bronze_file(
        "a.json", "old", body("u3", 0, items=[{"item_list_name": "Deals"}])
    )
    (tmp_path / "old" / bronze_file["file_path"]).write_text(
        bronze_file["file_content"]
    )

    ingest_args = ["--store", store_path, "--format", "json", "--inbox"]
    main(
        [
            "load",
            *ingest_args,
            str(tmp_path / "first"),
            "--message-files",
            str(tmp_path / "old"),
            "--no-export",
        ]
    )
    main(["stream", *ingest_args, str(tmp_path / "second"), "--once"])
    main(
        [
            "backfill",
            "--store",
            store_path,
            "--start",
            "2024-02-11",
            "--layer",
            "silver",
        ]
    )
    main(
        [
            "metrics",
            "--store",
            store_path,
            "--as-of",
            "2024-02-10",
            "--received-from",
            "2024-02-10",
        ]
    )
    main(["query", "list_engagement", "--data", store_path, "--output", output_path])
    statement = "SELECT concat('rows=', count(*)) FROM master_list_items_engagement WHERE user_id = :user"
    main(["sql", statement, "--data", store_path, "--param", "user", "u1"])
    with pytest.raises(SystemExit, match="no value for :user"):
        main(["sql", statement, "--data", store_path])

    assert collect_sorted_tuples(spark.read.parquet(output_path)) == [
        ("Deals", 2, 2),
        ("Trending", 3, 1),
    ]
    assert spark.read.parquet(f"{store_path}/metrics/product_metrics").count() == 3
    assert spark.read.parquet(f"{store_path}/metrics/list_metrics").count() == 2
    assert "rows=3" in capsys.readouterr().out


@pytest.mark.usefixtures("spark")
@pytest.mark.parametrize(
    "command",
    [
        "repair --store",
        "backfill --store",
        "query list_ctr --data",
        "query layer_stats --data",
    ],
)
def test_missing_directory_is_reported_and_not_created(tmp_path, command):
    with pytest.raises(SystemExit, match="typo"):
        main([*command.split(), str(tmp_path / "typo")])
    assert not (tmp_path / "typo").exists()


def test_query_parameters_are_validated_and_forwarded(spark, odd_dir, tmp_path):
    command = [
        "query",
        "bronze_date_range",
        "--data",
        odd_dir,
        "--output",
        str(tmp_path / "files"),
    ]
    with pytest.raises(SystemExit, match="no parameter cutoff; it takes start, end"):
        main([*command, "--param", "cutoff", "2024-03-01"])
    main([*command, "--param", "start", "2024-03-01", "--param", "end", "2024-03-02"])
    dates_df = (
        spark.read.parquet(str(tmp_path / "files"))
        .selectExpr("string(folder_date)")
        .distinct()
    )
    assert collect_sorted_tuples(dates_df) == [
        ("2024-03-01",),
        ("2024-03-02",),
        (None,),
    ]


def test_list_prints_query_names_and_descriptions(capsys):
    main(["list"])
    assert (
        "list_engagement               Which lists engage users most."
        in capsys.readouterr().out
    )


def test_every_query_is_documented():
    documentation = (Path(__file__).parents[1] / "docs/queries.md").read_text()
    assert [
        name for name in discover_queries() if f"[`{name}`]" not in documentation
    ] == []
