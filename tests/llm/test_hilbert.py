import zlib
from collections import Counter, defaultdict
from itertools import pairwise, product

import pytest
from pyspark.sql.functions import array, col

from shoptrail.llm.hilbert import (
    curve_index,
    assign_hilbert_shards,
    compute_shard_bounds,
    write_shards,
)
from shoptrail.llm.queries import document_shards


@pytest.mark.parametrize(("axes", "bits"), [(1, 4), (2, 4), (3, 3), (4, 2)])
def test_curve_visits_every_point_in_unit_steps(spark, axes, bits):
    columns = [f"x{axis}" for axis in range(axes)]
    points_df = spark.createDataFrame(
        list(product(range(1 << bits), repeat=axes)), columns
    )
    path = sorted(
        points_df.select(
            curve_index([col(name) for name in columns], bits), array(columns)
        ).collect()
    )
    assert [index for index, _ in path] == list(range(1 << axes * bits))
    assert {
        sum(abs(x - y) for x, y in zip(a, b, strict=True))
        for (_, a), (_, b) in pairwise(path)
    } == {1}


@pytest.mark.parametrize("shards", [7, 200])
def test_assigns_all_rows_to_balanced_shards_in_curve_order(
    spark, like_a_cluster, corpus_dir, rows, shards
):
    assignments = sorted(
        document_shards(spark, corpus_dir, shards).collect(),
        key=lambda row: (row.shard, row.slot),
    )
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    expected = Counter(
        (doc_id, len(data) + 16, zlib.crc32(data)) for doc_id, data in encoded
    )
    assert (
        Counter((row.doc_id, row.size, row.text_crc32) for row in assignments)
        == expected
    )

    slots_by_shard = defaultdict(list)
    for row in assignments:
        slots_by_shard[row.shard].append(row.slot)
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())
    assert {len(slots_by_shard[shard]) for shard in range(shards)} == {
        len(rows) // shards,
        -(-len(rows) // shards),
    }
    assert len(slots_by_shard) == shards
    assert all(a.curve_index <= b.curve_index for a, b in pairwise(assignments))


def test_filter_on_either_dimension_prunes_most_shards(spark, tmp_path):
    grid_df = spark.range(64 * 64).selectExpr(
        "id as doc_id", "exp(id % 64) as skewed", "hex(256 + id div 64) as name"
    )
    write_shards(
        assign_hilbert_shards(grid_df, ["skewed", "name"], 16), str(tmp_path / "shards")
    )
    shard_bounds = compute_shard_bounds(
        spark.read.parquet(str(tmp_path / "shards")), ["skewed", "name"]
    ).collect()
    assert {bounds.rows for bounds in shard_bounds} == {256}
    assert (
        sum(bounds.min_skewed <= 1000 <= bounds.max_skewed for bounds in shard_bounds)
        == 4
    )
    assert (
        sum(bounds.min_name <= "125" <= bounds.max_name for bounds in shard_bounds) == 4
    )


def test_splits_single_hot_cell_across_all_shards(spark, like_a_cluster):
    same_key_df = spark.range(100).selectExpr(
        "id as doc_id", "cast(null as string) as lang"
    )
    assignments = assign_hilbert_shards(same_key_df, ["lang"], 4).collect()
    assert sorted((row.doc_id, row.shard, row.slot) for row in assignments) == [
        (n, *divmod(n, 25)) for n in range(100)
    ]
