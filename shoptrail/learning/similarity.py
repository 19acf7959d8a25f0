"""Item-to-item similarity from a factorization of the session-product interaction matrix."""

from collections.abc import Iterable, Iterator
from datetime import timedelta
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    asc_nulls_last,
    col,
    collect_list,
    desc,
    desc_nulls_last,
    expr,
    greatest,
    isnull,
    lit,
    posexplode,
    sort_array,
    sqrt,
    struct,
    try_divide,
    xxhash64,
    zip_with,
)

from shoptrail.functions.measures import is_event
from shoptrail.models.silver import item_rows_with_product
from shoptrail.operators.groups import top_per_group
from shoptrail.operators.ordered import with_row_number
from shoptrail.operators.sessions import SESSION_KEY, with_session_number
from shoptrail.operators.skew import find_hot_keys, salted_join
from shoptrail.runtime import staged, stage_with_metrics, distribute_package
from shoptrail.schemas import CHECKOUT, PRODUCT_VIEW, PURCHASE
from shoptrail.settings import SESSION_GAP
from shoptrail.sources.dataset import read_silver, session_gap

# Values that clients send when the item id is missing. These must never be recommended.
PLACEHOLDER_IDS = ("", "(not set)")

_DIMENSIONS = 48
_POWER_ITERATIONS = 5
# Cosine similarity is computed for two blocks of this size at a time. Bounds memory without affecting results.
_PRODUCTS_PER_BLOCK = 1_000
# Sentinel score for a product paired with itself, lower than any real score.
_SELF_MATCH_SCORE = 1 - 2**63


def find_related_products(
    events: DataFrame, items: DataFrame, limit: int = 10, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Return up to ``limit`` nearest neighbors for each product that was viewed, checked out or purchased.

    ``similarity`` is the cosine similarity of the vectors from ``compute_product_embeddings``. Products with too few
    neighbors, such as those that never share a session with another, are padded with the most popular products.
    These rows have ``is_fallback`` set and a null similarity.
    """
    interactions = staged(
        item_rows_with_product(
            with_session_number(events, gap).filter(
                is_event(PRODUCT_VIEW, CHECKOUT, PURCHASE)
            ),
            items,
        )
        .filter(~col("item_id").isin(*PLACEHOLDER_IDS))
        .select(xxhash64(*SESSION_KEY).alias("session"), "item_id")
        .distinct()
    )
    products = interactions.groupBy("item_id").count()
    popular_ids = [
        row.item_id
        for row in products.orderBy(desc("count"), "item_id").take(limit + 1)
    ]
    fallbacks = posexplode(lit(popular_ids).cast("array<string>")).alias(
        "popularity_rank", "similar_item_id"
    )
    candidates = (
        _find_nearest_neighbors(compute_product_embeddings(interactions), limit)
        .unionByName(products.select("item_id", fallbacks), allowMissingColumns=True)
        .filter(col("item_id") != col("similar_item_id"))
        .groupBy("item_id", "similar_item_id")
        .agg(*(F.max(name).alias(name) for name in ("similarity", "popularity_rank")))
    )
    order = [
        desc_nulls_last("similarity"),
        asc_nulls_last("popularity_rank"),
        "similar_item_id",
    ]
    top_candidates = top_per_group(
        candidates, ["item_id"], order, limit, "similarity_rank"
    )
    is_fallback = isnull("similarity").alias("is_fallback")
    return top_candidates.select(
        "item_id", "similarity_rank", "similar_item_id", "similarity", is_fallback
    )


def compute_product_embeddings(interactions: DataFrame) -> DataFrame:
    """Compute an embedding ``vector`` for each ``item_id`` that shares a ``session`` with another.

    Uses power iteration with random initialization. Product and session vectors are alternately updated to the
    normalized sum of each other's, which uses every interaction without generating product pairs. Long sessions are
    down-weighted. Product vectors are mean-centered after each iteration to remove their common component.
    """
    multi_item_sessions = interactions.groupBy("session").count().filter("count > 1")
    weights = multi_item_sessions.select("session", (1 / sqrt("count")).alias("weight"))
    hot_sessions = find_hot_keys(interactions, ["session"])
    hot_items = find_hot_keys(interactions, ["item_id"])
    edges = staged(
        salted_join(
            interactions, weights, ["session"], spread_by="item_id", hot=hot_sessions
        )
    )
    vectors = _center_vectors(
        _sum_and_normalize(
            edges.withColumn("vector", _build_vector("getbit(session, {}) - 0.5d")),
            "item_id",
            "weight",
        )
    )
    for _ in range(_POWER_ITERATIONS):
        session_vectors = _sum_and_normalize(
            salted_join(
                edges, vectors, ["item_id"], spread_by="session", hot=hot_items
            ),
            "session",
        )
        edge_vectors = salted_join(
            edges, session_vectors, ["session"], spread_by="item_id", hot=hot_sessions
        )
        vectors = _center_vectors(_sum_and_normalize(edge_vectors, "item_id", "weight"))
    return vectors


def _build_vector(sql_template: str) -> Column:
    """Build an array column by formatting ``sql_template`` with each dimension index."""
    return expr(f"array({', '.join(map(sql_template.format, range(_DIMENSIONS)))})")


def _sum_and_normalize(df: DataFrame, key: str, weight: str = "1") -> DataFrame:
    """Return the L2-normalized weighted vector sum per key. Fixed-point sums make it independent of row order."""
    totals = df.groupBy(key).agg(
        _build_vector(f"double(sum(bigint(vector[{{}}] * {weight} * 1e6)))").alias(
            "total"
        )
    )
    norm = greatest(
        sqrt(aggregate("total", lit(0.0), lambda acc, x: acc + x * x)), lit(1.0)
    )
    return totals.select(
        key,
        zip_with("total", array_repeat(norm, _DIMENSIONS), try_divide).alias("vector"),
    )


def _center_vectors(vectors: DataFrame) -> DataFrame:
    means = {
        f"x{axis}": expr(f"avg(bigint(vector[{axis}] * 1e6)) / 1e6")
        for axis in range(_DIMENSIONS)
    }
    vectors, metrics = stage_with_metrics(vectors, **means)
    mean_vector = lit([metrics[name] or 0.0 for name in means])
    return vectors.withColumn(
        "vector", zip_with("vector", mean_vector, lambda x, mean: x - mean)
    )


def _find_nearest_neighbors(vectors: DataFrame, limit: int) -> DataFrame:
    """Find each product's exact ``limit`` nearest neighbors, breaking ties by lowest ``item_id``.

    Product blocks are cross joined, so computation is quadratic in the catalog size. Each block is one row, and
    block pairs stream through the tasks without a shuffle; only each task's top-k results are merged.
    """
    distribute_package(vectors.sparkSession)
    ranked = with_row_number(vectors, [], ["item_id"], "place")
    by_block = ranked.groupBy(
        expr(f"(place - 1) div {_PRODUCTS_PER_BLOCK}").alias("block")
    )
    blocks = staged(
        by_block.agg(
            sort_array(collect_list(struct("place", "item_id", "vector"))).alias("own")
        )
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = chain.from_iterable(batch.to_struct_array() for batch in batches)
        for _, block_pairs in groupby(pairs, lambda pair: pair["block"].as_py()):
            yield _find_block_neighbors(block_pairs, limit)

    schema = "item_id string, similar_item_id string, similarity double"
    candidates = blocks.crossJoin(blocks.select(col("own").alias("other"))).mapInArrow(
        search_partition, schema
    )
    return top_per_group(
        candidates, ["item_id"], [desc("similarity"), "similar_item_id"], limit, "rank"
    ).drop("rank")


def _find_block_neighbors(
    pairs: Iterable[pa.StructScalar], limit: int
) -> pa.RecordBatch:
    """Search the ``other`` blocks for each ``own`` product's nearest neighbors. All ``pairs`` must share ``own``."""
    top_k = None
    for pair in pairs:
        (row_numbers, item_ids, vectors), (
            other_row_numbers,
            other_item_ids,
            other_vectors,
        ) = map(_unpack_block, (pair["own"], pair["other"]))
        # Packed sort key: the high 32 bits hold the cosine to nine decimals; the low 32 break ties by lowest row number.
        scores = (
            np.rint(vectors @ other_vectors.T * 1e9).astype(np.int64) << 32
            | (1 << 32) - other_row_numbers
        )
        if row_numbers[0] == other_row_numbers[0]:
            np.fill_diagonal(scores, _SELF_MATCH_SCORE)
        block_top_k = _select_top_k(
            scores, np.broadcast_to(other_item_ids, scores.shape), limit
        )
        top_k = (
            _select_top_k(*map(np.hstack, zip(top_k, block_top_k, strict=True)), limit)
            if top_k
            else block_top_k
        )
    scores, neighbor_ids = top_k
    rows, _ = valid_indices = np.nonzero(scores != _SELF_MATCH_SCORE)
    item_array, neighbor_array = (
        pa.array(ids, pa.string())
        for ids in (item_ids[rows], neighbor_ids[valid_indices])
    )
    return pa.record_batch(
        {
            "item_id": item_array,
            "similar_item_id": neighbor_array,
            "similarity": (scores[valid_indices] >> 32) / 1e9,
        }
    )


def _unpack_block(block: pa.ListScalar) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row numbers, ids and L2-normalized vectors of a block's products."""
    row_numbers, item_ids, vectors = block.values.flatten()
    vectors = vectors.flatten().to_numpy().reshape(len(item_ids), -1)
    unit_vectors = vectors / np.maximum(
        np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12
    )
    return (
        row_numbers.to_numpy().astype(np.int64),
        item_ids.to_numpy(zero_copy_only=False),
        unit_vectors,
    )


def _select_top_k(
    scores: np.ndarray, item_ids: np.ndarray, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's ``limit`` highest scores, unsorted, with the corresponding item ids."""
    columns = np.argpartition(-scores, min(limit, scores.shape[1] - 1), axis=1)[
        :, :limit
    ]
    return np.take_along_axis(scores, columns, axis=1), np.take_along_axis(
        item_ids, columns, axis=1
    )


def similar_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten related products for each product."""
    return find_related_products(
        *read_silver(spark, data_dir), gap=session_gap(spark, data_dir)
    )
