"""Hash-partition documents into size-bounded shards and compute corpus-wide feature counts."""

import math
from collections.abc import Callable
from typing import NamedTuple, Protocol, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    octet_length,
    pmod,
    xxhash64,
    zeroifnull,
)

from shoptrail.llm.arrays import Ragged, flag_run_starts
from shoptrail.llm.tasks import release_memory
from shoptrail.runtime import distribute_package

SHARD_BYTES = 4 << 20
# Maximum number of buckets per sender, so that each request stays large enough to benefit from packing.
MAX_FAN_OUT = 4096
# Replaces null ids so that those documents sort last.
NULL_ID_SENTINEL = 2**63 - 1
DOC_KEY_COLUMNS = ["doc", "variant"]

# Per-row overhead, which bounds the shard size even when the texts are empty.
_ROW_BYTES = 64
_SHARDS_PER_BUCKET = 2
_MAX_COUNT = 2**32 - 1
_COUNT_REQUEST_SCHEMA = "bucket long, sender long, cells binary, counts binary"
_COUNT_RESPONSE_SCHEMA = "bucket long, sender long, totals binary"


class ShardedCorpus(NamedTuple):
    """Sharded documents (``doc_id``, ``text``, the ``identity`` columns and ``shard``) and the shard count."""

    rows: DataFrame
    number: int


class HasKeys(Protocol):
    """Features extracted from a shard's documents, each with a uniformly distributed 64-bit key."""

    keys: np.ndarray


Features = TypeVar("Features", bound=HasKeys)


def identity() -> list[Column]:
    """Return a composite key that identifies and orders documents even if their ids are null or duplicated.

    Only exact duplicates share a key.
    """
    return [
        coalesce(col("doc_id").cast("long"), lit(NULL_ID_SENTINEL)).alias("doc"),
        xxhash64("text").alias("variant"),
    ]


def shard_documents(docs: DataFrame, shard_bytes: int) -> ShardedCorpus:
    """Derive the shard count from the corpus size and assign each document to a shard by hash.

    Hashing also spreads duplicate texts and skewed sources across shards.
    """
    distribute_package(docs.sparkSession)
    total_bytes = docs.agg(
        F.sum(zeroifnull(octet_length("text")) + _ROW_BYTES)
    ).first()[0]
    num_shards = math.ceil((total_bytes or 1) / shard_bytes)
    keyed_docs = docs.select(col("doc_id").cast("long"), "text", *identity())
    return ShardedCorpus(
        keyed_docs.withColumn(
            "shard", pmod(xxhash64(*DOC_KEY_COLUMNS), lit(num_shards))
        ),
        num_shards,
    )


def map_with_counts(
    corpus: ShardedCorpus,
    extract_features: Callable[[pa.ChunkedArray], Features],
    process_shard: Callable[[pa.Table, Features, np.ndarray], pa.Table],
    schema: str,
) -> DataFrame:
    """Call ``process_shard`` with each shard, its extracted features and their corpus-wide counts.

    There are hundreds of features per document, so they are shuffled as packed arrays: a shard sends each bucket its
    distinct keys and their counts, and receives the totals in the same order. Beyond ``MAX_FAN_OUT`` buckets, this
    becomes a tree aggregation. No task receives more than a few shards' worth of data, even if a key occurs in every
    document.

    Keys with the same bucket and low 32 bits collide in one counter *cell* and share a total. Totals are therefore
    occasionally overestimated, never underestimated, and consistent across all occurrences of a key.
    """
    min_buckets = math.ceil(corpus.number / _SHARDS_PER_BUCKET)
    levels = max(math.ceil(math.log(min_buckets, MAX_FAN_OUT)), 1)
    fan_out = math.ceil(min_buckets ** (1 / levels))
    leaves_per_bucket = fan_out ** (levels - 1)

    def keys_to_cells(keys: np.ndarray) -> np.ndarray:
        return (keys >> 32) * fan_out**levels >> 32 << 32 | keys & 0xFFFFFFFF

    def request_counts(shard: pa.Table) -> pa.Table:
        release_memory()
        cells, counts = np.unique(
            keys_to_cells(extract_features(shard["text"]).keys), return_counts=True
        )
        return _build_count_requests(
            cells, counts, shard["shard"][0].as_py(), leaves_per_bucket
        )

    def apply_counts(shard: pa.Table, responses: pa.Table) -> pa.Table:
        release_memory()
        features = extract_features(shard["text"])
        return process_shard(
            shard, features, _lookup_totals(keys_to_cells(features.keys), responses)
        )

    by_shard = corpus.rows.groupBy("shard")
    responses = _resolve_count_requests(
        by_shard.applyInArrow(request_counts, _COUNT_REQUEST_SCHEMA),
        leaves_per_bucket,
        fan_out,
    )
    return by_shard.cogroup(responses.groupBy("sender")).applyInArrow(
        apply_counts, schema
    )


def _resolve_count_requests(
    requests: DataFrame, leaves_per_bucket: int, fan_out: int
) -> DataFrame:
    """Compute the totals for each request, recursing to the leaf buckets through relays that combine several senders."""

    def aggregate_leaf(group: pa.Table) -> pa.Table:
        cells = Ragged.from_binary(group["cells"], np.uint32)
        _, inverse, totals = _aggregate_counts(cells, group)
        return _build_count_responses(group, cells._replace(values=totals[inverse]))

    def forward_requests(group: pa.Table) -> pa.Table:
        unique_cells, _, totals = _aggregate_counts(
            Ragged.from_binary(group["cells"], np.uint64), group
        )
        return _build_count_requests(
            unique_cells,
            totals,
            group["relay"][0].as_py(),
            leaves_per_bucket // fan_out,
        )

    def route_responses(group: pa.Table, responses: pa.Table) -> pa.Table:
        cells = Ragged.from_binary(group["cells"], np.uint64)
        return _build_count_responses(
            group, cells._replace(values=_lookup_totals(cells.values, responses))
        )

    if leaves_per_bucket == 1:
        return requests.groupBy("bucket").applyInArrow(
            aggregate_leaf, _COUNT_RESPONSE_SCHEMA
        )
    by_relay = requests.withColumn("relay", expr(f"sender div {fan_out}")).groupBy(
        "bucket", "relay"
    )
    child_responses = _resolve_count_requests(
        by_relay.applyInArrow(forward_requests, _COUNT_REQUEST_SCHEMA),
        leaves_per_bucket // fan_out,
        fan_out,
    )
    responses_by_relay = child_responses.withColumn(
        "parent", expr(f"bucket div {fan_out}")
    ).groupBy("parent", "sender")
    return by_relay.cogroup(responses_by_relay).applyInArrow(
        route_responses, _COUNT_RESPONSE_SCHEMA
    )


def _build_count_requests(
    cells: np.ndarray, counts: np.ndarray, sender: int, leaves_per_bucket: int
) -> pa.Table:
    """Pack ``cells``, sorted ascending, into one request row per bucket. Leaf buckets need only the low 32 bits."""
    bucket_ids = (cells >> 32).view(np.int64) // leaves_per_bucket
    bucket_starts = np.flatnonzero(flag_run_starts(bucket_ids))
    offsets = np.append(bucket_starts, len(cells))
    return pa.table(
        {
            "bucket": bucket_ids[bucket_starts],
            "sender": np.full(len(bucket_starts), sender),
            "cells": Ragged(
                cells if leaves_per_bucket > 1 else cells.astype(np.uint32), offsets
            ).to_binary(),
            "counts": Ragged(counts.astype(np.uint32), offsets).to_binary(),
        }
    )


def _aggregate_counts(
    cells: Ragged, requests: pa.Table
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the unique cells, the inverse indices that reconstruct ``cells``, and the total count per unique cell."""
    unique_cells, inverse = np.unique(cells.values, return_inverse=True)
    totals = np.bincount(
        inverse, Ragged.from_binary(requests["counts"], np.uint32).values
    )
    return unique_cells, inverse, np.minimum(totals, _MAX_COUNT).astype(np.uint32)


def _build_count_responses(requests: pa.Table, totals: Ragged) -> pa.Table:
    return requests.select(["bucket", "sender"]).append_column(
        "totals", totals.to_binary()
    )


def _lookup_totals(cells: np.ndarray, responses: pa.Table) -> np.ndarray:
    unique_cells, inverse = np.unique(cells, return_inverse=True)
    totals = Ragged.from_binary(responses.sort_by("bucket")["totals"], np.uint32).values
    if len(totals) != len(unique_cells):
        raise RuntimeError("the documents changed while they were being read")
    return totals[inverse]
