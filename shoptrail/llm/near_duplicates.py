"""Near-duplicate detection using an exact Jaccard self-join on word shingles, followed by connected components.

1. Compute PartEnum signatures for each document and keep the rare ones that it shares with other documents.
2. Collapse documents with identical shingle sets into one *node*. Nodes connected by signatures form a *cluster*.
3. Split clusters into *blocks* of bounded size. Each task takes two adjacent blocks (a *tile*), compares the nodes
   that share a signature and aren't connected yet, and returns a spanning forest.
4. In clusters with more than two blocks, compare the nodes outside the largest component with the blocks that
   share a signature with them.

This finds every component without materializing candidate pairs. Runtime is linear in the size of a group of mutual
near duplicates; only documents that narrowly miss a large group must be compared with all of its members.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)

from shoptrail.llm import partenum
from shoptrail.llm.arrays import (
    Ragged,
    to_contiguous_array,
    mix64,
    sizes_to_offsets,
    null_unless,
    segment_sums,
)
from shoptrail.llm.components import find_connected_components
from shoptrail.llm.shards import (
    DOC_KEY_COLUMNS,
    NULL_ID_SENTINEL,
    SHARD_BYTES,
    identity,
    map_with_counts,
    shard_documents,
)
from shoptrail.llm.tasks import freeing_shuffles
from shoptrail.llm.texts import TextBuffer, to_sorted_sets, iter_text_chunks
from shoptrail.operators.skew import salted_join
from shoptrail.runtime import staged, stage_with_metrics

_PROFILE_SCHEMA = "doc_id long, doc long, variant long, n_shingles long, digest binary, signatures array<long>, text string"
_NODES_PER_BLOCK = 1024


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity and partitioning settings. Block and shard sizes do not affect the result."""

    threshold: float = 0.8
    shingle_words: int = 5
    block_shingles: int = 1 << 18
    shard_bytes: int = SHARD_BYTES

    def __post_init__(self):
        if not 0 < self.fraction <= 1:
            raise ValueError(
                f"the threshold must be above 0 and at most 1, not {self.threshold}"
            )

    @property
    def fraction(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator()

    def sets(self, texts: pa.Array) -> Ragged:
        return to_sorted_sets(
            TextBuffer(pc.ascii_lower(texts)).shingles(self.shingle_words)
        )


class _DocumentSignatures(NamedTuple):
    """The shingle count and 128-bit shingle set digest of each document, plus the signatures of all documents."""

    n_shingles: np.ndarray
    digests: np.ndarray
    signatures: partenum.Signatures

    @property
    def keys(self) -> np.ndarray:
        return self.signatures.keys


def find_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``component_size`` for each input row.

    Two documents match if the Jaccard similarity of their shingle sets is at or above the threshold. Words are
    compared ignoring ASCII case, shingles are compared by 64-bit hash, and a text with too few words counts as one
    shingle. The component id is the smallest document id in the component, or null if all of its ids are null.

    Null and blank texts never match. Duplicate rows are preserved, and each counts towards the component size.
    Empty input returns no rows.
    """
    return _assign_components(docs, similarity).select(
        "doc_id", "n_shingles", "component_id", "component_size"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row per ``find_duplicate_groups`` component, choosing the smallest id."""
    representative_keys = (
        _assign_components(docs, similarity)
        .filter("is_first")
        .select(*DOC_KEY_COLUMNS)
        .distinct()
    )
    metadata = to_json(col("row").dropFields("text"))
    rank = row_number().over(Window.partitionBy(*DOC_KEY_COLUMNS).orderBy(metadata))
    deduplicated = (
        docs.select(struct("*").alias("row"), *identity())
        .withColumn("rank", rank)
        .filter("rank = 1")
    )
    return deduplicated.join(representative_keys, DOC_KEY_COLUMNS, "left_semi").select(
        "row.*"
    )


def _assign_components(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    with freeing_shuffles(docs.sparkSession):
        shards = shard_documents(docs, similarity.shard_bytes)
        profiles = map_with_counts(
            shards,
            partial(_compute_signatures, similarity=similarity),
            _build_profiles,
            _PROFILE_SCHEMA,
        )
        profiles = staged(profiles.withColumn("node", monotonically_increasing_id()))
        candidates = profiles.filter(col("digest").isNotNull())
        min_doc_key = F.min(struct(*DOC_KEY_COLUMNS)).alias("first")
        copy_count = count("*").alias("copies")
        distinct_sets = staged(
            candidates.groupBy("digest").agg(
                F.min("node").alias("node"), min_doc_key, copy_count
            )
        )
        nodes = candidates.select("node", "n_shingles", "signatures", "text")
        sets_with_root = staged(
            _with_root(
                distinct_sets,
                _find_component_roots(nodes, distinct_sets, similarity),
                "root",
            )
        )

    component_stats = sets_with_root.groupBy("root").agg(
        F.min("first").alias("first"), F.sum("copies").alias("component_size")
    )
    digest_components = salted_join(
        sets_with_root.select("digest", "root"),
        component_stats,
        ["root"],
        spread_by="digest",
    )
    doc_components = salted_join(
        candidates, digest_components.drop("root"), ["digest"], spread_by="node"
    )
    singletons = profiles.filter("digest IS NULL").withColumns(
        {"first": struct(*DOC_KEY_COLUMNS), "component_size": lit(1)}
    )
    component_id = when(col("first.doc") == NULL_ID_SENTINEL, col("doc_id")).otherwise(
        col("first.doc")
    )
    is_first = col("first") == struct(*DOC_KEY_COLUMNS)
    return doc_components.unionByName(singletons).withColumns(
        {"component_id": component_id, "is_first": is_first}
    )


def _compute_signatures(
    texts: pa.ChunkedArray, similarity: SimilarityConfig
) -> _DocumentSignatures:
    chunks, row_offset = [], 0
    for sets in map(similarity.sets, iter_text_chunks(texts)):
        chunk_signatures = partenum.signatures(sets, similarity.fraction)
        digests = np.column_stack(
            [
                segment_sums(values, sets.offsets)
                for values in (sets.values, mix64(sets.values))
            ]
        )
        chunks.append(
            (
                sets.sizes,
                digests,
                *chunk_signatures._replace(owner=chunk_signatures.owner + row_offset),
            )
        )
        row_offset += len(digests)
    n_shingles, digests, *signature_fields = map(
        np.concatenate, zip(*chunks, strict=True)
    )
    return _DocumentSignatures(
        n_shingles, digests, partenum.Signatures(*signature_fields)
    )


def _build_profiles(
    shard: pa.Table, signed: _DocumentSignatures, counts: np.ndarray
) -> pa.Table:
    """Build one profile row per document. The digest and text are null unless it is a duplicate candidate."""
    join_indices = partenum.select_join_signatures(signed.signatures, counts)
    sizes = np.bincount(
        signed.signatures.owner.repeat(signed.signatures.sizes)[join_indices],
        minlength=len(shard),
    )
    digests = Ragged(signed.digests.ravel(), 2 * np.arange(len(shard) + 1)).to_binary()
    return pa.table(
        {
            **{name: shard[name] for name in ("doc_id", *DOC_KEY_COLUMNS)},
            "n_shingles": signed.n_shingles,
            "digest": null_unless(sizes > 0, digests),
            "signatures": Ragged(
                signed.keys[join_indices].view(np.int64), sizes_to_offsets(sizes)
            ).to_lists(),
            "text": null_unless(sizes > 0, to_contiguous_array(shard["text"])),
        }
    )


def _find_component_roots(
    nodes: DataFrame, distinct_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the component ``root`` of each ``node`` in ``distinct_sets`` that is connected to a smaller node id."""
    postings = nodes.join(distinct_sets, "node", "left_semi").select(
        "node", explode("signatures").alias("signature")
    )
    signature_stats = postings.groupBy("signature").agg(
        F.min("node").alias("leader"), count("*").alias("holders")
    )
    star_edges = salted_join(
        postings, signature_stats.filter("holders > 1"), ["signature"], spread_by="node"
    )
    cluster_roots = find_connected_components(star_edges.select("node", "leader"))
    node_clusters = cluster_roots.union(
        cluster_roots.select("root", "root").distinct()
    ).toDF("node", "cluster")
    members = node_clusters.join(nodes.select("node", "n_shingles"), "node")
    members, metrics = stage_with_metrics(
        _assign_blocks(members, ["cluster"], similarity), blocks=F.max("blocks")
    )

    block = col("block")
    last_tile = greatest(col("blocks") - 2, lit(0))
    tile = explode(
        sequence(greatest(block - 1, lit(0)), least(block, last_tile))
    ).alias("tile")
    tiles = members.select(
        "node", "cluster", tile, lit(0).alias("side"), col("node").alias("label")
    )
    roots = find_connected_components(_compare_tiles(tiles, nodes, similarity))
    if (metrics["blocks"] or 0) <= 2:
        return roots
    unresolved = staged(
        _with_root(members.filter("blocks > 2").drop("block", "blocks"), roots, "label")
    )
    return find_connected_components(
        roots.union(
            _compare_tiles(
                _build_candidate_tiles(unresolved, nodes, similarity), nodes, similarity
            )
        )
    )


def _build_candidate_tiles(
    members: DataFrame, nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Pair each node with the blocks that share a signature with it, unless both are in the largest component.

    The largest component of each cluster is assigned separate blocks with negative ids.
    """
    component_sizes = members.groupBy("cluster", "label").count()
    largest_components = component_sizes.groupBy("cluster").agg(
        max_by("label", struct("count", "label")).alias("largest")
    )
    members_with_largest = salted_join(
        members, largest_components, ["cluster"], spread_by="node"
    )
    flagged_members = members_with_largest.withColumn(
        "inside", col("label") == col("largest")
    )
    members_with_block = _assign_blocks(
        flagged_members, ["cluster", "inside"], similarity
    )
    side = when(col("inside"), -1 - col("block")).otherwise(col("block")).alias("side")
    node_blocks = staged(members_with_block.select("node", "cluster", "label", side))

    postings = node_blocks.join(nodes, "node").select(
        *node_blocks.columns, explode("signatures").alias("signature")
    )
    signature_blocks = postings.select(
        "signature", col("side").alias("other")
    ).distinct()
    blocks_outside_largest = signature_blocks.filter("other >= 0")
    candidate_tiles = (
        salted_join(
            postings.filter("side < 0"),
            blocks_outside_largest,
            ["signature"],
            spread_by="node",
        )
        .union(
            salted_join(
                postings.filter("side >= 0"),
                signature_blocks,
                ["signature"],
                spread_by="node",
            )
        )
        .select(
            *node_blocks.columns,
            struct(least("side", "other"), greatest("side", "other")).alias("tile"),
        )
    )
    return candidate_tiles.distinct()


def _assign_blocks(
    members: DataFrame, group_keys: list[str], similarity: SimilarityConfig
) -> DataFrame:
    """Add the number of ``blocks`` that each group needs, and hash each member to a ``block``."""
    block_fraction = greatest(
        col("n_shingles") / similarity.block_shingles, lit(1 / _NODES_PER_BLOCK)
    )
    block_counts = members.groupBy(*group_keys).agg(
        ceil(F.sum(least(block_fraction, lit(1.0)))).alias("blocks")
    )
    members_with_counts = salted_join(
        members, block_counts, group_keys, spread_by="node"
    )
    return members_with_counts.withColumn("block", pmod(xxhash64("node"), "blocks"))


def _with_root(df: DataFrame, roots: DataFrame, output_col: str) -> DataFrame:
    return df.join(roots, "node", "left").select(
        *df.columns, coalesce("root", "node").alias(output_col)
    )


def _compare_tiles(
    tiles: DataFrame, nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compare the nodes within each tile and return edges between the component labels of matching nodes."""

    def compare_tile(tile: pa.Table) -> pa.Table:
        return _build_spanning_forest(tile.sort_by("side"), similarity)

    enriched_tiles = tiles.join(
        nodes.select("node", "signatures", "text"), "node"
    ).drop("node")
    return enriched_tiles.groupBy("cluster", "tile").applyInArrow(
        compare_tile, "node long, root long"
    )


def _build_spanning_forest(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Build a spanning forest of the matches between a tile's two sides, or within its only side."""
    sides = tile["side"].to_numpy()
    initial_labels = tile["label"].to_numpy()
    sets = similarity.sets(to_contiguous_array(tile["text"]))
    signature_lists = to_contiguous_array(tile["signatures"])
    shingle_bitsets = _build_bitsets(sets.values, sets.sizes)
    sizes = sets.sizes
    threshold = similarity.fraction
    signature_bitsets = _build_bitsets(
        signature_lists.flatten().to_numpy(), signature_lists.value_lengths().to_numpy()
    )

    labels = initial_labels.copy()
    right_start = np.searchsorted(sides, sides[-1])
    for node in range(right_start or len(labels) - 1):
        start = max(node + 1, right_start)
        candidates = start + np.flatnonzero(labels[start:] != labels[node])
        candidates = candidates[
            _count_shared_bits(signature_bitsets, node, candidates) > 0
        ]
        overlap = _count_shared_bits(shingle_bitsets, node, candidates)
        is_match = (
            overlap * threshold.denominator
            >= (sizes[node] + sizes[candidates] - overlap) * threshold.numerator
        )
        if is_match.any():
            labels_to_merge = np.append(labels[candidates[is_match]], labels[node])
            labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
    changed_labels, first_indices = np.unique(
        initial_labels[labels != initial_labels], return_index=True
    )
    return pa.table(
        {
            "node": changed_labels,
            "root": labels[labels != initial_labels][first_indices],
        }
    )


def _build_bitsets(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Encode each set as a row of 64-bit words, with one bit per value that occurs in multiple sets."""
    _, value_ids, counts = np.unique(values, return_inverse=True, return_counts=True)
    is_shared = (counts > 1)[value_ids]
    bit_positions = sizes_to_offsets(counts > 1)
    row = np.arange(len(sizes)).repeat(sizes)[is_shared]
    bit = bit_positions[value_ids[is_shared]]
    n_words = bit_positions[-1] // 64 + 1
    bitsets = np.zeros(len(sizes) * n_words, np.int64)
    np.bitwise_or.at(bitsets, row * n_words + (bit >> 6), 1 << (bit & 63))
    return bitsets.view(np.uint64).reshape(-1, n_words)


def _count_shared_bits(
    bitsets: np.ndarray, row: int, other_rows: np.ndarray
) -> np.ndarray:
    word_indices = np.flatnonzero(bitsets[row])
    return np.bitwise_count(
        bitsets[other_rows[:, None], word_indices] & bitsets[row, word_indices]
    ).sum(axis=1, dtype=np.int64)
