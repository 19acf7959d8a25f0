"""Exact substring deduplication across a corpus, using a partitioned suffix array.

A *window* is ``min_length`` consecutive bytes of one text. Its *anchor* is its minimizer: the minimum hash of its
substrings of about a third that length. Adjacent windows usually share an anchor, and together form a *segment*.
Identical windows have the same anchor, so suffixes with different anchors never need to be compared:

1. Count anchors across the corpus. A segment with a unique anchor can only contain repeats of itself.
2. Shuffle the candidate segments by anchor. Each task scans its sorted suffixes for maximal repeats.
3. Handle skewed anchors, which are too frequent for one task, by exploding their segments into individual windows
   (the deepest level of the same suffix tree), which Spark groups with partial aggregation.

Hashes are only used for partitioning. Duplicates are confirmed by comparing bytes.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_xor,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    lag,
    lit,
    md5,
    min_by,
    nullif,
    sequence,
    struct,
    substring,
    xxhash64,
)

from shoptrail.llm.arrays import (
    Ragged,
    to_contiguous_array,
    expand_list_indices,
    merge_ranges,
    mix64,
    sizes_to_offsets,
    flag_run_starts,
    slice_by_size,
)
from shoptrail.llm.shards import (
    DOC_KEY_COLUMNS,
    NULL_ID_SENTINEL,
    SHARD_BYTES,
    identity,
    map_with_counts,
    shard_documents,
)
from shoptrail.llm.suffix_arrays import maximal_repeats
from shoptrail.llm.tasks import freeing_shuffles, apply_text_udf, release_memory
from shoptrail.llm.texts import ODD_MULTIPLIER, TextBuffer, iter_text_chunks
from shoptrail.operators.groups import first_per_key
from shoptrail.operators.skew import salted_join
from shoptrail.runtime import staged

_POSITION_COLUMNS = [*DOC_KEY_COLUMNS, "start"]
_SPAN_SCHEMA = "doc long, variant long, start long, end long"
_PASSAGE_SCHEMA = "doc long, variant long, start long, bytes binary"
_SEGMENTS_PER_BATCH = 512


@dataclass(frozen=True)
class RepeatSearchConfig:
    """Minimum repeat length and partitioning settings. Only ``min_length`` affects which bytes count as repeated."""

    min_length: int = 100
    # Anchors with more segments than this are treated as skewed, and their segments are exploded into windows.
    anchor_segments: int = 4096
    shard_bytes: int = SHARD_BYTES

    def __post_init__(self):
        if self.min_length < 8:
            raise ValueError(
                f"repeats must be at least 8 bytes long, not {self.min_length}"
            )


class _Segments(NamedTuple):
    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    keys: np.ndarray
    is_periodic: np.ndarray


def mark_repeats(
    docs: DataFrame, search: RepeatSearchConfig = RepeatSearchConfig()
) -> DataFrame:
    """Add ``repeated_spans``, the maximal UTF-8 byte ranges that repeat earlier text, and ``kept_bytes``, the rest.

    A byte is repeated if it lies in a window that also occurs earlier, either in a document with a smaller id or
    in the same document, including overlapping occurrences. Spans have a ``start`` and an exclusive ``end``.

    Null and short texts have no spans. Null ids sort last, and different texts with the same id are ordered by hash.
    Rows with the same id and text count as one document and get the same result. Empty input gives empty output.
    """
    spans = arrow_udf(_merge_spans, "array<struct<start: long, end: long>>")(
        "start", "end"
    )
    kept_bytes = apply_text_udf(
        _remove_byte_spans, "binary", "row.text", "start", "end"
    )
    row = (
        col("row")
        .withField("repeated_spans", spans)
        .withField("kept_bytes", kept_bytes)
    )
    return _with_repeat_spans(docs, search).select(row.alias("row")).select("row.*")


def remove_repeats(
    docs: DataFrame, search: RepeatSearchConfig = RepeatSearchConfig()
) -> DataFrame:
    """Remove the ``mark_repeats`` spans from ``text``, dropping partially covered characters and preserving nulls."""
    row = col("row").withField(
        "text", apply_text_udf(_remove_text_spans, "string", "row.text", "start", "end")
    )
    return _with_repeat_spans(docs, search).select(row.alias("row")).select("row.*")


def find_repeat_groups(
    docs: DataFrame, search: RepeatSearchConfig = RepeatSearchConfig()
) -> DataFrame:
    """Return ``repeat_id``, ``length``, ``doc_id`` and ``start`` for each occurrence of a repeat, including the first.

    Repeats are maximal within their segments, and overlapping repeats are merged if they always occur together.
    A passage therefore forms one group, or a chain of groups if part of it has additional occurrences. Any two
    identical windows lie at the same offset in two occurrences of some group. Edge cases are handled as in
    ``mark_repeats``.
    """
    with freeing_shuffles(docs.sparkSession):
        segments = _find_candidate_segments(docs, search)
        occurrences = _map_anchor_groups(
            segments,
            partial(_find_all_occurrences, min_length=search.min_length),
            _PASSAGE_SCHEMA,
        )
        passages = occurrences.union(
            _explode_windows(segments.filter("is_crowded"), search.min_length)
        )
        pieces = passages.select(
            md5("bytes").alias("piece"),
            F.length("bytes").alias("length"),
            *_POSITION_COLUMNS,
        )
        return _merge_overlapping_pieces(staged(pieces.distinct()))


def _with_repeat_spans(docs: DataFrame, search: RepeatSearchConfig) -> DataFrame:
    """Return each document as a ``row`` struct, with ``start`` and ``end`` arrays of possibly overlapping repeats."""
    with freeing_shuffles(docs.sparkSession):
        segments = _find_candidate_segments(docs, search)
        duplicates = _map_anchor_groups(
            segments,
            partial(_find_duplicate_occurrences, min_length=search.min_length),
            _SPAN_SCHEMA,
        )
        spans = staged(
            duplicates.union(
                _find_duplicate_windows(
                    segments.filter("is_crowded"), search.min_length
                )
            )
        )
    spans_by_doc = spans.groupBy(*DOC_KEY_COLUMNS).agg(
        *(collect_list(name).alias(name) for name in ("start", "end"))
    )
    return docs.select(struct("*").alias("row"), *identity()).join(
        spans_by_doc, DOC_KEY_COLUMNS, "left"
    )


def _merge_overlapping_pieces(pieces: DataFrame) -> DataFrame:
    """Merge overlapping pieces with the same signature (``shape``): their occurrence positions relative to the first."""
    piece_stats = pieces.groupBy("piece").agg(
        F.min(struct(*_POSITION_COLUMNS)).alias("first"),
        count("*").alias("occurrences"),
    )
    repeated = staged(
        salted_join(
            pieces, piece_stats.filter("occurrences > 1"), ["piece"], spread_by="doc"
        )
    )
    signature = bit_xor(
        xxhash64(*DOC_KEY_COLUMNS, col("start") - col("first.start"))
    ).alias("shape")
    signatures = (
        repeated.groupBy("piece", "first", "length")
        .agg(signature)
        .select("piece", "shape", "first.*", "length")
    )

    group_keys = [*DOC_KEY_COLUMNS, "shape"]
    end = col("start") + col("length")
    window_spec = Window.partitionBy(*group_keys).orderBy("start", "length")
    previous_max_end = F.max(end).over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_start_flag = signatures.withColumn("opens", col("start") > previous_max_end)
    with_chain_id = with_start_flag.withColumn(
        "chain", count_if("opens").over(window_spec)
    )
    chains = with_chain_id.groupBy(*group_keys, "chain").agg(
        min_by("piece", struct("start", "length")).alias("piece"),
        (F.max(end) - F.min("start")).alias("length"),
    )
    merged = salted_join(
        repeated.drop("length"),
        chains.select("piece", "length"),
        ["piece"],
        spread_by="doc",
    )
    doc_id = nullif("doc", lit(NULL_ID_SENTINEL)).alias("doc_id")
    return merged.select(col("piece").alias("repeat_id"), "length", doc_id, "start")


def _find_candidate_segments(docs: DataFrame, search: RepeatSearchConfig) -> DataFrame:
    """Return the position, ``bytes``, ``anchor`` and skew flag (``is_crowded``) of each segment that may repeat."""

    def select_candidates(
        shard: pa.Table, segments: _Segments, counts: np.ndarray
    ) -> pa.Table:
        is_candidate = (counts > 1) | segments.is_periodic
        row, start, end, anchor, _ = (column[is_candidate] for column in segments)
        texts = shard["text"].cast(pa.binary()).to_pylist()
        segment_bytes = [
            texts[i][a:b]
            for i, a, b in zip(row.tolist(), start.tolist(), end.tolist(), strict=True)
        ]
        routing_columns = {
            "anchor": anchor.view(np.int64),
            "is_crowded": counts[is_candidate] > search.anchor_segments,
        }
        return _build_keyed_table(
            shard,
            row,
            start=start,
            bytes=pa.array(segment_bytes, pa.binary()),
            **routing_columns,
        )

    shards = shard_documents(docs, search.shard_bytes)
    extract_segments = partial(_extract_segments, min_length=search.min_length)
    return staged(
        map_with_counts(
            shards,
            extract_segments,
            select_candidates,
            f"{_PASSAGE_SCHEMA}, anchor long, is_crowded boolean",
        )
    )


def _extract_segments(texts: pa.ChunkedArray, min_length: int) -> _Segments:
    anchor_bytes = 8 * max(min_length // 24, 1)
    hashes_per_window = min_length - anchor_bytes + 1
    chunk_segments, row_offset = [], 0
    for chunk in map(TextBuffer, iter_text_chunks(texts)):
        hashes = _hash_substrings(chunk, anchor_bytes)
        anchors = _sliding_window_min(hashes, hashes_per_window)
        starts = chunk.offsets[:-1]
        ends = chunk.offsets[1:] - min_length
        is_run_start = flag_run_starts(anchors)
        is_run_start[starts[starts < ends]] = True
        run_starts = np.flatnonzero(is_run_start)
        run_rows = np.searchsorted(chunk.offsets, run_starts, side="right") - 1
        run_ends = np.minimum(np.append(run_starts, len(anchors))[1:], ends[run_rows])

        # Periodic text can keep the same anchor indefinitely, so split its runs at the maximum non-periodic length.
        run_idx, split_idx = expand_list_indices(
            np.maximum(run_ends - run_starts + hashes_per_window - 1, 0)
            // hashes_per_window
        )
        row = run_rows[run_idx]
        start = run_starts[run_idx] + split_idx * hashes_per_window
        end = np.minimum(start + hashes_per_window, run_ends[run_idx]) + min_length - 1
        # Every window in a segment contains the last window's first substring, so it recurs if two windows are equal.
        lookahead = sliding_window_view(
            np.pad((hashes >> 32).astype(np.uint32), (0, hashes_per_window)),
            hashes_per_window,
        )[end - min_length]
        is_periodic = (lookahead[:, 1:] == lookahead[:, :1]).any(axis=1)
        chunk_segments.append(
            (
                row + row_offset,
                start - starts[row],
                end - starts[row],
                mix64(anchors[start]),
                is_periodic,
            )
        )
        row_offset += len(chunk)
    return _Segments(*map(np.concatenate, zip(*chunk_segments, strict=True)))


def _hash_substrings(texts: TextBuffer, length: int) -> np.ndarray:
    """Hash the ``length`` bytes starting at each position. ``length`` must be a multiple of 8."""
    blocks = texts.octets * ODD_MULTIPLIER
    blocks ^= blocks >> 32
    hashes = blocks
    for shift in range(8, length, 8):
        hashes = hashes[:-8] * ODD_MULTIPLIER
        hashes += blocks[shift:]
    return hashes


def _sliding_window_min(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the minimum of the ``window_size`` values starting at each position."""
    minima, covered = values, 1
    while step := min(covered, window_size - covered):
        minima = np.minimum(minima[:-step], minima[step:])
        covered += step
    return minima


def _map_anchor_groups(
    segments: DataFrame, scan_fn: Callable[[pa.Table], Iterator[pa.Table]], schema: str
) -> DataFrame:
    """Apply ``scan_fn`` to batches of complete anchor groups, excluding skewed anchors."""

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_memory()
        for anchor_batch in _rebatch_by_anchor(batches):
            for result in scan_fn(anchor_batch):
                yield from result.to_batches()

    partitioned = (
        segments.filter("not is_crowded")
        .drop("is_crowded")
        .repartition("anchor")
        .sortWithinPartitions("anchor")
    )
    return partitioned.mapInArrow(scan_partition, schema)


def _rebatch_by_anchor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rebatch rows sorted by anchor so that no anchor group is split across batches."""
    pending = []
    for batch in batches:
        table = pa.Table.from_batches([*pending, batch])
        group_offsets = np.append(
            np.flatnonzero(flag_run_starts(table["anchor"].to_numpy())), len(table)
        )
        *slices, last_slice = slice_by_size(np.diff(group_offsets), _SEGMENTS_PER_BATCH)
        yield from (
            table[group_offsets[groups.start] : group_offsets[groups.stop]]
            for groups in slices
        )
        pending = table[group_offsets[last_slice.start] :].to_batches()
    if pending:
        yield pa.Table.from_batches(pending)


def _find_duplicate_occurrences(
    segments: pa.Table, min_length: int
) -> Iterator[pa.Table]:
    """Yield the spans of all occurrences of each repeat except the first."""
    doc, variant, start = (segments[name].to_numpy() for name in _POSITION_COLUMNS)
    order = np.lexsort((variant, doc))
    is_doc_start = flag_run_starts(doc[order]) | flag_run_starts(variant[order])
    # Pack each position into one sort key: document rank in the high 32 bits, byte offset in the low 32.
    packed_starts = start.copy()
    packed_starts[order] += np.cumsum(is_doc_start) - 1 << 32
    for repeats in maximal_repeats(to_contiguous_array(segments["bytes"]), min_length):
        positions = packed_starts[repeats.string] + repeats.start
        is_duplicate = positions > np.minimum.reduceat(
            positions, repeats.groups[:-1]
        ).repeat(np.diff(repeats.groups))
        starts, ends = merge_ranges(
            positions[is_duplicate], (positions + repeats.length)[is_duplicate]
        )
        yield _build_keyed_table(
            segments,
            order[is_doc_start][starts >> 32],
            start=starts & 0xFFFFFFFF,
            end=ends & 0xFFFFFFFF,
        )


def _find_all_occurrences(segments: pa.Table, min_length: int) -> Iterator[pa.Table]:
    segment_bytes = segments["bytes"].to_pylist()
    start = segments["start"].to_numpy()
    for repeats in maximal_repeats(to_contiguous_array(segments["bytes"]), min_length):
        repeat_bytes = [
            segment_bytes[repeats.string[i]][repeats.start[i] :][: repeats.length[i]]
            for i in repeats.groups[:-1]
        ]
        group_idx, _ = expand_list_indices(np.diff(repeats.groups))
        passages = pa.array(repeat_bytes, pa.binary()).take(group_idx)
        yield _build_keyed_table(
            segments,
            repeats.string,
            start=start[repeats.string] + repeats.start,
            bytes=passages,
        )


def _build_keyed_table(
    source: pa.Table, row_indices: np.ndarray, **columns: np.ndarray | pa.Array
) -> pa.Table:
    """Build a table of the document keys at ``row_indices`` in ``source``, followed by ``columns``."""
    return pa.table(
        {name: source[name].to_numpy()[row_indices] for name in DOC_KEY_COLUMNS}
        | columns
    )


def _find_duplicate_windows(segments: DataFrame, min_length: int) -> DataFrame:
    """Return the spans of duplicate windows. Only the first of several identical segments needs to be exploded.

    Every window other than a first occurrence is a duplicate, so a segment's spans are the runs of windows between
    its boundaries (``stop``): the first occurrences it contains, and its end.
    """
    deduplicated = staged(
        _keep_first_occurrences(segments.select(*_POSITION_COLUMNS, "bytes"))
    ).withColumn("segment", col("start"))
    first_windows = _keep_first_occurrences(
        _explode_windows(deduplicated, min_length, "segment")
    ).select(*DOC_KEY_COLUMNS, "segment", "start")
    segment_ends = segments.select(
        *_POSITION_COLUMNS, col("start") + F.length("bytes") - min_length + 1
    )
    boundaries = first_windows.union(segment_ends).toDF(
        *DOC_KEY_COLUMNS, "segment", "stop"
    )
    previous_stop = lag("stop").over(
        Window.partitionBy(*DOC_KEY_COLUMNS, "segment").orderBy("stop")
    )
    runs = boundaries.withColumn(
        "start", coalesce(previous_stop + 1, "segment")
    ).filter("start < stop")
    return runs.select(*_POSITION_COLUMNS, (col("stop") - 1 + min_length).alias("end"))


def _keep_first_occurrences(passages: DataFrame) -> DataFrame:
    return first_per_key(passages, ["bytes"], _POSITION_COLUMNS)


def _explode_windows(
    segments: DataFrame, min_length: int, *extra_columns: str
) -> DataFrame:
    exploded = segments.withColumn(
        "shift", explode(sequence(lit(0), F.length("bytes") - min_length))
    )
    window_bytes = substring("bytes", col("shift") + 1, min_length)
    return exploded.select(
        *DOC_KEY_COLUMNS,
        (col("start") + col("shift")).alias("start"),
        window_bytes.alias("bytes"),
        *extra_columns,
    )


def _merge_ranges_by_row(
    starts: pa.Array, ends: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge the ranges within each row and return their flattened starts and ends, plus the row offsets."""
    row_keys = (
        np.arange(len(starts)).repeat(starts.value_lengths().fill_null(0).to_numpy())
        << 32
    )
    merged_starts, merged_ends = merge_ranges(
        row_keys + starts.flatten().to_numpy(), row_keys + ends.flatten().to_numpy()
    )
    return (
        merged_starts & 0xFFFFFFFF,
        merged_ends & 0xFFFFFFFF,
        sizes_to_offsets(np.bincount(merged_starts >> 32, minlength=len(starts))),
    )


def _merge_spans(starts: pa.Array, ends: pa.Array) -> pa.Array:
    starts, ends, offsets = _merge_ranges_by_row(starts, ends)
    return Ragged(
        pa.record_batch({"start": starts, "end": ends}).to_struct_array(), offsets
    ).to_lists()


def _iter_retained_parts(
    texts: pa.Array, starts: pa.Array, ends: pa.Array
) -> Iterator[list[bytes]]:
    starts, ends, offsets = (
        values.tolist() for values in _merge_ranges_by_row(starts, ends)
    )
    for scalar, (lo, hi) in zip(
        texts.cast(pa.binary()), pairwise(offsets), strict=True
    ):
        text = scalar.as_py() or b""
        yield [
            text[a:b]
            for a, b in zip([0, *ends[lo:hi]], [*starts[lo:hi], len(text)], strict=True)
        ]


def _remove_byte_spans(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
    return pa.array(
        [b"".join(parts) for parts in _iter_retained_parts(texts, starts, ends)],
        pa.binary(),
    )


def _remove_text_spans(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
    deduplicated = [
        "".join(part.decode(errors="ignore") for part in parts)
        for parts in _iter_retained_parts(texts, starts, ends)
    ]
    return pa.array(deduplicated, pa.string(), mask=texts.is_null())
