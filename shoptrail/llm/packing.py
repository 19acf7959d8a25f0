"""Pack documents into full training sequences with balanced compute cost.

With attention masked to each document, a piece of ``n`` tokens has a linear cost for the dense layers and a quadratic
cost for attention. Full sequences can therefore vary widely in cost, and a training step waits for the slowest one.
Pieces are assigned greedily, longest first, to the lowest-cost sequence with enough remaining capacity.
"""

import heapq
import os
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    collect_list,
    concat,
    lit,
    struct,
)
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from shoptrail.llm.arrays import Ragged, sizes_to_offsets
from shoptrail.llm.shards import DOC_KEY_COLUMNS, shard_documents
from shoptrail.llm.tasks import release_memory
from shoptrail.llm.units import encode_by_units

_PIECE_SCHEMA = """doc_id long, doc_tokens long, start long, length long, sequence_id long, offset long, cost double,
    ids binary"""
_MAX_CACHED_UNITS = 1_000_000
_UNITS_PER_BATCH = 2_000


@dataclass(frozen=True)
class PackingConfig:
    """Sequence packing settings and the cost model for a piece."""

    capacity: int = 2048
    end_id: int = 1
    # Token count at which attention costs as much as the dense layers: about 12 times the model's hidden size.
    break_even_tokens: int = 12 * 1024
    # Bytes of text per shard. Each shard is packed independently and leaves less than one sequence of padding.
    shard_bytes: int = 8 << 20

    def __post_init__(self):
        if self.capacity < 1:
            raise ValueError(
                f"a sequence must hold at least one token, not {self.capacity}"
            )

    def cost(self, length: int | np.ndarray) -> float | np.ndarray:
        return length + length * length / self.break_even_tokens


class Placement(NamedTuple):
    """An assignment of ``length`` tokens of a ``document``, beginning at ``start``, to ``offset`` in a ``sequence``."""

    document: int
    start: int
    length: int
    sequence: int
    offset: int


def pack_documents(
    docs: DataFrame, tokenizer_path: str, config: PackingConfig = PackingConfig()
) -> DataFrame:
    """Tokenize each ``text``, append the EOS token, and assign every token to exactly one piece of a sequence.

    Returns one row per piece: its ``doc_id`` and that document's ``doc_tokens``; its ``start`` in the document,
    ``length`` and ``cost``; its ``sequence_id`` and ``offset`` in the sequence (contiguous from 0); and its token
    ``ids`` as little-endian 32-bit integers. Sequence ids are unique but not consecutive. The tokenizer is read from
    a local JSON file and broadcast to the executors.

    Null text is treated as empty and yields only the EOS token. Every row is packed, including duplicates. The result
    is deterministic and independent of input partitioning. Empty input returns no rows.
    """
    definition = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )

    def pack(shard: pa.Table) -> pa.Table:
        release_memory()
        return _pack_shard(
            shard.sort_by([(name, "ascending") for name in DOC_KEY_COLUMNS]),
            _load_encoder(definition.value),
            config,
        )

    return (
        shard_documents(docs, config.shard_bytes)
        .rows.groupBy("shard")
        .applyInArrow(pack, _PIECE_SCHEMA)
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its unpadded ``ids``, ``cost``, and piece ``lengths`` for the attention mask."""
    sorted_pieces = array_sort(collect_list(struct("offset", "length", "ids")))
    ids = aggregate(
        sorted_pieces["ids"], lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    aggregations = (
        ids.alias("ids"),
        F.sum("cost").alias("cost"),
        sorted_pieces["length"].alias("lengths"),
    )
    return pieces.groupBy("sequence_id").agg(*aggregations)


def place(doc_lengths: list[int], config: PackingConfig) -> list[Placement]:
    """Bin-pack documents of the given lengths into the minimum number of sequences.

    An oversized document fills whole sequences first. A piece that fits in no sequence is split to fill the one with
    the most remaining capacity. Ties are broken by lowest document index and lowest sequence index.
    """
    capacity = config.capacity
    placements = []
    pending_pieces = []
    for document, length in enumerate(doc_lengths):
        for start in range(0, length - capacity + 1, capacity):
            placements.append(Placement(document, start, capacity, len(placements), 0))
        if remainder := length % capacity:
            pending_pieces.append((-remainder, document, length - remainder))
    heapq.heapify(pending_pieces)

    # Two min-heaps: sequences that can fit the current piece, keyed by cost, and the rest, keyed by tokens used.
    cost_heap = [
        (0.0, sequence, 0)
        for sequence in range(len(placements), -(-sum(doc_lengths) // capacity))
    ]
    usage_heap = []
    while pending_pieces:
        neg_length, document, start = heapq.heappop(pending_pieces)
        piece_length = -neg_length
        while usage_heap and usage_heap[0][0] + piece_length <= capacity:
            heapq.heappush(cost_heap, heapq.heappop(usage_heap)[::-1])
        cost, sequence, used_tokens = (
            heapq.heappop(cost_heap) if cost_heap else heapq.heappop(usage_heap)[::-1]
        )
        length = min(piece_length, capacity - used_tokens)
        placements.append(Placement(document, start, length, sequence, used_tokens))
        heapq.heappush(
            usage_heap, (used_tokens + length, sequence, cost + config.cost(length))
        )
        if length < piece_length:
            heapq.heappush(
                pending_pieces, (length - piece_length, document, start + length)
            )
    return placements


def _pack_shard(
    shard: pa.Table, encoder: "_Encoder", config: PackingConfig
) -> pa.Table:
    tokens = encoder.encode(shard["text"])
    release_memory()
    ids = np.insert(tokens.values, tokens.offsets[1:], config.end_id).astype("<u4")
    doc_lengths = tokens.sizes + 1
    document, start, length, sequence, offset = np.array(
        sorted(place(doc_lengths.tolist(), config))
    ).T.copy()
    return pa.table(
        {
            "doc_id": shard["doc_id"].take(document),
            "doc_tokens": doc_lengths[document],
            "start": start,
            "length": length,
            "sequence_id": shard["shard"][0].as_py() << 32 | sequence,
            "offset": offset,
            "cost": config.cost(length),
            "ids": Ragged(ids, sizes_to_offsets(length)).to_binary(),
        }
    )


@lru_cache(maxsize=1)
def _load_encoder(definition: str) -> "_Encoder":
    # Disable tokenizer parallelism because Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return _Encoder(Tokenizer.from_str(definition))


class _Encoder:
    """A tokenizer wrapper that caches token ids per word, provided tokens never cross word boundaries."""

    def __init__(self, tokenizer: Tokenizer):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        pre_tokenizer = tokenizer.pre_tokenizer
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        self._splits_words = (
            isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not (pre_tokenizer.add_prefix_space or tokenizer.normalizer)
            and not any(
                " " in token.content or token.lstrip or token.rstrip
                for token in added_tokens
            )
        )
        self._tokenizer = tokenizer
        self._units = self._ids = pa.array([], pa.binary())

    def encode(self, texts: pa.ChunkedArray) -> Ragged:
        """Return the token ids of each text. A space next to a visible ASCII character always starts a new token."""
        text_bytes = Ragged.from_binary(texts)
        is_visible = text_bytes.values - 0x21 <= 0x7E - 0x21
        precedes_visible = np.roll(is_visible, -1)
        precedes_visible[text_bytes.offsets[1:][text_bytes.sizes > 0] - 1] = False
        is_boundary = (
            (text_bytes.values == 0x20)
            & (np.roll(is_visible, 1) | precedes_visible)
            & self._splits_words
        )
        return encode_by_units(
            text_bytes,
            is_boundary,
            self._remembered if self._splits_words else self._tokenized,
        )

    def _remembered(self, units: pa.BinaryArray) -> pa.BinaryArray:
        hit_indices = pc.index_in(self._units, units)
        cache_indices = np.full(len(units), -1)
        cache_indices[hit_indices.drop_null().to_numpy()] = np.flatnonzero(
            hit_indices.is_valid()
        )
        cache_misses = units.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._units) + np.arange(
            len(cache_misses)
        )
        ids = pa.concat_arrays([self._ids, self._tokenized(cache_misses)])
        if (
            len(self._units) < _MAX_CACHED_UNITS
            and self._units.nbytes < 32 * _MAX_CACHED_UNITS
        ):
            self._units, self._ids = pa.concat_arrays([self._units, cache_misses]), ids
        return ids.take(cache_indices)

    def _tokenized(self, units: pa.BinaryArray) -> pa.BinaryArray:
        batches = [pa.array([], pa.list_(pa.uint32()))]
        for start in range(0, len(units), _UNITS_PER_BATCH):
            texts = [
                unit.decode(errors="replace")
                for unit in units[start : start + _UNITS_PER_BATCH].to_pylist()
            ]
            encodings = self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
            batches.append(
                pa.array([encoding.ids for encoding in encodings], batches[0].type)
            )
        id_lists = pa.concat_arrays(batches)
        return Ragged(
            id_lists.flatten().to_numpy(),
            sizes_to_offsets(id_lists.value_lengths().to_numpy()),
        ).to_binary()
