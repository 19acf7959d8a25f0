"""Vectorized word splitting, shingling and 64-bit hashing for batches of texts."""

from collections.abc import Iterator
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shoptrail.llm.arrays import (
    Ragged,
    to_contiguous_array,
    expand_list_indices,
    mix64,
    sizes_to_offsets,
    flag_run_starts,
    slice_by_size,
    segment_sums,
)

# Bytes of text processed at a time, sized so that temporary arrays fit in the CPU cache.
CHUNK_BYTES = 1 << 18

ODD_MULTIPLIER = 0x9E3779B97F4A7C15
_MULTIPLIER_INVERSE = pow(ODD_MULTIPLIER, -1, 1 << 64)


def iter_text_chunks(texts: pa.Array | pa.ChunkedArray) -> Iterator[pa.Array]:
    """Yield consecutive chunks of about ``CHUNK_BYTES`` each, without splitting any text."""
    texts = to_contiguous_array(texts)
    return (texts[chunk] for chunk in iter_chunk_slices(texts, CHUNK_BYTES))


def iter_chunk_slices(texts: pa.Array, chunk_bytes: int) -> Iterator[slice]:
    """Yield consecutive row slices with about ``chunk_bytes`` of text each. Texts may also be token lists."""
    sizes = (
        pc.list_value_length(texts)
        if pa.types.is_list(texts.type)
        else pc.binary_length(texts)
    )
    return slice_by_size(pc.fill_null(sizes, 0).to_numpy() + 8, chunk_bytes)


class TextBuffer:
    """A contiguous UTF-8 buffer (``data``) of newline-terminated texts. Nulls are treated as empty texts.

    Words are delimited by ASCII whitespace: the space and the control characters from tab to carriage return.
    """

    def __init__(self, texts: pa.Array):
        raw = pc.fill_null(texts.cast(pa.binary()), b"")
        self.data, self.offsets = Ragged.from_binary(
            pc.binary_join_element_wise(raw, b"", b"\n")
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @cached_property
    def octets(self) -> np.ndarray:
        """The 8-byte sliding window at each byte offset, as a little-endian uint64."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        return np.ndarray(len(self.data), "<u8", padded, strides=(1,))

    @cached_property
    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """The start and end offsets of each word in ``data``."""
        is_space = (self.data == 0x20) | (self.data - 0x09 <= 4)
        boundaries = np.flatnonzero(np.diff(is_space, prepend=True))
        return boundaries[::2], boundaries[1::2]

    @cached_property
    def word_hashes(self) -> Ragged:
        """The word hashes of each text."""
        starts, ends = self.words
        return Ragged(self.hashes(starts, ends), np.searchsorted(starts, self.offsets))

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash each byte range ``[start, end)`` of ``data``."""
        lengths = ends - starts
        block_counts = (lengths >> 3) + 1
        range_idx, block_idx = expand_list_indices(block_counts)
        offsets = sizes_to_offsets(block_counts)
        values = self.octets[starts[range_idx] + (block_idx << 3)]
        last_block = offsets[1:] - 1
        terminator = (1 << ((lengths & 7) << 3)).view(np.uint64)
        values[last_block] = values[last_block] & (terminator - 1) | terminator
        return segment_sums(
            mix64(values + block_idx.view(np.uint64) * ODD_MULTIPLIER), offsets
        )

    def phrase_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute a polynomial rolling hash of each word range ``[start, end)``. Ranges must be non-empty."""
        word_hashes = self.word_hashes.values
        powers, inverses = (
            np.full(len(word_hashes), base, np.uint64).cumprod()
            for base in (ODD_MULTIPLIER, _MULTIPLIER_INVERSE)
        )
        prefix_sums = sizes_to_offsets(word_hashes * powers)
        return mix64((prefix_sums[ends] - prefix_sums[starts]) * inverses[starts])

    def shingles(self, width: int) -> Ragged:
        """Return the hashes of each text's ``width``-word shingles, in order.

        A text with fewer than ``width`` words yields a single shingle, or none if it has no words.
        """
        word_counts = self.word_hashes.sizes
        offsets = self.word_hashes.offsets
        shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
        text_idx, position = expand_list_indices(shingle_counts)
        starts = offsets[text_idx] + position
        return Ragged(
            self.phrase_hashes(
                starts, starts + np.minimum(word_counts, width)[text_idx]
            ),
            sizes_to_offsets(shingle_counts),
        )


def to_sorted_sets(lists: Ragged) -> Ragged:
    """Sort each list in ascending order and remove its duplicates."""
    values = lists.values.copy()
    for start, end in pairwise(lists.offsets.tolist()):
        values[start:end].sort()
    is_run_start = flag_run_starts(values)
    is_run_start[lists.offsets[:-1][lists.sizes > 0]] = True
    return Ragged(values[is_run_start], sizes_to_offsets(is_run_start)[lists.offsets])
