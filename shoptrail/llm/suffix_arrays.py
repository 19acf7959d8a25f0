"""Find maximal repeats in short byte strings using an enhanced suffix array.

See Abouelhoda, Kurtz and Ohlebusch, "Replacing suffix trees with enhanced suffix arrays", 2004.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from shoptrail.llm.arrays import (
    Ragged,
    expand_list_indices,
    sizes_to_offsets,
    slice_by_size,
)

_OCCURRENCES_PER_BATCH = 200_000


class Occurrences(NamedTuple):
    """A batch of occurrences with one complete group per repeat. Group ``i`` spans rows ``groups[i]:groups[i + 1]``."""

    groups: np.ndarray
    string: np.ndarray
    start: np.ndarray
    length: np.ndarray


class _SuffixArray(NamedTuple):
    """Suffixes in lexicographic order. Duplicate strings share a single entry per suffix."""

    start: np.ndarray
    # An entry's string indices are ``strings[first_copy:first_copy + copies]``.
    first_copy: np.ndarray
    copies: np.ndarray
    strings: np.ndarray
    # Longest common prefix (LCP) length with the previous entry, and whether their preceding bytes differ.
    shared: np.ndarray
    differs_left: np.ndarray


def maximal_repeats(strings: pa.Array, min_length: int) -> Iterator[Occurrences]:
    """Yield all occurrences of every maximal repeat of at least ``min_length`` bytes, in batches.

    A repeat is maximal if its occurrences cannot all be extended by the same byte, either to the left or to the
    right. A string boundary never matches anything. Every string must be at least ``min_length`` bytes long.
    """
    suffixes = _suffix_array(strings, min_length)
    lengths, starts, ends = _left_diverse_intervals(suffixes, min_length)
    copy_offsets = sizes_to_offsets(suffixes.copies)
    group_sizes = copy_offsets[ends] - copy_offsets[starts]
    for batch in slice_by_size(group_sizes, _OCCURRENCES_PER_BATCH):
        group_idx, rank = expand_list_indices(ends[batch] - starts[batch])
        entries = starts[batch][group_idx] + rank
        parent_idx, copy_idx = expand_list_indices(suffixes.copies[entries])
        entry_idx = entries[parent_idx]
        string_idx = suffixes.strings[suffixes.first_copy[entry_idx] + copy_idx]
        yield Occurrences(
            sizes_to_offsets(group_sizes[batch]),
            string_idx,
            suffixes.start[entry_idx],
            lengths[batch][group_idx][parent_idx],
        )


def _suffix_array(strings: pa.Array, min_length: int) -> _SuffixArray:
    """Build an enhanced suffix array over the suffixes of at least ``min_length`` bytes.

    Strings are deduplicated before sorting. Only the full-length suffix of a duplicated string gets a second entry,
    representing the remaining copies, so that it forms an LCP interval even if it matches no other string.
    """
    encoded = strings.dictionary_encode()
    unique_strings = Ragged.from_binary(encoded.dictionary)
    codes = encoded.indices.to_numpy()
    sizes = unique_strings.sizes
    counts = np.bincount(codes)
    string_idx, rank = expand_list_indices(sizes - min_length + 1 + (counts > 1))
    rank -= (counts > 1)[string_idx]
    start = np.maximum(rank, 0)
    first_copy = sizes_to_offsets(counts)[string_idx] + (rank < 0)
    copies = np.where(rank == 0, 1, counts[string_idx] - (rank < 0))

    # The sort key is the zero-padded suffix followed by its length, so that a suffix sorts before its extensions.
    width = sizes.max() + 4
    padded = np.zeros((len(sizes), 2 * width), np.uint8)
    padded[np.arange(2 * width) < sizes[:, None]] = unique_strings.values
    keys = sliding_window_view(padded, width, axis=1)[string_idx, start]
    length = sizes[string_idx] - start
    keys[:, -4:] = length.astype(">u4")[:, None].view(np.uint8)
    order = np.argsort(keys.view(f"S{width}").ravel(), kind="stable")
    keys = keys[order]
    string_idx = string_idx[order]
    start = start[order]
    length = length[order]

    mismatches = keys[1:] != keys[:-1]
    mismatches[:, -1] = True
    lcp = np.minimum(mismatches.argmax(axis=1), np.minimum(length[1:], length[:-1]))
    prev_byte = padded[string_idx, start - 1]
    differs_left = (
        (prev_byte[1:] != prev_byte[:-1]) | (start[1:] == 0) | (start[:-1] == 0)
    )
    rows_by_string = np.argsort(codes, kind="stable")
    return _SuffixArray(
        start,
        first_copy[order],
        copies[order],
        rows_by_string,
        np.append(0, lcp),
        np.append(False, differs_left),
    )


def _left_diverse_intervals(suffixes: _SuffixArray, min_length: int) -> np.ndarray:
    """Return the prefix lengths, starts and exclusive ends of the LCP intervals that are maximal repeats.

    Traverses the LCP interval tree bottom-up with a stack. An interval is left-diverse if two adjacent entries have
    different preceding bytes, so left diversity propagates from child to parent. Subtrees without it are skipped.
    """
    meets_min_lcp = suffixes.shared >= min_length
    subtree_ids = np.cumsum(~meets_min_lcp)
    entries = np.flatnonzero(
        np.isin(
            subtree_ids,
            subtree_ids[meets_min_lcp & suffixes.differs_left],
            kind="table",
        )
    )
    depths = np.append(suffixes.shared * meets_min_lcp, 0)[entries + 1]
    left_mismatches = np.append(suffixes.differs_left, False)[entries + 1]

    intervals, stack = [], [(0, 0, False)]
    for entry, depth, differs_left in zip(
        entries.tolist(), depths.tolist(), left_mismatches.tolist(), strict=True
    ):
        start, is_diverse = entry, False
        while depth < stack[-1][0]:
            length, start, was_diverse = stack.pop()
            if is_diverse := is_diverse or was_diverse:
                intervals.append((length, start, entry + 1))
        if depth == stack[-1][0]:
            _, start, was_diverse = stack.pop()
            is_diverse |= was_diverse
        stack.append((depth, start, is_diverse or differs_left))
    return np.array(intervals, np.int64).reshape(-1, 3).T
