"""PartEnum signatures: any two sets that meet the Jaccard similarity threshold share at least one.

The Hamming distance between similar sets is bounded by the size of the smaller set. Set sizes are bucketed into bands
between powers of two. For each band, the hash space is split into *partitions* of three *parts* each. A signature is
the hash of a set's elements in two parts of a partition. It takes two differing elements for all three signatures of
a partition to mismatch, and the number of partitions exceeds half the maximum distance. See Arasu, Ganti and
Kaushik, "Efficient exact set-similarity joins", 2006.
"""

from fractions import Fraction
from typing import NamedTuple

import numpy as np

from shoptrail.llm.arrays import (
    Ragged,
    expand_list_indices,
    mix64,
    sizes_to_offsets,
    segment_sums,
)

_PARTS = 3
# Extra partitions give each set redundant signatures, so that its most frequent ones can be pruned.
_SURPLUS = 1.25
_SPARE_PARTITIONS = 2


class Signatures(NamedTuple):
    """Signatures for a batch of sets. A set has one *instance* per size band that could contain a smaller match."""

    keys: np.ndarray
    # Per instance: the set index, the signature count, and the maximum Hamming distance to a matching set.
    owner: np.ndarray
    sizes: np.ndarray
    allowed: np.ndarray


def signatures(sets: Ragged, threshold: Fraction) -> Signatures:
    """Compute signatures for sets of 64-bit hashes sorted in ascending order. Empty sets have no signatures."""
    sizes = sets.sizes
    min_band = _get_size_band(-(-sizes * threshold.numerator // threshold.denominator))
    set_index, band_offset = expand_list_indices(
        (_get_size_band(sizes) - min_band + 1) * (sizes > 0)
    )
    band = min_band[set_index] + band_offset
    max_size = (1 << band) - 1
    n_partitions = (
        np.ceil(
            (_max_symmetric_difference(max_size, threshold) + 1) / 2 * _SURPLUS
        ).astype(np.int64)
        + _SPARE_PARTITIONS
    )
    n_parts = n_partitions * _PARTS

    instance, position = expand_list_indices(sizes[set_index])
    elements = sets.values[sets.offsets[set_index][instance] + position]
    part_index = sizes_to_offsets(n_parts)[instance] + (
        (elements >> 33).view(np.int64) * n_parts[instance] >> 31
    )
    part_sums = segment_sums(
        elements, sizes_to_offsets(np.bincount(part_index, minlength=n_parts.sum()))
    ).reshape(-1, _PARTS)
    subset_sums = (sum(part_sums.T)[:, None] - part_sums).ravel()

    instance, signature_index = expand_list_indices(n_parts)
    keys = mix64(subset_sums + (band[instance] << 32 | signature_index).view(np.uint64))
    return Signatures(
        keys,
        set_index,
        n_parts,
        _max_symmetric_difference(np.minimum(sizes[set_index], max_size), threshold),
    )


def select_join_signatures(candidates: Signatures, counts: np.ndarray) -> np.ndarray:
    """Return the sorted positions of the signatures to use as join keys, given their counts across all sets.

    Uses prefix filtering, with signatures ordered by ascending frequency. For two similar sets, all signatures before
    the first shared one are mismatches, so it appears before the mismatches imply more than the maximum distance.
    Later signatures can be pruned, which keeps empty signatures and those of common phrases out of the join.
    Signatures that occur only once are also pruned.
    """
    n_unique = sum((counts == 1).reshape(-1, _PARTS).T.astype(np.int8))
    min_distance = segment_sums(
        (n_unique > 0).astype(np.int8) + (n_unique == _PARTS),
        sizes_to_offsets(candidates.sizes) // _PARTS,
    )
    sizes = candidates.sizes * (min_distance <= candidates.allowed)
    instance, signature_index = expand_list_indices(sizes)
    positions = sizes_to_offsets(candidates.sizes)[instance] + signature_index

    order = np.lexsort((candidates.keys[positions], counts[positions], instance))
    ranks = np.empty_like(order)
    ranks[order] = np.arange(len(order))
    # A mismatch on a partition's first signature implies one differing element; a mismatch on all three implies two.
    costs = np.zeros(len(order), np.int8)
    costs[np.sort(ranks.reshape(-1, _PARTS))[:, [0, -1]]] = 1
    cumulative_costs = sizes_to_offsets(costs)
    in_prefix = (
        cumulative_costs[ranks] - cumulative_costs[sizes_to_offsets(sizes)[instance]]
        <= candidates.allowed[instance]
    )
    return positions[in_prefix & (counts[positions] > 1)]


def _get_size_band(sizes: np.ndarray) -> np.ndarray:
    return np.frexp(sizes)[1].astype(np.int64)


def _max_symmetric_difference(
    smaller_size: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return the maximum size of the symmetric difference of two sets that meet the similarity threshold."""
    return (
        smaller_size
        * (threshold.denominator - threshold.numerator)
        // threshold.numerator
    )
