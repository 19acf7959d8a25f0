"""Batch tokenization that encodes each distinct word only once."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from shoptrail.llm.arrays import Ragged


def encode_by_units(
    texts: Ragged,
    can_split: np.ndarray,
    encode: Callable[[pa.BinaryArray], pa.BinaryArray],
) -> Ragged:
    """Return the token ids of each text by splitting the texts into units and encoding each distinct unit once.

    Args:
        texts: UTF-8 encoded texts.
        can_split: Per-byte mask, true where splitting the text before that byte does not change its tokenization.
        encode: Maps distinct, non-empty units to their token ids, packed as unsigned 32-bit integers.
    """
    is_boundary = np.append(can_split, True)
    is_boundary[texts.offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    units = Ragged(texts.values, boundaries).to_binary().dictionary_encode()
    token_ids = Ragged.from_binary(
        encode(units.dictionary).take(units.indices), np.uint32
    )
    return Ragged(
        token_ids.values, token_ids.offsets[np.searchsorted(boundaries, texts.offsets)]
    )
