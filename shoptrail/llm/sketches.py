"""FracMinHash (scaled) sketches, which keep every shingle hash in the lowest fraction of the hash range.

Unlike a fixed-size sketch, a scaled sketch grows with its text and samples the same hashes from every text. This
supports containment queries for a short text in a very long one, and sketches can be merged by union. See Irber et
al., "Lightweight compositional analysis of metagenomes with FracMinHash", 2022.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_sort,
    array_union,
    coalesce,
    col,
    explode,
    lit,
    size,
    try_divide,
    when,
)

from shoptrail.llm.arrays import Ragged, sizes_to_offsets
from shoptrail.llm.tasks import apply_text_udf
from shoptrail.llm.texts import TextBuffer, to_sorted_sets

_MAX_HASH = 2**63 - 1


def scaled_sketch(text: Column | str, scale: int = 8, shingle_words: int = 5) -> Column:
    """Return the distinct shingle hashes in the lowest ``1 / scale`` of the hash range, sorted ascending.

    Matching is ASCII case-insensitive, and a text with fewer than ``shingle_words`` words yields a single shingle.
    Null and blank texts produce an empty sketch. By chance, so can texts with only a few times ``scale`` words.
    """
    threshold = _hash_threshold(scale)

    def compute_sketches(texts: pa.Array) -> pa.Array:
        shingles = TextBuffer(pc.ascii_lower(texts)).shingles(shingle_words)
        hashes = (shingles.values >> 1).view(np.int64)
        is_sampled = hashes <= threshold
        return to_sorted_sets(
            Ragged(hashes[is_sampled], sizes_to_offsets(is_sampled)[shingles.offsets])
        ).to_lists()

    return apply_text_udf(compute_sketches, "array<long>", text)


def downsample_sketch(sketch: Column | str, scale: int) -> Column:
    """Downsample a sketch to a larger ``scale``. Equivalent to sketching the original text at that scale."""
    return F.filter(sketch, lambda value: value <= _hash_threshold(scale))


def merged(left: Column | str, right: Column | str) -> Column:
    """Return the sorted union of two sketches, which is the sketch of both texts' shingles."""
    return array_sort(array_union(left, right))


def merge_sketches_by_key(
    df: DataFrame, keys: Sequence[str], sketch: Column | str
) -> DataFrame:
    """Merge the sketches of each group. Returns one row per ``hash``, because the sketch grows with the group."""
    return df.select(*keys, explode(sketch).alias("hash")).distinct()


def estimate_containment(query: Column | str, reference: Column | str) -> Column:
    """Estimate the fraction of shingles in ``query`` that also occur in ``reference``. Null if ``query`` is empty."""
    return try_divide(size(array_intersect(query, reference)), size(query))


def estimate_jaccard(left: Column | str, right: Column | str) -> Column:
    """Estimate the Jaccard similarity of two texts from their sketches. Null (unknown) if both sketches are empty."""
    intersection_size = size(array_intersect(left, right))
    return try_divide(intersection_size, size(left) + size(right) - intersection_size)


def compare_texts(
    df: DataFrame, text: str, other_cols: Sequence[str], scale: int = 8
) -> DataFrame:
    """Sketch several text columns, such as versions of a page, and compare ``text`` with each of ``other_cols``.

    Adds ``<name>_sketch`` for every text column. For each of ``other_cols``, also adds ``near_<name>`` (its Jaccard
    similarity to ``text``) and ``contained_in_<name>`` (the containment of ``text`` in it). Existing columns with these
    names are overwritten. Nulls are treated as empty texts. Rows are processed independently, so duplicate rows get
    identical results and empty input produces empty output.

    If both sketches are empty, ``near_<name>`` falls back to the full shingle sets. Two blank texts score 1.
    """
    sketched = df.withColumns(
        {f"{name}_sketch": scaled_sketch(name, scale) for name in (text, *other_cols)}
    )
    estimates = {}
    for name in other_cols:
        estimates[f"near_{name}"] = _sketch_similarity(text, name)
        estimates[f"contained_in_{name}"] = estimate_containment(
            f"{text}_sketch", f"{name}_sketch"
        )
    return sketched.withColumns(estimates)


def _sketch_similarity(left_col: str, right_col: str) -> Column:
    """Estimate the Jaccard similarity of two sketched text columns, using scale 1 only if both sketches are empty."""
    left_sketch = f"{left_col}_sketch"
    right_sketch = f"{right_col}_sketch"
    both_empty = size(left_sketch) + size(right_sketch) == 0
    full_sketches = (
        scaled_sketch(when(both_empty, col(name)), scale=1)
        for name in (left_col, right_col)
    )
    return coalesce(
        estimate_jaccard(left_sketch, right_sketch),
        estimate_jaccard(*full_sketches),
        lit(1.0),
    )


def _hash_threshold(scale: int) -> int:
    if scale < 1:
        raise ValueError(f"scale must be at least 1, not {scale}")
    return _MAX_HASH // scale
