"""Transducer that normalizes characters before tokenization, for example to NFKC."""

import numpy as np
import pyarrow as pa

from shoptrail.llm.arrays import Ragged, null_unless


class CharacterMap:
    """Applies replacement rules using leftmost-longest matching, leaving unmatched text unchanged.

    A model file serializes the rules as the trie size, a double-array trie over UTF-8 bytes, and the
    null-terminated replacement strings.
    """

    def __init__(self, compiled: bytes):
        trie_size = int.from_bytes(compiled[:4], "little")
        if not trie_size or trie_size % 1024 or 4 + trie_size >= len(compiled):
            raise ValueError("the model's character map is damaged")
        states = np.frombuffer(compiled, "<u4", trie_size // 4, 4).astype(np.int64)
        # Unpack each state's bit fields. A byte transitions to ``base ^ byte`` if that state's label equals the
        # byte. A final state stores the offset of its replacement at index ``base``.
        self._base = np.arange(len(states)) ^ (states >> 10 << ((states & 0x200) >> 6))
        self._label = states & 0x800000FF
        self._is_final = states & 0x100 > 0
        self._place = states & 0x7FFFFFFF
        self._replacements = pa.array(
            compiled[4 + trie_size :].split(b"\0"), pa.binary()
        )
        self._replacement_ends = np.flatnonzero(
            np.frombuffer(compiled, np.uint8, offset=4 + trie_size) == 0
        )

    def apply(self, texts: pa.Array) -> pa.Array:
        """Apply the replacement rules to each text, preserving nulls."""
        source = Ragged.from_binary(texts)
        starts, ends, final_states = self._matches(source)
        boundaries = np.unique(np.concatenate([source.offsets, starts, ends]))
        segments = Ragged(source.values, boundaries).to_binary()
        take_indices = np.arange(len(segments))
        replacement_indices = np.searchsorted(
            self._replacement_ends, self._place[self._base[final_states]]
        )
        take_indices[np.searchsorted(boundaries, starts)] = (
            len(segments) + replacement_indices
        )
        replaced = Ragged.from_binary(
            pa.concat_arrays([segments, self._replacements]).take(take_indices)
        )
        joined = Ragged(
            replaced.values,
            replaced.offsets[np.searchsorted(boundaries, source.offsets)],
        )
        return null_unless(texts.is_valid(), joined.to_binary().cast(pa.string()))

    def _matches(self, source: Ragged) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, end and final state of each match to apply. Trie traversal is vectorized over all offsets."""
        data = source.values
        is_text_boundary = np.zeros(len(data) + 1, bool)
        is_text_boundary[source.offsets] = True
        byte_values = np.arange(256)
        starts = np.flatnonzero(
            (
                (self._label[self._base[0] ^ byte_values] == byte_values)
                & (byte_values > 0)
            )[data]
        )
        ends = starts.copy()
        final_states = np.zeros_like(starts)
        active = np.arange(len(starts))
        positions = starts
        states = np.zeros_like(starts)
        while len(active):
            states = self._base[states] ^ data[positions]
            has_transition = (self._label[states] == data[positions]) & (
                data[positions] > 0
            )
            is_match = has_transition & self._is_final[states]
            ends[active[is_match]], final_states[active[is_match]] = (
                positions[is_match] + 1,
                states[is_match],
            )
            can_advance = has_transition & ~is_text_boundary[positions + 1]
            active = active[can_advance]
            positions = positions[can_advance] + 1
            states = states[can_advance]

        candidates = np.flatnonzero(ends > starts)
        selected = []
        last_end = 0
        for match, start, end in zip(
            candidates.tolist(),
            starts[candidates].tolist(),
            ends[candidates].tolist(),
            strict=True,
        ):
            if start >= last_end:
                selected.append(match)
                last_end = end
        return starts[selected], ends[selected], final_states[selected]
