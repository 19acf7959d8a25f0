"""SentencePiece encoding and decoding with a weighted finite-state transducer.

A model compiles to a cascade of three finite-state machines:

* The *normaliser* applies the model's character map, normalises spaces and adds the leading space.
* The *lexicon* is a trie over UTF-8 bytes. Each piece's node has an arc back to the root that emits its id, and
  the root has a high-cost self-loop for every byte, which emits the byte-fallback piece. A model without byte
  fallback emits the unknown piece instead, once per run of unknown characters.
* For a BPE model, the *merge filter* tracks the previous piece and accepts the next only if no merge would cross
  their boundary. For any text it accepts exactly one piece sequence, the BPE tokenization. See Berglund, Martens
  and van der Merwe, "Constructing a BPE tokenization DFA", 2024.

Each text is composed with the cascade on the fly, and its encoding is the shortest path in the tropical semiring,
i.e. the path with the minimum sum of weights.
"""

import math
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession

from shoptrail.llm.arrays import (
    Ragged,
    sizes_to_offsets,
    null_unless,
    flag_run_starts,
    slice_by_size,
)
from shoptrail.llm.character_maps import CharacterMap
from shoptrail.llm.piece_models import SPACE_MARK, PieceType, PieceModel, parse_model
from shoptrail.llm.tasks import apply_text_udf
from shoptrail.llm.texts import iter_text_chunks
from shoptrail.llm.units import encode_by_units

_CHUNK_BYTES = 8 << 20
_LATTICE_BYTES = 1 << 18
_FALLBACK_PENALTY = 10.0
_UNKNOWN_TEXT = " ⁇ "
# Size of the hash table that caches the merge filter's arcs (a prime).
_FILTER_SLOTS = 2_097_143


class PieceCodec:
    """Column functions for a local SentencePiece model file. Tasks receive it by broadcast and compile it once.

    Null input returns null, and empty text encodes to no ids. Rows are processed independently, so duplicates get
    the same result. Decoding restores a text up to normalisation; in particular ``▁`` decodes to a space.
    """

    def __init__(self, spark: SparkSession, model_path: str):
        content = Path(model_path).read_bytes()
        self.vocabulary_size = len(parse_model(content).pieces)
        self._content = spark.sparkContext.broadcast(content)

    def encode(self, text: Column | str) -> Column:
        """Encode the full text as an array of piece ids."""
        return apply_text_udf(
            lambda texts: _compile_transducer(self._content.value).encode(texts),
            "array<int>",
            text,
            chunk_bytes=_CHUNK_BYTES,
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode piece ids to text. Control pieces are dropped, and invalid UTF-8 is replaced with U+FFFD."""
        return apply_text_udf(
            lambda id_lists: _compile_transducer(self._content.value).decode(id_lists),
            "string",
            ids,
        )


@lru_cache(maxsize=1)
def _compile_transducer(content: bytes) -> "PieceTransducer":
    return PieceTransducer(parse_model(content))


class PieceTransducer:
    """The compiled transducer cascade for a SentencePiece model."""

    def __init__(self, model: PieceModel):
        self._model = model
        texts = [piece.text.replace(SPACE_MARK, " ") for piece in model.pieces]
        text_to_id = {
            texts[i]: i
            for i, piece in enumerate(model.pieces)
            if piece.kind == PieceType.NORMAL
        }
        byte_to_id = {
            int(texts[i][1:-1], 16): i
            for i, piece in enumerate(model.pieces)
            if piece.kind == PieceType.BYTE
        }
        self._unknown = (
            None
            if len(byte_to_id) == 256
            else [piece.kind for piece in model.pieces].index(PieceType.UNKNOWN)
        )
        self._fallback = np.array(
            [byte_to_id.get(byte, self._unknown) for byte in range(256)]
        )
        self._map = CharacterMap(model.character_map) if model.character_map else None
        self._compile_lexicon(text_to_id)

        scores = {text: model.pieces[i].score for text, i in text_to_id.items()}
        self._filter = (
            _MergeFilter({i: text for text, i in text_to_id.items()}, scores)
            if model.is_bpe
            else None
        )
        self._weights = np.array(
            [0.0 if model.is_bpe else -piece.score for piece in model.pieces]
        )
        self._fallback_weight = self._weights.max() + _FALLBACK_PENALTY

        outputs = {i: text.encode() for text, i in text_to_id.items()} | {
            i: bytes([byte]) for byte, i in byte_to_id.items()
        }
        defaults = (
            _UNKNOWN_TEXT.encode() * (piece.kind == PieceType.UNKNOWN)
            for piece in model.pieces
        )
        self._outputs = pa.array(
            [outputs.get(i, default) for i, default in enumerate(defaults)], pa.binary()
        )

    def _compile_lexicon(self, text_to_id: dict[str, int]) -> None:
        """Build the trie, with one state per piece prefix. No byte leads to the root (0), so 0 marks a missing arc."""
        encoded_pieces = [text.encode() for text in text_to_id]
        prefixes = sorted(
            {piece[:end] for piece in encoded_pieces for end in range(len(piece) + 1)}
        )
        states = {prefix: state for state, prefix in enumerate(prefixes)}
        self._arcs = np.zeros(len(states) << 8, np.min_scalar_type(len(states)))
        self._arcs[
            [states[prefix[:-1]] << 8 | prefix[-1] for prefix in prefixes[1:]]
        ] = np.arange(1, len(states))
        self._piece_at = np.full(len(states), -1)
        self._piece_at[[states[piece] for piece in encoded_pieces]] = list(
            text_to_id.values()
        )
        # If a byte bigram occurs in no piece, every path passes through the root between those two bytes.
        self._passes_root = np.ones(1 << 16, bool)
        self._passes_root[
            [a << 8 | b for piece in encoded_pieces for a, b in pairwise(piece)]
        ] = False

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode texts as piece ids, splitting the lattice where all paths converge and deduplicating the units."""
        normalised = Ragged.from_binary(self._normalised(texts))
        bigrams = (
            np.roll(normalised.values, 1).astype(np.uint16) << 8 | normalised.values
        )
        ids = encode_by_units(
            normalised, self._passes_root[bigrams], self._encode_units
        )
        if self._unknown is not None:
            keep_mask = (ids.values != self._unknown) | flag_run_starts(ids.values)
            keep_mask[ids.offsets[:-1][ids.sizes > 0]] = True
            ids = Ragged(
                ids.values[keep_mask], sizes_to_offsets(keep_mask)[ids.offsets]
            )
        offsets = pa.array(ids.offsets, pa.int32())
        return pa.ListArray.from_arrays(
            offsets, ids.values.view(np.int32), mask=texts.is_null()
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Map piece ids back to text and strip the leading space added by the normaliser."""
        piece_bytes = Ragged.from_binary(self._outputs.take(id_lists.flatten()))
        offsets = sizes_to_offsets(pc.fill_null(id_lists.value_lengths(), 0).to_numpy())
        prefix = b" " * (self._model.adds_space or self._model.squeezes_spaces)
        raw_texts = (
            Ragged(piece_bytes.values, piece_bytes.offsets[offsets])
            .to_binary()
            .to_pylist()
        )
        texts = pa.array(
            [text.removeprefix(prefix).decode(errors="replace") for text in raw_texts],
            pa.string(),
        )
        return null_unless(id_lists.is_valid(), texts)

    def _normalised(self, texts: pa.Array) -> pa.Array:
        texts = texts.cast(pa.string())
        prefixes = pc.if_else(pc.equal(texts, ""), "", " " * self._model.adds_space)
        if self._map:
            texts = pa.concat_arrays(
                [self._map.apply(chunk) for chunk in iter_text_chunks(texts)]
            )
        if self._model.squeezes_spaces:
            texts = pc.utf8_ltrim(pc.replace_substring_regex(texts, "  +", " "), " ")
        texts = pc.binary_join_element_wise(
            prefixes, pc.replace_substring(texts, SPACE_MARK, " "), ""
        )
        return pc.utf8_rtrim(texts, " ") if self._model.squeezes_spaces else texts

    def _encode_units(self, units: pa.BinaryArray) -> pa.BinaryArray:
        batches = slice_by_size(pc.binary_length(units).to_numpy(), _LATTICE_BYTES)
        return pa.concat_arrays(
            [
                self._shortest_paths(Ragged.from_binary(units[batch])).to_binary()
                for batch in batches
            ]
        )

    def _shortest_paths(self, units: Ragged) -> Ragged:
        """Run a vectorised Viterbi search over all units, one byte per step, then backtrack along the best paths.

        An active state is a piece's start position and its trie node. For each byte, the arrays store the best path
        that reaches the root just after it. An extra entry at index -1 represents the empty path.
        """
        data, sizes = units.values, units.sizes
        cost = np.zeros(len(data) + 1)
        last_piece = np.full(len(data) + 1, -1)
        backpointers = np.full(len(data) + 1, -1)
        sorted_starts = units.offsets[np.argsort(-sizes, kind="stable")]
        has_next = np.ones(len(data), bool)
        has_next[units.offsets[1:] - 1] = False
        cursor = origin = node = np.empty(0, np.int64)
        for step, n_active_units in enumerate(
            len(sizes) - np.bincount(sizes).cumsum()[:-1]
        ):
            current = sorted_starts[:n_active_units] + step
            previous = current - 1 if step else np.full(n_active_units, -1)
            cost[current] = cost[previous] + self._fallback_weight
            last_piece[current], backpointers[current] = (
                self._fallback[data[current]],
                previous,
            )

            extendable = np.flatnonzero(has_next[cursor])
            cursor = np.append(current, cursor[extendable] + 1)
            origin = np.append(previous, origin[extendable])
            node = self._arcs[
                np.append(np.zeros_like(current), node[extendable]) << 8 | data[cursor]
            ]
            active = np.flatnonzero(node)
            cursor = cursor[active]
            origin = origin[active]
            node = node[active]

            piece_ids = self._piece_at[node]
            arcs = np.flatnonzero(piece_ids >= 0)
            if self._filter:
                arcs = arcs[
                    self._filter.admits(last_piece[origin[arcs]], piece_ids[arcs])
                ]
            path_costs = cost[origin[arcs]] + self._weights[piece_ids[arcs]]
            np.minimum.at(cost, cursor[arcs], path_costs)
            best_arcs = arcs[path_costs == cost[cursor[arcs]]]
            last_piece[cursor[best_arcs]], backpointers[cursor[best_arcs]] = (
                piece_ids[best_arcs],
                origin[best_arcs],
            )

        is_on_path = np.zeros(len(data), bool)
        ends = units.offsets[1:] - 1
        while len(ends := ends[ends >= 0]):
            is_on_path[ends] = True
            ends = backpointers[ends]
        return Ragged(
            last_piece[:-1][is_on_path].astype(np.uint32),
            sizes_to_offsets(is_on_path)[units.offsets],
        )


class _MergeFilter:
    """Acceptor for the piece sequences BPE can produce. It has about a billion arcs, so they are built lazily."""

    def __init__(self, texts: dict[int, str], scores: dict[str, float]):
        self._texts, self._scores = texts, scores
        self._histories: dict[int, list[tuple[float, str, str]]] = {}
        # Each cache slot packs a pair of piece ids, with the lowest bit set if the transition is allowed.
        self._known = np.full(_FILTER_SLOTS, -1)

    def admits(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Return whether each right piece may follow its left piece. A left id of -1 marks the start of a sequence."""
        pairs = left_ids + 1 << 24 | right_ids
        entries = self._known[pairs % _FILTER_SLOTS]
        cache_misses = np.flatnonzero(entries >> 1 != pairs)
        if len(cache_misses):
            new_pairs, inverse = np.unique(pairs[cache_misses], return_inverse=True)
            new_entries = new_pairs << 1 | [
                self._stay_apart((pair >> 24) - 1, pair & 0xFFFFFF)
                for pair in new_pairs.tolist()
            ]
            self._known[new_pairs % _FILTER_SLOTS], entries[cache_misses] = (
                new_entries,
                new_entries[inverse],
            )
        return entries & 1 > 0

    def _stay_apart(self, left_id: int, right_id: int) -> bool:
        """Replay the merges that form both pieces and check that no merge across their boundary takes priority."""
        right_history = self._history(right_id)
        if not right_history or left_id not in self._texts:
            return bool(right_history)
        left_history, i, j = self._history(left_id), 0, 0
        while True:
            (left_score, _, last_symbol), (right_score, first_symbol, _) = (
                left_history[i],
                right_history[j],
            )
            boundary_score = self._scores.get(last_symbol + first_symbol, -math.inf)
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if left_score == right_score == -math.inf:
                return True
            i, j = (i + 1, j) if left_score >= right_score else (i, j + 1)

    def _history(self, piece_id: int) -> list[tuple[float, str, str]]:
        """Return (next merge score, first symbol, last symbol) per merge step, or [] if BPE never forms the piece."""
        if piece_id not in self._histories:
            symbols, history = list(self._texts[piece_id]), []
            while True:
                scores = [
                    self._scores.get(a + b, -math.inf) for a, b in pairwise(symbols)
                ]
                history.append(
                    (
                        best_score := max(scores, default=-math.inf),
                        symbols[0],
                        symbols[-1],
                    )
                )
                if best_score == -math.inf:
                    break
                merge_idx = scores.index(best_score)
                symbols[merge_idx : merge_idx + 2] = [
                    symbols[merge_idx] + symbols[merge_idx + 1]
                ]
            self._histories[piece_id] = history if len(symbols) == 1 else []
        return self._histories[piece_id]
