"""Document quality filtering: fixed length and repetition thresholds, followed by a learned line classifier.

A conditional random field (CRF) labels each line as content or boilerplate. It scores whole sequences, so short or
unusual lines take the label of their neighbours. A document is kept if its content share is high enough.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, xxhash64

from shoptrail.llm.arrays import (
    Ragged,
    to_contiguous_array,
    expand_list_indices,
    merge_ranges,
    mix64,
    sizes_to_offsets,
    flag_run_starts,
    segment_sums,
)
from shoptrail.llm.crf import ChainCrf
from shoptrail.llm.tasks import apply_text_udf, with_struct_fields
from shoptrail.llm.texts import TextBuffer

# Prior weight of each line feature. Features range from 0 to 1, and positive weights favour boilerplate.
PRIOR_WEIGHTS = {
    "bias": -2.0,
    "brevity": 3.0,
    "symbols_per_word": 6.0,
    "separators_share": 8.0,
    "exclamations_per_word": 3.0,
    "capitals_share": 4.0,
    "digits_share": 4.0,
    "stutter_share": 6.0,
    "ends_sentence": -2.0,
    "repeats_earlier_line": 1.0,
}
PRIOR_MODEL = ChainCrf(
    np.array(list(PRIOR_WEIGHTS.values())), np.array([[0.0, -1.5], [-1.5, 0.0]])
)

_SYMBOLS = b"#*$%&|<>"
_SEPARATORS = b"|/>-*"
_SENTENCE_ENDS = b".?!\"')"
_REPEAT_WINDOW = 8
_TRAINING_LINES = 24
_QUALITY_RESULT_SCHEMA = """struct<n_words: long, word_chars: long, n_symbols: long, n_dup_lines: long, n_repeat_words: long,
    base_failed: boolean, kept: boolean, content_share: double, line_labels: string>"""


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds a document must meet to pass the quality filter."""

    min_words: int = 20
    max_repeated_percent: int = 30
    min_content_share: float = 0.5


def judge_quality(
    docs: DataFrame,
    model: ChainCrf = PRIOR_MODEL,
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add quality metrics computed over the full ``text``, and a ``kept`` flag.

    * ``n_words`` and ``word_chars``: number of words, and of code points in those words.
    * ``n_symbols``: number of characters in the set ``#*$%&|<>``.
    * ``n_dup_lines``: number of non-blank lines that duplicate an earlier line.
    * ``n_repeat_words``: number of words covered by 8-grams that occur more than once in the document.
    * ``base_failed``: whether the document has too few words or too many repeated words.
    * ``line_labels``: one label per non-blank line, ``c`` for content or ``b`` for boilerplate.
    * ``content_share``: fraction of ``word_chars`` in content lines.

    Lines and n-grams are compared by 64-bit hash. Null and blank texts get zero metrics and are not kept. Rows are
    evaluated independently, so duplicates get the same result and empty input gives empty output.
    """
    return with_struct_fields(
        docs,
        apply_text_udf(
            partial(_evaluate_batch, model=model, limits=limits),
            _QUALITY_RESULT_SCHEMA,
            "text",
        ),
    )


def drop_low_quality(
    docs: DataFrame,
    model: ChainCrf = PRIOR_MODEL,
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Filter to the rows that ``judge_quality`` flags as ``kept``, leaving their columns unchanged."""
    return docs.filter(
        apply_text_udf(
            lambda texts: _evaluate_batch(texts, model, limits).field("kept"),
            "boolean",
            "text",
        )
    )


def fit_line_model(
    docs: DataFrame, labels: DataFrame, sample_size: int = 3000, run_lines: int = 8
) -> ChainCrf:
    """Fit the line classifier on ``labels``, which map each ``doc_id`` to a ``quality`` of 1 (good) or 0.

    Samples up to ``sample_size`` labelled documents and a run of up to ``run_lines`` consecutive lines from each,
    both by hash. Lines inherit their document's label. Runs are concatenated into sequences so that the model also
    sees transitions between content and boilerplate. Returns ``PRIOR_MODEL`` unless both classes are present.
    """
    sort_key = xxhash64("doc_id", "quality")
    sampled_labels = (
        labels.select("doc_id", "quality").dropna().orderBy(sort_key).limit(sample_size)
    )
    run_features = apply_text_udf(
        partial(_extract_run_features, run_lines=run_lines), "array<double>", "text"
    ).alias("run")
    labelled = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    sample = (
        labelled.select(sort_key.alias("order"), "quality", run_features)
        .orderBy("order", "run")
        .limit(sample_size)
        .toArrow()
    )

    features = to_contiguous_array(sample["run"])
    n_features = len(PRIOR_WEIGHTS)
    is_boilerplate = (sample["quality"].to_numpy() == 0).repeat(
        features.value_lengths().to_numpy() // n_features
    )
    if is_boilerplate.all() or not is_boilerplate.any():
        return PRIOR_MODEL
    shape = (-(-len(is_boilerplate) // _TRAINING_LINES), _TRAINING_LINES)
    return PRIOR_MODEL.fitted(
        np.resize(features.flatten().to_numpy(), (*shape, n_features)),
        np.resize(is_boilerplate, shape),
    )


class _LineStats:
    """Statistics for each non-blank line. The lines of text ``i`` span ``offsets[i]`` to ``offsets[i + 1]``."""

    def __init__(self, texts: TextBuffer):
        self.texts = texts
        line_offsets = np.append(0, np.flatnonzero(texts.data == 0x0A) + 1)
        word_starts, word_ends = texts.words
        first_words = np.searchsorted(word_starts, line_offsets)
        non_blank = np.flatnonzero(np.diff(first_words))
        self.starts = line_offsets[non_blank]
        self.word_offsets = np.append(first_words[non_blank], len(word_starts))
        self.offsets = np.searchsorted(self.starts, texts.offsets)

        self.words = np.diff(self.word_offsets)
        self.chars = segment_sums(
            word_ends - word_starts, self.word_offsets
        ) - self._count(texts.data >> 6 == 0b10)
        self.symbols = self._count(_is_in(texts.data, _SYMBOLS))
        self.hashes = texts.hashes(self.starts, line_offsets[non_blank + 1] - 1)
        self.is_repeat = np.ones(len(non_blank), bool)
        self.is_repeat[
            np.unique(
                _salt_hashes_by_list(self.hashes, np.diff(self.offsets)),
                return_index=True,
            )[1]
        ] = False

    def features(self) -> np.ndarray:
        data = self.texts.data
        word_hashes = self.texts.word_hashes.values
        repeats_previous_word = ~flag_run_starts(word_hashes)
        repeats_previous_word[self.word_offsets[:-1]] = False
        starts, ends = self.texts.words
        is_separator = (ends - starts == 1) & _is_in(data[starts], _SEPARATORS)
        last_bytes = data[ends[self.word_offsets[1:] - 1] - 1]
        columns = {
            "bias": np.ones(len(self.words)),
            "brevity": 20 / np.maximum(self.chars, 1),
            "symbols_per_word": self.symbols / self.words,
            "separators_share": segment_sums(is_separator, self.word_offsets)
            / self.words,
            "exclamations_per_word": self._count(data == ord("!")) / self.words,
            "capitals_share": self._count(data - ord("A") < 26)
            / np.maximum(self.chars, 1),
            "digits_share": self._count(data - ord("0") < 10)
            / np.maximum(self.chars, 1),
            "stutter_share": segment_sums(repeats_previous_word, self.word_offsets)
            / self.words,
            "ends_sentence": _is_in(last_bytes, _SENTENCE_ENDS),
            "repeats_earlier_line": self.is_repeat,
        }
        return np.minimum(
            np.column_stack([columns[name] for name in PRIOR_WEIGHTS]), 1.0
        )

    def _count(self, byte_mask: np.ndarray) -> np.ndarray:
        positions = np.flatnonzero(byte_mask)
        return np.diff(np.searchsorted(positions, self.starts), append=len(positions))


def _evaluate_batch(
    batch: pa.Array, model: ChainCrf, limits: QualityThresholds
) -> pa.Array:
    texts = TextBuffer(batch)
    lines = _LineStats(texts)
    is_boilerplate = model.decode(lines.features(), lines.offsets)
    n_words = texts.word_hashes.sizes
    n_repeat_words = _count_repeated_words(texts)
    word_chars = segment_sums(lines.chars, lines.offsets)
    content_share = segment_sums(
        lines.chars * ~is_boilerplate, lines.offsets
    ) / np.maximum(word_chars, 1)
    base_failed = (n_words < limits.min_words) | (
        100 * n_repeat_words > limits.max_repeated_percent * n_words
    )
    line_labels = np.where(is_boilerplate, ord("b"), ord("c")).astype(np.uint8)
    fields = {
        "n_words": n_words,
        "word_chars": word_chars,
        "n_symbols": segment_sums(lines.symbols, lines.offsets),
        "n_dup_lines": segment_sums(lines.is_repeat, lines.offsets),
        "n_repeat_words": n_repeat_words,
        "base_failed": base_failed,
        "kept": ~base_failed & (content_share >= limits.min_content_share),
        "content_share": content_share,
        "line_labels": Ragged(line_labels, lines.offsets).to_binary().cast(pa.string()),
    }
    return pa.record_batch(fields).to_struct_array()


def _count_repeated_words(texts: TextBuffer) -> np.ndarray:
    offsets = texts.word_hashes.offsets
    n_windows = np.maximum(texts.word_hashes.sizes - _REPEAT_WINDOW + 1, 0)
    text_idx, position = expand_list_indices(n_windows)
    starts = offsets[text_idx] + position
    keys = _salt_hashes_by_list(
        texts.phrase_hashes(starts, starts + _REPEAT_WINDOW), n_windows
    )
    _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
    repeat_starts = starts[counts[inverse] > 1]
    span_starts, span_ends = merge_ranges(repeat_starts, repeat_starts + _REPEAT_WINDOW)
    deltas = np.zeros(offsets[-1] + 1, np.int8)
    deltas[span_starts], deltas[span_ends] = 1, -1
    return segment_sums(deltas.cumsum(), offsets)


def _extract_run_features(batch: pa.Array, run_lines: int) -> pa.Array:
    """Return the features of one run of consecutive lines per text, flattened in row-major order."""
    lines = _LineStats(TextBuffer(batch))
    n_lines = np.diff(lines.offsets)
    run_sizes = np.minimum(n_lines, run_lines)
    run_starts = segment_sums(lines.hashes, lines.offsets).view(np.int64) % (
        n_lines - run_sizes + 1
    )
    text_idx, position = expand_list_indices(run_sizes)
    features = lines.features()[(lines.offsets[:-1] + run_starts)[text_idx] + position]
    return Ragged(
        features.ravel(), sizes_to_offsets(run_sizes) * len(PRIOR_WEIGHTS)
    ).to_lists()


def _salt_hashes_by_list(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Salt each hash with its list index so that hashes only match within the same list."""
    return hashes ^ mix64(np.arange(len(sizes), dtype=np.uint64)).repeat(sizes)


def _is_in(data: np.ndarray, choices: bytes) -> np.ndarray:
    return np.logical_or.reduce([data == choice for choice in choices])
