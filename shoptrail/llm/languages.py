"""Nearest-centroid language identification with several centroids per language.

Each text is represented as an L2-normalized TF-IDF vector of the hashed byte n-grams of its lower-cased words.
Spherical k-means fits several centroids per language to cover different scripts, genres and lengths. A text is assigned
the language of the centroid with the highest cosine similarity, unless that similarity is below a threshold.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, create_map, lit, xxhash64

from shoptrail.llm.arrays import Ragged, to_contiguous_array, flag_run_starts
from shoptrail.llm.tasks import apply_text_udf, with_struct_fields
from shoptrail.llm.texts import TextBuffer, iter_text_chunks
from shoptrail.operators.groups import top_per_group
from shoptrail.runtime import distribute_package

UNDETERMINED = "und"

_FEATURE_BITS = 16
_NUM_FEATURES = 1 << _FEATURE_BITS
_MAX_NGRAM_LENGTH = 4
_KMEANS_ITERATIONS = 5
# Together with the number of features and centroids, this bounds the size of the broadcast model.
_MAX_LANGUAGES = 256
# Extra texts drawn on top of twice the sample size, so that sampling variance doesn't underfill small samples.
_SAMPLE_MARGIN = 64
_LETTER = r"\p{L}"
_CENTROID_SCHEMA = "lang string, centroid array<float>, floors array<float>"
_PREDICTION_SCHEMA = (
    "struct<language: string, nearest_language: string, cosine: double>"
)


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """IDF weights and, for each centroid, a language, a column of ``centroids`` and a row of ``floors``.

    ``floors`` holds the minimum accepted cosine similarities. Short texts have low similarity to every centroid, so
    the threshold depends on the text's size bucket: the integer log2 of its feature count.
    """

    idf: np.ndarray
    languages: list[str]
    centroids: np.ndarray
    floors: np.ndarray


def fit_language_model(
    docs_df: DataFrame,
    centroids: int = 4,
    sample_size: int = 1000,
    threshold_ratio: float = 0.6,
) -> LanguageModel:
    """Fit a model on the rows with a non-null ``lang`` and at least one letter in ``text``.

    If no row qualifies, the model has no languages.

    Args:
        centroids: Maximum number of centroids per language.
        sample_size: Maximum number of texts to cluster per language, sampled by hash. Document frequencies are
            computed from all qualifying rows.
        threshold_ratio: Rejection threshold, as a fraction of the median cosine similarity for a text's length and
            language.
    """
    distribute_package(docs_df.sparkSession)
    labelled_df = docs_df.select("lang", "text").filter(
        col("lang").isNotNull() & col("text").rlike(_LETTER)
    )
    count_exprs = F.count("*").alias("rows"), count_distinct(xxhash64("text")).alias(
        "texts"
    )
    lang_counts = labelled_df.groupBy("lang").agg(*count_exprs).take(_MAX_LANGUAGES + 1)
    if len(lang_counts) > _MAX_LANGUAGES:
        raise ValueError(f"can't learn more than {_MAX_LANGUAGES} languages")
    idf = _compute_idf(labelled_df, sum(counts.rows for counts in lang_counts))

    def fit_centroids(sample: pa.Table) -> pa.Table:
        return _fit_language_centroids(
            sample.sort_by("draw"), idf, centroids, threshold_ratio
        )

    sample_df = _sample_per_language(
        labelled_df, {counts.lang: counts.texts for counts in lang_counts}, sample_size
    )
    centroid_table = (
        sample_df.groupBy("lang")
        .applyInArrow(fit_centroids, _CENTROID_SCHEMA)
        .toArrow()
        .sort_by("lang")
    )
    vectors, thresholds = (
        to_contiguous_array(centroid_table[name]).flatten().to_numpy()
        for name in ("centroid", "floors")
    )
    return LanguageModel(
        idf,
        centroid_table["lang"].to_pylist(),
        vectors.reshape(-1, _NUM_FEATURES).T.copy(),
        thresholds.reshape(-1, _FEATURE_BITS + 1),
    )


def identify_languages(docs_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Classify each full ``text``, adding ``nearest_language``, its ``cosine`` similarity (0 to 1) and ``language``.

    ``language`` is the nearest language, or ``und`` if the similarity is below the threshold. Texts that are null or
    have no letters get ``und`` in both columns and cosine 0, as do all texts if the model has no languages. Ties are
    broken by language name. Rows are processed independently, so duplicate rows get identical results and empty input
    produces empty output.
    """
    broadcast_model = docs_df.sparkSession.sparkContext.broadcast(model)
    return with_struct_fields(
        docs_df,
        apply_text_udf(
            lambda texts: _predict(texts, broadcast_model.value),
            _PREDICTION_SCHEMA,
            "text",
        ),
    )


def _predict(texts: pa.Array, model: LanguageModel) -> pa.Array:
    vectors = _vectorize(texts, model.idf)
    has_letter = pc.fill_null(pc.match_substring_regex(texts, _LETTER), False).to_numpy(
        zero_copy_only=False
    )
    # Append a column for the undetermined language.
    cosines = np.column_stack(
        [_compute_cosine_similarities(vectors, model.centroids), np.zeros(len(texts))]
    )
    thresholds = np.vstack([model.floors, np.zeros(_FEATURE_BITS + 1)])
    labels = pa.array([*model.languages, UNDETERMINED])

    nearest = np.where(has_letter, cosines.argmax(axis=1), len(model.languages))
    cosine = np.minimum(cosines[np.arange(len(texts)), nearest], 1.0)
    predicted = np.where(
        cosine >= thresholds[nearest, _get_size_buckets(vectors)],
        nearest,
        len(model.languages),
    )
    fields = {
        "language": labels.take(predicted),
        "nearest_language": labels.take(nearest),
        "cosine": cosine,
    }
    return pa.record_batch(fields).to_struct_array()


def _sample_per_language(
    docs_df: DataFrame, distinct_counts: dict[str, int], sample_size: int
) -> DataFrame:
    """Sample the distinct texts with the lowest normalized hash (``draw``) in each language.

    A prefilter limits the shuffle to about twice the sample size. ``distinct_counts`` counts distinct texts rather
    than rows, because duplicate texts have the same hash.
    """
    num_candidates = 2 * sample_size + _SAMPLE_MARGIN
    fractions = create_map(
        *(
            lit(value)
            for lang, count in distinct_counts.items()
            for value in (lang, num_candidates / count)
        )
    )
    hashed_df = docs_df.withColumn("draw", xxhash64("text") / 2.0**64 + 0.5)
    candidates_df = hashed_df.filter(
        col("draw") <= fractions.cast("map<string, double>")[col("lang")]
    ).distinct()
    return top_per_group(candidates_df, ["lang"], ["draw"], sample_size, "rank")


def _compute_idf(docs_df: DataFrame, num_docs: int) -> np.ndarray:
    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(_NUM_FEATURES, np.int64)
        for batch in batches:
            for texts in iter_text_chunks(batch["text"]):
                doc_freqs += np.bincount(
                    _count_ngrams(texts)[0].values, minlength=_NUM_FEATURES
                )
        yield pa.record_batch(
            {"feature": np.flatnonzero(doc_freqs), "holders": doc_freqs[doc_freqs > 0]}
        )

    partial_counts_df = docs_df.select("text").mapInArrow(
        count_doc_freqs, "feature long, holders long"
    )
    features, counts = (
        column.to_numpy()
        for column in partial_counts_df.groupBy("feature")
        .sum("holders")
        .toArrow()
        .columns
    )
    doc_freqs = np.bincount(features, counts, minlength=_NUM_FEATURES)
    return (np.log((1 + num_docs) / (1 + doc_freqs)) + 1).astype(np.float32)


def _count_ngrams(batch: pa.Array) -> tuple[Ragged, np.ndarray]:
    """Return each text's distinct hashed n-grams and their counts. Word separators collapse to a single zero byte."""
    texts = TextBuffer(pc.utf8_lower(batch))
    is_letter = (texts.data - ord("a") < 26) | (texts.data >= 0x80)
    keep_mask = is_letter | np.roll(is_letter, 1)
    data = (texts.data * is_letter)[keep_mask].astype(np.uint32)
    offsets = texts.offsets - np.searchsorted(np.flatnonzero(~keep_mask), texts.offsets)
    doc_prefixes = np.arange(len(texts) + 1, dtype=np.uint32) << _FEATURE_BITS
    prefix_per_byte = doc_prefixes[:-1].repeat(np.diff(offsets))

    # An n-gram ends at each byte and is truncated at the start of its word.
    ngrams, keys = data, []
    for size in range(2, _MAX_NGRAM_LENGTH + 1):
        ngrams = np.roll(ngrams * (data > 0), 1) << 8 | data
        keys.append(
            (ngrams + size) * 0x9E3779B1 >> 32 - _FEATURE_BITS | prefix_per_byte
        )
    keys = np.sort(np.concatenate(keys))
    run_starts = np.flatnonzero(flag_run_starts(keys))
    distinct_keys = keys[run_starts]
    return Ragged(
        distinct_keys.astype(np.uint16), np.searchsorted(distinct_keys, doc_prefixes)
    ), np.diff(run_starts, append=len(keys))


def _vectorize(texts: pa.Array, idf: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return a sparse, L2-normalized TF-IDF vector for each text, as (feature indices, weights)."""
    features, counts = _count_ngrams(texts)
    weights = (np.log(counts, dtype=np.float32) + 1) * idf[features.values]
    spans = (slice(*span) for span in pairwise(features.offsets.tolist()))
    return [(features.values[span], _l2_normalize(weights[span])) for span in spans]


def _compute_cosine_similarities(
    vectors: list[tuple[np.ndarray, np.ndarray]], centroids: np.ndarray
) -> np.ndarray:
    dot_products = [
        weights @ centroids.take(features, axis=0) for features, weights in vectors
    ]
    return np.array(dot_products).reshape(len(vectors), centroids.shape[1])


def _fit_language_centroids(
    sample: pa.Table, idf: np.ndarray, max_centroids: int, threshold_ratio: float
) -> pa.Table:
    """Fit one language's centroids with spherical k-means and compute its rejection thresholds.

    The initial clusters are equal-sized groups of texts, ordered by cosine similarity to the sample mean.
    """
    vectors = [
        vector
        for texts in iter_text_chunks(sample["text"])
        for vector in _vectorize(texts, idf)
    ]
    similarity_to_mean = _compute_cosine_similarities(
        vectors, _compute_centroids(vectors, np.zeros(len(vectors), int))
    )[:, 0]
    cluster_ids = (
        similarity_to_mean.argsort(kind="stable").argsort()
        * max_centroids
        // len(vectors)
    )
    for _ in range(_KMEANS_ITERATIONS):
        centroids = _compute_centroids(
            vectors, np.unique(cluster_ids, return_inverse=True)[1]
        )
        cluster_ids = _compute_cosine_similarities(vectors, centroids).argmax(axis=1)
    thresholds = threshold_ratio * _compute_median_cosines(vectors)
    return pa.table(
        {
            "lang": pa.repeat(sample["lang"][0], centroids.shape[1]),
            "centroid": list(centroids.T.copy()),
            "floors": [thresholds.astype(np.float32)] * centroids.shape[1],
        }
    )


def _compute_median_cosines(vectors: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """Return the median out-of-fold cosine similarity for each size bucket.

    The sample is split into two folds, and each text is compared with the centroid of the other fold. Below the
    smallest observed bucket, similarity is assumed to scale with the square root of the feature count.
    """
    fold_ids = np.arange(len(vectors)) % 2
    cosines = _compute_cosine_similarities(
        vectors, _compute_centroids(vectors, fold_ids)
    )[np.arange(len(vectors)), fold_ids - 1]
    buckets = _get_size_buckets(vectors)
    all_buckets = np.arange(_FEATURE_BITS + 1)
    observed_buckets = np.unique(buckets)
    medians = [np.median(cosines[buckets == bucket]) for bucket in observed_buckets]
    return np.interp(all_buckets, observed_buckets, medians) * np.sqrt(
        2.0 ** np.minimum(all_buckets - observed_buckets[0], 0)
    )


def _compute_centroids(
    vectors: list[tuple[np.ndarray, np.ndarray]], cluster_ids: np.ndarray
) -> np.ndarray:
    sums = np.zeros((cluster_ids.max() + 1, _NUM_FEATURES), np.float32)
    for (features, weights), cluster_id in zip(
        vectors, cluster_ids.tolist(), strict=True
    ):
        sums[cluster_id][features] += weights
    return np.column_stack([_l2_normalize(total) for total in sums])


def _get_size_buckets(vectors: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    return np.array(
        [max(len(features).bit_length() - 1, 0) for features, _ in vectors], int
    )


def _l2_normalize(vector: np.ndarray) -> np.ndarray:
    return vector / (np.sqrt(vector @ vector) or 1)
