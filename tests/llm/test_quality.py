from itertools import pairwise, product

import numpy as np
import pytest

from shoptrail.llm.crf import ChainCrf
from shoptrail.llm.quality import (
    PRIOR_MODEL,
    fit_line_model,
    judge_quality,
    drop_low_quality,
)
from shoptrail.llm.queries import quality_verdicts, read_corpus
from tests.llm import plain
from tests.llm.corpus import make_df, generate_text


def random_chain(seed, length):
    """Return a random CRF, the features of one sequence, and the score of every possible label sequence."""
    rng = np.random.default_rng(seed)
    model = ChainCrf(rng.normal(size=3), rng.normal(size=(2, 2)))
    features = rng.normal(size=(length, 3))
    scores = {
        labels: features @ model.weights @ labels
        + sum(model.transitions[pair] for pair in pairwise(labels))
        for labels in product((0, 1), repeat=length)
    }
    return model, features, scores


@pytest.mark.parametrize("seed", range(16))
def test_viterbi_finds_highest_scoring_label_sequence(seed):
    model, features, scores = random_chain(seed, length := 1 + seed % 8)
    decoded = model.decode(
        np.vstack([features, features]), np.array([0, length, length, 2 * length])
    )
    assert tuple(decoded) == max(scores, key=scores.get) * 2


def test_forward_backward_matches_brute_force():
    model, features, scores = random_chain(1, 6)
    counts = [
        [
            *(labels @ features),
            *(list(pairwise(labels)).count(pair) for pair in product((0, 1), repeat=2)),
        ]
        for labels in scores
    ]
    expected = np.average(counts, axis=0, weights=np.exp(list(scores.values())))
    assert model.expected_counts(features[None]) == pytest.approx(expected)


def test_quality_metrics_match_brute_force(spark, rows):
    for row in judge_quality(make_df(spark, rows)).collect():
        expected = plain.quality_measures(row.text)
        assert {name: row[name] for name in expected} == expected
        assert not (row.base_failed and row.kept)


def test_quality_thresholds_at_boundary_values(spark):
    def make_words(count, start=0):
        return " ".join(
            f"w{chr(97 + n // 26)}{chr(97 + n % 26)}"
            for n in range(start, start + count)
        )

    texts = [
        make_words(19),
        make_words(20),
        f"{make_words(9)} {make_words(42, 9)} {make_words(9)}",
        f"{make_words(9)} {make_words(41, 9)} {make_words(9)}",
    ]
    assert sorted(
        row.doc_id
        for row in drop_low_quality(make_df(spark, list(enumerate(texts)))).collect()
    ) == [1, 2]


def test_ambiguous_line_gets_label_of_adjacent_lines(spark):
    first, second = (generate_text(seed, 30).replace("\n", " ") for seed in (1, 2))
    menus = [" | ".join(generate_text(seed, 15).split()) for seed in (3, 4)]
    texts = [
        f"{first}\nRead more\n{second}\n\n{menus[0]}",
        f"{menus[0]}\nRead more\n{menus[1]}\n{first[:90]}.",
    ]
    actual = sorted(judge_quality(make_df(spark, list(enumerate(texts)))).collect())
    assert [(row.line_labels, row.kept) for row in actual] == [
        ("cccb", True),
        ("bbbc", False),
    ]


def test_trained_model_drops_low_quality_documents_missed_by_prior(spark):
    # Every fourth document gets exclamation marks as a synthetic low-quality signal.
    rows = [
        (
            n,
            (
                generate_text(n, 90)
                if n % 4
                else generate_text(n, 90).replace("n ", "n!! ")
            ),
        )
        for n in range(300)
    ]
    labels_df = spark.createDataFrame(
        [*((n, int(n % 4 > 0)) for n in range(200)), (None, 1), (1, None)],
        "doc_id long, quality int",
    )
    docs_df = make_df(spark, rows)
    holdout_df = docs_df.filter("doc_id >= 200")
    assert drop_low_quality(holdout_df).count() > 95
    filtered_df = drop_low_quality(
        holdout_df, fit_line_model(docs_df, labels_df, sample_size=150)
    )
    assert sorted(row.doc_id for row in filtered_df.collect()) == [
        n for n in range(200, 300) if n % 4
    ]
    assert fit_line_model(docs_df, labels_df.filter("quality = 1")) is PRIOR_MODEL


def test_holdout_accuracy_on_sample_data(spark, data_root):
    docs_df, labels_df = (
        read_corpus(spark, str(data_root / "sf0.1"), name)
        for name in ("documents", "labels")
    )
    predictions_df = judge_quality(
        docs_df, fit_line_model(docs_df, labels_df.filter("doc_id % 2 = 0"))
    )
    holdout_df = predictions_df.join(
        labels_df.filter("doc_id % 2 = 1"), "doc_id"
    ).filter("not base_failed")
    pass_rates = dict(
        holdout_df.selectExpr("quality", "int(kept) as kept")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.02


def test_falls_back_to_prior_model_without_labels(spark, corpus_dir, rows):
    verdicts = quality_verdicts(spark, corpus_dir).collect()
    assert len(verdicts) == len(rows) and all(row.kept for row in verdicts[:24])
