import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, lit

from shoptrail.llm.queries import document_fingerprints
from shoptrail.llm.sketches import (
    downsample_sketch,
    compare_texts,
    estimate_containment,
    merged,
    merge_sketches_by_key,
    estimate_jaccard,
    scaled_sketch,
)
from tests.llm import plain
from tests.llm.corpus import replace_random_words, make_df, generate_text


def test_estimates_are_exact_at_scale_one(spark, rows):
    article = generate_text("article", 200)
    text_sketch = scaled_sketch("text", scale=1)
    article_sketch = scaled_sketch(lit(article), scale=1)
    result_df = make_df(spark, rows).select(
        "text",
        F.size(text_sketch),
        estimate_jaccard(text_sketch, article_sketch),
        estimate_containment(text_sketch, article_sketch),
    )
    for text, size, jaccard, containment in result_df.collect():
        a = plain.shingles(text)
        b = plain.shingles(article)
        assert (size, jaccard, containment) == (
            len(a),
            len(a & b) / len(a | b),
            len(a & b) / len(a) if a else None,
        )


def test_containment_detects_short_text_in_long_document(spark):
    short_text = generate_text("short", 600)
    texts_df = spark.createDataFrame(
        [
            (
                short_text,
                replace_random_words(short_text, 1, 60),
                f"{generate_text(1, 50_000)} {short_text} {generate_text(2, 500)}",
            )
        ]
    )
    short_sketch, edited_sketch, long_sketch = map(scaled_sketch, texts_df.columns)
    result_df = texts_df.select(
        estimate_containment(short_sketch, long_sketch),
        estimate_containment(edited_sketch, long_sketch),
        estimate_jaccard(short_sketch, long_sketch),
        F.size(long_sketch),
    )
    full_containment, partial_containment, jaccard, size = result_df.first()
    assert (
        full_containment == 1
        and partial_containment == pytest.approx(0.9**5, abs=0.15)
        and jaccard < 0.02
    )
    assert size == pytest.approx(51_100 / 8, rel=0.05)


def test_merged_and_downsampled_sketches_match_direct_computation(spark):
    words = generate_text("whole", 900).split()
    texts_df = spark.createDataFrame(
        [tuple(" ".join(part) for part in (words[:504], words[500:], words))]
    )
    head_sketch, tail_sketch, full_sketch = map(scaled_sketch, texts_df.columns)
    assert all(
        texts_df.select(
            merged(head_sketch, tail_sketch) == full_sketch,
            downsample_sketch(full_sketch, 32) == scaled_sketch("_3", 32),
        ).first()
    )
    partial_sketches_df = texts_df.select(
        lit("group").alias("group"),
        explode(array(head_sketch, tail_sketch)).alias("sketch"),
    )
    hashes = [
        row.hash
        for row in merge_sketches_by_key(
            partial_sketches_df, ["group"], "sketch"
        ).collect()
    ]
    assert sorted(hashes) == texts_df.select(full_sketch).first()[0]


def test_compare_texts_scores_each_version_column(spark):
    text = generate_text("text", 400)
    extra_text = generate_text("more", 400)
    rows = [
        (text, f"{text} {extra_text}", extra_text, "clash"),
        (None, "", extra_text, "clash"),
    ]
    versions_df = spark.createDataFrame(rows, ["text", "longer", "other", "near_other"])
    populated_row, empty_row = compare_texts(
        versions_df, "text", ["longer", "other"]
    ).collect()
    assert (
        populated_row.near_longer == pytest.approx(0.5, abs=0.15)
        and populated_row.contained_in_longer == 1
    )
    assert (populated_row.near_other, populated_row.contained_in_other) == (0, 0)
    assert (
        empty_row.text_sketch,
        empty_row.near_longer,
        empty_row.near_other,
        empty_row.contained_in_other,
    ) == ([], 1, 0, None)


def test_empty_sketches_fall_back_to_exact_jaccard(spark):
    texts = [generate_text(seed, 6) for seed in range(40)]
    rows = [
        (text, other)
        for text in texts
        for other in (text.upper(), f"{text} more", generate_text(text, 6), None)
    ]
    comparison_df = compare_texts(
        spark.createDataFrame(rows, ["text", "other"]), "text", ["other"]
    )
    empty_sketches_df = comparison_df.filter(
        F.size("text_sketch") + F.size("other_sketch") == 0
    )
    actual = empty_sketches_df.select(
        "text", "other", "near_other", estimate_jaccard("text_sketch", "other_sketch")
    ).collect()
    for text, other, similarity, estimate in actual:
        a, b = plain.shingles(text), plain.shingles(other)
        assert (similarity, estimate) == (len(a & b) / len(a | b), None)
    assert {row.near_other for row in actual} == {0, 2 / 3, 1}


def test_fingerprints_cover_all_rows_and_match_for_identical_texts(
    spark, corpus_dir, rows
):
    sketch_by_text = {"": []}
    for row, (doc_id, text) in zip(
        document_fingerprints(spark, corpus_dir).collect(), rows, strict=True
    ):
        assert (row.doc_id, row.sketch) == (
            doc_id,
            sketch_by_text.setdefault(text or "", row.sketch),
        )
