import zlib

import numpy as np
import pytest

from shoptrail.llm.languages import fit_language_model, identify_languages
from shoptrail.llm.queries import document_languages, read_corpus
from tests.llm.corpus import SYLLABLES, make_df, generate_text, write_data_dir

LANGUAGES = [*SYLLABLES]
TO_CYRILLIC = {
    letter: letter - ord("a") + ord("а") for letter in range(ord("a"), ord("z") + 1)
}


def make_labelled_documents(doc_ids):
    """Generate (id, text, lang) rows. The first language appears in both Latin and Cyrillic script."""
    rows = [
        (n, generate_text(n, 5 + n % 90, LANGUAGES[n % 3]), LANGUAGES[n % 3])
        for n in doc_ids
    ]
    return [
        (n, text if n % 9 else text.translate(TO_CYRILLIC), lang)
        for n, text, lang in rows
    ]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        make_df(spark, make_labelled_documents(range(300))), sample_size=80
    )


def test_identifies_language_of_held_out_texts_in_either_script(spark, model):
    predictions = identify_languages(
        make_df(spark, make_labelled_documents(range(300, 600))), model
    ).collect()
    assert all(
        row.nearest_language == row.lang and 0 < row.cosine <= 1 for row in predictions
    )
    assert sum(row.language == row.lang for row in predictions) >= 297
    assert model.languages.count(LANGUAGES[0]) > 1
    assert np.linalg.norm(model.centroids, axis=0) == pytest.approx(1, abs=1e-3)


@pytest.mark.parametrize("sample_size", [1, 10, 50])
def test_duplicates_do_not_shrink_sample_of_low_resource_language(spark, sample_size):
    rows = [(n, generate_text(n, 20, "bb"), "bb") for n in range(30)]
    docs_df = make_df(spark, rows + rows[:1] * 20_000)
    # With as many centroids as texts, each sampled text gets its own centroid.
    fitted_model = fit_language_model(
        docs_df, centroids=sample_size, sample_size=sample_size
    )
    assert fitted_model.languages == ["bb"] * min(sample_size, len(rows))


def test_rejects_texts_far_from_every_centroid(spark, model):
    texts = [
        "Αυτό το κείμενο δεν μοιάζει με καμία γνωστή γλώσσα",
        "这段文字不属于任何学过的语言",
        "xylykyp pyvyx fyk kuukkuu päivää",
    ]
    predictions = identify_languages(
        make_df(spark, list(enumerate(texts))), model
    ).collect()
    assert all(
        row.language == "und" and row.nearest_language in LANGUAGES
        for row in predictions
    )


def test_prediction_depends_only_on_row_text(spark, model, rows):
    def predict(input_rows):
        predictions = identify_languages(make_df(spark, input_rows), model).collect()
        return {
            (row.text, row.nearest_language, round(row.cosine, 5))
            for row in predictions
        }

    assert len(predict(rows) | predict(rows[::-1])) == len({text for _, text in rows})


def test_only_texts_without_letters_are_undetermined(spark, corpus_dir, rows):
    for row, (doc_id, text) in zip(
        document_languages(spark, corpus_dir).collect(), rows, strict=True
    ):
        assert row.held_out == (
            doc_id is not None and zlib.crc32(str(doc_id).encode()) % 3 == 1
        )
        has_letter = any(map(str.isalpha, text or ""))
        assert (
            row.lang_pred in LANGUAGES
            if has_letter
            else (row.lang_pred, row.score) == ("und", 0)
        )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    rows = [
        (n, text, "secret" if zlib.crc32(str(n).encode()) % 3 == 1 else None)
        for n, text, _ in make_labelled_documents(range(30))
    ]
    assert {
        row.lang_pred
        for row in document_languages(spark, write_data_dir(tmp_path, rows)).collect()
    } == {"und"}


def test_held_out_accuracy_on_sample_data(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    held_out_df = (
        document_languages(spark, data_dir)
        .filter("held_out")
        .join(read_corpus(spark, data_dir), "doc_id")
    )
    accuracy, rejection_rate = held_out_df.selectExpr(
        "avg(int(lang = lang_pred))", "avg(int(rejected))"
    ).first()
    assert accuracy > 0.97 and rejection_rate < 0.03
