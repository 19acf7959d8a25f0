import re

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

import corpus_pipeline
from shoptrail.llm import queries
from shoptrail.llm.hilbert import assign_hilbert_shards
from shoptrail.llm.languages import fit_language_model, identify_languages
from shoptrail.llm.personal_data import find_personal_data
from shoptrail.llm.quality import judge_quality
from shoptrail.llm.repeats import mark_repeats
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    replace_random_words,
    make_df,
    generate_text,
    table,
    write_data_dir,
)

QUERIES = [
    queries.document_shards,
    queries.document_fingerprints,
    queries.repeated_passages,
    queries.quality_verdicts,
    queries.personal_data_spans,
    queries.piece_encodings,
    queries.page_texts,
    queries.packed_pieces,
    queries.near_duplicate_groups,
    queries.document_languages,
    corpus_pipeline.run,
]


def with_conflicting_columns(df):
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


def test_pipeline_applies_every_stage_and_preserves_clean_documents(
    spark, tokenizer_dir, tmp_path
):
    clean = generate_text("clean", 300)
    passage = generate_text("passage", 60)
    unique_text = generate_text("own", 200)
    # The email addresses are synthetic.
    contact_template = generate_text("contact", 40) + " Mail {} or {} now."
    texts = {
        # Filtered out before deduplication, so it must not count as the first occurrence of any text.
        0: f"{clean} {clean}",
        1: clean,
        2: clean,
        3: replace_random_words(clean, 1, 2),
        4: " | ".join(generate_text("menu", 80).split()),
        5: None,
        6: f"{generate_text('first', 200)}\n{passage}",
        7: f"{unique_text}_{passage}",
        8: contact_template.format("ann@example.org", "bo [at] example [dot] org"),
    }
    pieces = corpus_pipeline.run(
        spark, write_data_dir(tmp_path, [*texts.items(), (1, clean)])
    ).collect()
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / "byte_bpe_50k.json"))
    tokens_by_doc = {}
    for piece in sorted(pieces):
        tokens_by_doc.setdefault(piece.doc_id, []).extend(
            np.frombuffer(piece.ids, "<u4").tolist()
        )
    expected = {
        1: clean,
        6: texts[6],
        7: f"{unique_text}_",
        8: contact_template.format("[EMAIL]", "[EMAIL]"),
    }
    assert {
        doc_id: tokenizer.decode(tokens[:-1])
        for doc_id, tokens in tokens_by_doc.items()
    } == expected


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES[:-1]])
def test_stage_preserves_schema_and_extra_columns_on_edge_case_rows(
    spark, corpus_dir, rows, name
):
    docs_df = with_conflicting_columns(make_df(spark, rows))
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, corpus_dir)
    result_rows = result_df.collect()
    assert result_df.dtypes == docs_df.dtypes
    assert result_rows and all(
        list(row[5:]) == CONFLICTING_COLUMNS for row in result_rows
    )
    assert all(row.n_chars == len(row.text) for row in result_rows if row.text)


def test_packing_ignores_extra_columns(spark, tokenizer_dir, corpus_dir, rows):
    pieces_df = corpus_pipeline.pack_sequences(
        spark, with_conflicting_columns(make_df(spark, rows)), corpus_dir
    )
    assert pieces_df.filter("start = 0").count() == len(rows)


@pytest.mark.parametrize(
    ("operator", "replaced"),
    [
        (lambda df: assign_hilbert_shards(df, ["lang", "count"], 3), {"shard"}),
        (lambda df: identify_languages(df, fit_language_model(df)), set()),
        (mark_repeats, set()),
        (judge_quality, {"kept"}),
        (find_personal_data, {"spans"}),
    ],
)
def test_operator_overwrites_only_its_output_columns(spark, rows, operator, replaced):
    result_rows = operator(
        with_conflicting_columns(make_df(spark, rows[:30]))
    ).collect()
    assert len(result_rows) == 30
    assert {
        name for row in result_rows for name in CONFLICTING_COLUMNS if row[name] != name
    } == replaced


@pytest.mark.parametrize("query", QUERIES)
def test_query_returns_no_rows_for_empty_tables(spark, tokenizer_dir, tmp_path, query):
    pq.write_table(
        table([]).select([0, 1, 2]).rename_columns(["page_id", "url", "html"]),
        tmp_path / "pages.parquet",
    )
    pq.write_table(
        pa.schema({"doc_id": pa.int64(), "quality": pa.int64()}).empty_table(),
        tmp_path / "labels.parquet",
    )
    assert query(spark, write_data_dir(tmp_path, [])).collect() == []


@pytest.mark.parametrize(
    "query",
    [queries.quality_verdicts, queries.personal_data_spans, queries.document_languages],
)
def test_row_wise_query_plan_has_one_udf_call_and_no_shuffle(
    spark, corpus_dir, capsys, query
):
    query(spark, corpus_dir).explain()
    plan = capsys.readouterr().out
    assert len(re.findall(r"by_chunk\(", plan)) == 1 and "Exchange" not in plan
