import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shoptrail.llm.packing import (
    PackingConfig,
    assemble_sequences,
    pack_documents,
    place,
)
from shoptrail.llm.queries import packed_pieces
from tests.llm.corpus import make_df


def get_covered_lengths(pieces):
    """Return the total length per key, asserting that its pieces are non-empty and contiguous from offset 0."""
    end_offsets = Counter()
    for key, start, length in sorted(pieces):
        assert start == end_offsets[key] and length > 0
        end_offsets[key] += length
    return end_offsets


@settings(deadline=None, max_examples=300)
@given(st.lists(st.integers(1, 70), max_size=40), st.integers(1, 24))
def test_packs_every_token_once_into_fewest_sequences(lengths, capacity):
    pieces = place(lengths, PackingConfig(capacity))
    assert get_covered_lengths(
        (piece.document, piece.start, piece.length) for piece in pieces
    ) == dict(enumerate(lengths))
    sequence_lengths = get_covered_lengths(
        (piece.sequence, piece.offset, piece.length) for piece in pieces
    )
    assert (
        len(sequence_lengths) == -(-sum(lengths) // capacity)
        and max(sequence_lengths.values(), default=0) <= capacity
    )


def test_prefers_lowest_cost_sequence_to_least_filled():
    def get_sequence_ids(break_even_tokens):
        return [
            piece.sequence
            for piece in place(
                [10, 6, 6, 3], PackingConfig(16, break_even_tokens=break_even_tokens)
            )
        ]

    assert get_sequence_ids(break_even_tokens=1) == [0, 1, 1, 1]
    assert get_sequence_ids(break_even_tokens=10**6) == [0, 1, 1, 0]


def test_splits_document_only_if_no_sequence_has_capacity():
    assert [piece[:3] for piece in place([6, 6, 6], PackingConfig(10))] == [
        (0, 0, 6),
        (1, 0, 6),
        (2, 0, 4),
        (2, 4, 2),
    ]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_document_tokens_round_trip_through_packed_sequences(
    spark, tokenizer_dir, rows, name
):
    rng = random.Random(1)
    fragments = [
        " ",
        " ",
        "  ",
        "\n",
        "\t",
        " ",
        "　",
        "a",
        "é",
        "'s",
        "1",
        "<|endoftext|>",
    ]
    texts = [
        *(text for _, text in rows),
        *("".join(rng.choices(fragments, k=12)) for _ in range(600)),
    ]
    pieces_df = pack_documents(
        make_df(spark, list(enumerate(texts))),
        str(tokenizer_dir / name),
        PackingConfig(64, shard_bytes=50_000),
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(pieces_df).collect()
    }
    tokens_by_doc = defaultdict(list)
    for piece in sorted(pieces_df.collect(), key=lambda piece: piece.start):
        tokens_by_doc[piece.doc_id] += sequences[piece.sequence_id][piece.offset :][
            : piece.length
        ].tolist()
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / name))
    assert tokens_by_doc == {
        n: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for n, text in enumerate(texts)
    }


def test_packs_all_edge_case_rows(spark, tokenizer_dir, corpus_dir, rows):
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / "byte_bpe_50k.json"))
    tokens = [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1])
        for doc_id, text in rows
    ]
    expected_ids = {(doc_id, len(ids)): np.array(ids, "<u4") for doc_id, ids in tokens}
    pieces = packed_pieces(spark, corpus_dir).collect()
    assert all(
        p.ids_crc32
        == zlib.crc32(expected_ids[p.doc_id, p.doc_tokens][p.start :][: p.length])
        for p in pieces
    )
    sequence_lengths = get_covered_lengths(
        (piece.sequence_id, piece.offset, piece.length) for piece in pieces
    )
    assert (
        sequence_lengths.total()
        == sum(len(ids) for _, ids in tokens)
        > 2048 * (len(sequence_lengths) - 1)
    )
    assert max(sequence_lengths.values()) == 2048


def test_packing_is_independent_of_input_partitioning(spark, tokenizer_dir, rows):
    df = make_df(spark, rows)
    path = str(tokenizer_dir / "byte_bpe_50k.json")
    assert Counter(pack_documents(df, path).collect()) == Counter(
        pack_documents(df.repartition(5), path).collect()
    )
