import struct
import sys
import unicodedata

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from shoptrail.llm.piece_models import PieceType, Piece, PieceModel, parse_model
from shoptrail.llm.piece_transducer import PieceTransducer
from shoptrail.llm.queries import piece_encodings

FRAGMENTS = [
    " ",
    "   ",
    "▁",
    "\n",
    "the",
    "ing",
    "inter",
    "national",
    "e",
    "s",
    "==",
    "-",
    "12",
    "<s>",
    "<0x41>",
    "ß",
    "中",
    "𓀀",
]
TEXTS = st.lists(
    st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join),
    max_size=8,
)
# Characters that normalisation composes, expands, maps to spaces or removes.
NORMALIZATION_TEXTS = st.lists(
    st.text(
        "aeAE \t\n▁\u0301\u0323\u0302\u00a0\u200b\x00\x01¨ﬁ㎏Ａｶﾞ\u1112\u1161\u11ab"
    ),
    max_size=8,
)


def field(number, value):
    """Encode a protobuf field. Only small integers and short length-delimited values are supported."""
    return (
        bytes([number << 3, value])
        if isinstance(value, int)
        else bytes([number << 3 | 2, len(value)]) + value
    )


@pytest.fixture(scope="module")
def content(tokenizer_dir):
    return (tokenizer_dir / "piece_bpe_32k.model").read_bytes()


@pytest.fixture(scope="module")
def library(content):
    return SentencePieceProcessor(model_proto=content)


@pytest.fixture(scope="module")
def transducer(content):
    return PieceTransducer(parse_model(content))


@settings(deadline=None, max_examples=300)
@given(texts=TEXTS)
def test_shortest_path_encoding_matches_sentencepiece_bpe(transducer, library, texts):
    ids = transducer.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [library.encode(text) for text in texts]
    assert transducer.decode(ids).to_pylist() == [
        text.replace("▁", " ") for text in texts
    ]


def test_piece_pair_encoding_matches_sentencepiece_across_vocabulary(
    transducer, library
):
    pieces = [library.id_to_piece(i) for i in range(library.get_piece_size())]
    texts = [piece + pieces[i * 7919 % len(pieces)] for i, piece in enumerate(pieces)]
    assert transducer.encode(pa.array(texts)).to_pylist() == library.encode(
        texts, num_threads=1
    )


def test_decoding_special_tokens_and_invalid_utf8_matches_sentencepiece(
    transducer, library
):
    id_lists = [
        [1, *library.encode("two words"), 2],
        [*library.encode("a"), 0],
        [library.piece_to_id("<0xFF>")],
        [],
    ]
    assert transducer.decode(pa.array(id_lists)).to_pylist() == [
        library.decode(ids) for ids in id_lists
    ]


@settings(deadline=None)
@given(
    st.text("ab é", max_size=10), st.lists(st.floats(-9, -1), min_size=9, max_size=9)
)
def test_unigram_model_selects_most_probable_segmentation(text, weights):
    # Synthetic test vocabulary.
    scores = dict(zip("▁ a b ab ba ▁a aa bab ▁ab".split(), weights, strict=True))
    byte_pieces = [Piece(f"<0x{byte:02X}>", 0, PieceType.BYTE) for byte in range(256)]
    model = PieceModel(
        (
            *byte_pieces,
            *(Piece(piece, score, PieceType.NORMAL) for piece, score in scores.items()),
        ),
        is_bpe=False,
    )

    def get_best_score(suffix):
        candidates = (scores | {"é": 0}).items()
        return max(
            (
                score + get_best_score(suffix[len(piece) :])
                for piece, score in candidates
                if suffix.startswith(piece)
            ),
            default=0,
        )

    unigram = PieceTransducer(model)
    ids = unigram.encode(pa.array([text]))
    normalised = "".join(f"▁{word}" for word in text.split())
    assert sum(model.pieces[i].score for i in ids[0].as_py()) == pytest.approx(
        get_best_score(normalised)
    )
    assert unigram.decode(ids).to_pylist() == [" ".join(text.split())]


@pytest.fixture(
    scope="module",
    params=[
        ("nmt_nfkc", 1, 1),
        ("nmt_nfkc_cf", 1, 0),
        ("nfkc", 0, 1),
        ("identity", 1, 1),
    ],
)
def normalising(request, content):
    """Return a transducer and a SentencePiece processor for the same vocabulary with the normaliser overridden."""
    rule_name, add_dummy_prefix, remove_extra_whitespaces = request.param
    character_map = SentencePieceNormalizer(
        rule_name=rule_name
    ).serialized_model_proto()
    model_proto = (
        content
        + character_map
        + field(
            3,
            field(3, add_dummy_prefix)
            + field(4, remove_extra_whitespaces)
            + field(5, 1),
        )
    )
    return PieceTransducer(parse_model(model_proto)), SentencePieceProcessor(
        model_proto=model_proto
    )


@settings(deadline=None, max_examples=150)
@given(texts=TEXTS | NORMALIZATION_TEXTS)
def test_character_map_normalisation_matches_sentencepiece(normalising, texts):
    transducer, processor = normalising
    ids = transducer.encode(pa.array(["skipped", None, *texts], pa.string())[1:])
    assert ids.to_pylist() == [None, *map(processor.encode, texts)]


def test_normalisation_matches_sentencepiece_for_every_character(normalising):
    transducer, processor = normalising
    chars = [
        c
        for c in map(chr, range(sys.maxunicode + 1))
        if unicodedata.category(c) not in ("Cn", "Co", "Cs")
    ]
    texts = ["".join(chars[start : start + 50]) for start in range(0, len(chars), 50)]
    texts += [unicodedata.normalize("NFD", text) for text in texts]
    assert transducer.encode(pa.array(texts)).to_pylist() == processor.encode(
        texts, num_threads=1
    )


@pytest.mark.parametrize("model_type", [1, 2], ids=["unigram", "bpe"])
@settings(deadline=None, max_examples=50)
@given(texts=st.lists(st.text("ab é中", max_size=12), max_size=6))
def test_consecutive_unknown_characters_encode_as_one_piece_without_byte_fallback(
    model_type, texts
):
    # Synthetic test vocabulary.
    pieces = [
        ("<unk>", PieceType.UNKNOWN),
        *((text, PieceType.NORMAL) for text in "ab ▁a ▁ab ▁ a b".split()),
    ]
    model_proto = field(2, field(3, model_type)) + field(3, field(3, 0))
    for rank, (text, kind) in enumerate(pieces):
        model_proto += field(
            1,
            field(1, text.encode())
            + b"\x15"
            + struct.pack("<f", -(rank**0.5))
            + field(3, kind),
        )
    processor = SentencePieceProcessor(model_proto=model_proto)
    ids = PieceTransducer(parse_model(model_proto)).encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [processor.encode(text) for text in texts]


@pytest.mark.parametrize(
    ("addition", "reason"),
    [
        (field(3, field(2, b"x")), "character map is damaged"),
        (field(5, field(2, b"x")), "character map for decoding"),
        (
            field(1, field(1, b"<sep>") + field(3, PieceType.USER_DEFINED)),
            "user-defined",
        ),
    ],
)
def test_rejects_unsupported_model(content, addition, reason):
    with pytest.raises(ValueError, match=reason):
        PieceTransducer(parse_model(content + addition))


def test_edge_case_documents_round_trip(spark, corpus_dir, rows, library):
    for row, (doc_id, text) in zip(
        piece_encodings(spark, corpus_dir).collect(), rows, strict=True
    ):
        ids = None if text is None else library.encode(text)
        assert tuple(row) == (doc_id, len(ids or ()), ids, True)
