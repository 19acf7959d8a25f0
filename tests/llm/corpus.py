"""Small test corpora. All text, addresses and numbers here are synthetic."""

import random
from itertools import product

import pyarrow as pa
import pyarrow.parquet as pq

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
SYLLABLES = {
    "aa": "the ing er wh on st ly ed an ou",
    "bb": "sch ein ung keit ü ge ach tz ber en",
    "cc": "ción ñ ado que os rr mi ez ja í",
}
# Column names that the operators also use, plus one that needs quoting.
CONFLICTING_COLUMNS = "row rank index shard doc variant start end node key cell spans kept _chunk _piece _key count a.b".split()


def generate_text(seed, num_words, lang="aa"):
    """Generate random sentences and lines whose word sequence is unlikely to occur in other texts."""
    rng = random.Random(seed)
    vocabulary = [
        "".join(parts) for parts in product(SYLLABLES[lang].split(), repeat=3)
    ]
    separators = rng.choices([" ", ", ", ". ", ".\n"], [30, 2, 2, 1], k=num_words - 1)
    return "".join(
        word + sep
        for word, sep in zip(
            rng.choices(vocabulary, k=num_words), [*separators, "."], strict=True
        )
    )


def replace_random_words(text, seed, num_replacements):
    """Return ``text`` with ``num_replacements`` randomly chosen words replaced by new ones."""
    words = text.split(" ")
    for position in random.Random(seed).sample(range(len(words)), num_replacements):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


def make_edge_case_texts():
    """Return typical texts plus null, blank, very short, very long, duplicate and periodic ones."""
    passage = generate_text("passage", 40)
    article = generate_text("article", 200)
    return [
        *(
            generate_text(seed, 30 + 7 * seed, lang)
            for seed, lang in enumerate([*SYLLABLES] * 8)
        ),
        *(
            f"{generate_text(seed, 35)} {passage} {generate_text(-seed - 1000, 20)}"
            for seed in range(100, 106)
        ),
        *[article] * 3,
        article.upper(),
        *(replace_random_words(article, seed, seed) for seed in range(1, 9)),
        *[None, None, "", "", " \t\n\x0b\x0c\r", "one", "ONE", "one two"],
        *["a\x00b " * 60, "\x00" * 150, "12 34", "😀" * 90],
        "a" * 400,
        "ab" * 300 + "c" + "ab" * 80,
        "中文没有空格" * 50,
        "same line here\nsame line here\n\n \nsame line here \nno break",
        f"{generate_text('contact', 30)} Write to ann.lee@example.org or call +1 (202) 555-0143 today.",
        generate_text("very long", 40_000),
    ]


def make_edge_case_rows():
    """Return ``make_edge_case_texts`` as (id, text) rows, plus a duplicate row, a duplicate id and null ids."""
    rows = [(3 * i - 6, text) for i, text in enumerate(make_edge_case_texts())]
    return [
        *rows,
        rows[1],
        (rows[2][0], generate_text("other", 50)),
        (None, rows[3][1]),
        (None, generate_text("nameless", 50)),
    ]


def table(rows):
    """Build an Arrow documents table from (id, text) or (id, text, lang) rows. Some metadata is null."""
    langs = [*SYLLABLES]
    records = (
        {
            "doc_id": doc_id,
            "text": text,
            "lang": lang[0] if lang else langs[i % 3] if i < 24 else None,
            "source": [None, "hot", "hot", f"site{i % 5}"][i % 4],
            "n_chars": text and len(text) or None,
        }
        for i, (doc_id, text, *lang) in enumerate(rows)
    )
    return pa.Table.from_pylist(list(records), DOCUMENTS_SCHEMA)


def make_df(spark, rows):
    return spark.createDataFrame(table(rows))


def write_data_dir(data_dir, rows):
    pq.write_table(table(rows), data_dir / "documents.parquet")
    return str(data_dir)
