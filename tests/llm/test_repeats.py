import hashlib
import random
from collections import Counter, defaultdict
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shoptrail.llm.queries import repeated_passages
from shoptrail.llm.repeats import (
    RepeatSearchConfig,
    _with_repeat_spans,
    mark_repeats,
    remove_repeats,
    find_repeat_groups,
)
from shoptrail.llm.suffix_arrays import maximal_repeats
from tests.llm import plain
from tests.llm.corpus import make_df, generate_text


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.text("ab\x00", min_size=3, max_size=14).map(str.encode),
        min_size=1,
        max_size=6,
    ),
    st.integers(1, 3),
)
def test_interval_scan_finds_all_occurrences_of_maximal_repeats(strings, min_length):
    groups = [
        (
            strings[batch.string[lo]][batch.start[lo] :][: batch.length[lo]],
            sorted(zip(batch.string[lo:hi], batch.start[lo:hi])),
        )
        for batch in maximal_repeats(pa.array(strings), min_length)
        for lo, hi in pairwise(batch.groups)
    ]
    expected = plain.maximal_repeats(strings, min_length)
    assert sorted(groups) == sorted(
        (repeat, sorted(occurrences)) for repeat, occurrences in expected.items()
    )


def test_repeat_removal_matches_brute_force_on_edge_cases(spark, corpus_dir, rows):
    expected = plain.repeated_spans(rows)

    def build_expected_summary(doc_id, text):
        (spans, kept_bytes), total_bytes = expected[doc_id, text], len(
            (text or "").encode()
        )
        return (
            doc_id,
            total_bytes,
            total_bytes - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )

    assert Counter(
        row[:5] for row in repeated_passages(spark, corpus_dir).collect()
    ) == Counter(build_expected_summary(*r) for r in rows)


@pytest.mark.parametrize(
    ("min_length", "anchor_segments"), [(8, 4096), (17, 4096), (17, 1), (50, 5)]
)
def test_result_is_independent_of_partitioning(
    spark, like_a_cluster, configured, min_length, anchor_segments
):
    rng = random.Random(min_length)
    phrases = ["".join(rng.choices("abé", k=rng.randint(1, 40))) for _ in range(12)]
    rows = [
        (n, "".join(rng.choices(phrases, k=rng.randint(0, 12))))
        for n in rng.sample(range(500), 80)
    ]
    with configured({"spark.sql.execution.arrow.maxRecordsPerBatch": "23"}):
        marked = mark_repeats(
            make_df(spark, rows),
            RepeatSearchConfig(min_length, anchor_segments, shard_bytes=2000),
        ).collect()
    actual = {
        (row.doc_id, row.text): (list(map(tuple, row.repeated_spans)), row.kept_bytes)
        for row in marked
    }
    assert actual == plain.repeated_spans(rows, min_length)


def test_detects_self_overlapping_repeats_at_every_period(spark):
    rows = [
        (
            period,
            (random.Random(period).randbytes(60).hex()[:period] * 200)[: 100 + period],
        )
        for period in range(1, 120)
    ]
    marked = mark_repeats(make_df(spark, rows)).collect()
    assert {row.doc_id: row.repeated_spans for row in marked} == {
        period: [(period, 100 + period)] for period, _ in rows
    }


def test_removal_requires_min_length_and_respects_utf8_boundaries(spark):
    passage = generate_text("passage", 40)[:100]
    # The two accented characters have the same leading byte in UTF-8.
    rows = [
        (1, f"<{passage}é"),
        (2, f"[{passage[:99]}]"),
        (3, f"({passage})"),
        (4, f"{{{passage}è}}"),
        (5, None),
    ]
    actual = dict(
        remove_repeats(make_df(spark, rows)).select("doc_id", "text").collect()
    )
    assert actual == dict(rows) | {3: "()", 4: "{}"}


@pytest.mark.parametrize("anchor_segments", [2, 4096])
def test_groups_all_occurrences_of_repeated_passage(spark, anchor_segments):
    long = generate_text("long", 120)
    short = generate_text("short", 20)
    rows = [
        (1, f"A{long}B{short}C"),
        (2, f"DD{long}E{long}"),
        (3, long),
        (None, f"FFF{short}"),
        (5, generate_text(5, 90)),
    ]
    groups = defaultdict(set)
    for row in find_repeat_groups(
        make_df(spark, rows), RepeatSearchConfig(anchor_segments=anchor_segments)
    ).collect():
        groups[row.repeat_id, row.length].add((row.doc_id, row.start))
    assert sorted(
        (length, occurrences) for (_, length), occurrences in groups.items()
    ) == [
        (len(short), {(1, len(long) + 2), (None, 3)}),
        (len(long), {(1, 1), (2, 2), (2, len(long) + 3), (3, 0)}),
    ]


def test_near_duplicates_emit_spans_per_run_not_per_window(spark):
    # Synthetic near-duplicates: each replaces one character at a different position.
    passage = generate_text("common", 200)[:400]
    rows = [
        (doc_id, f"{passage[: doc_id * 7]}#{passage[doc_id * 7 + 1 :]}")
        for doc_id in range(50)
    ]
    docs_df = make_df(spark, rows)
    config = RepeatSearchConfig(anchor_segments=1)
    assert (
        max(
            len(row.start or ())
            for row in _with_repeat_spans(docs_df, config).collect()
        )
        < 25
    )
    marked = mark_repeats(docs_df, config).collect()
    actual = {
        (row.doc_id, row.text): (list(map(tuple, row.repeated_spans)), row.kept_bytes)
        for row in marked
    }
    assert actual == plain.repeated_spans(rows)
