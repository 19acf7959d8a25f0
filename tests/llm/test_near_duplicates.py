import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shoptrail.llm import partenum
from shoptrail.llm.arrays import Ragged, mix64, sizes_to_offsets
from shoptrail.llm.components import find_connected_components
from shoptrail.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_duplicate_groups,
)
from shoptrail.llm.queries import near_duplicate_groups
from shoptrail.llm.texts import to_sorted_sets
from tests.llm import plain
from tests.llm.corpus import replace_random_words, make_df, generate_text


def joined_signatures(sets, threshold):
    hashes = mix64(
        np.array([value for elements in sets for value in elements], np.uint64)
    )
    signatures = partenum.signatures(
        to_sorted_sets(
            Ragged(hashes, sizes_to_offsets(np.array(list(map(len, sets)))))
        ),
        threshold,
    )
    _, key_indices, counts = np.unique(
        signatures.keys, return_inverse=True, return_counts=True
    )
    set_ids = signatures.owner.repeat(signatures.sizes)
    keys_by_set = defaultdict(set)
    for position in partenum.select_join_signatures(signatures, counts[key_indices]):
        keys_by_set[set_ids[position]].add(signatures.keys[position])
    return keys_by_set


@settings(deadline=None, max_examples=150)
@given(
    st.integers(1, 300),
    st.integers(1, 10**9),
    st.sampled_from([Fraction(4, 5), Fraction(1, 3), Fraction(1)]),
)
def test_similar_sets_always_share_a_join_signature(size, seed, threshold):
    rng = random.Random(seed)
    sets = [
        set(
            range(
                seed + rng.randint(0, size // 3),
                seed + size + rng.randint(0, size // 3),
            )
        )
        for _ in range(25)
    ]
    signatures = joined_signatures(sets, threshold)
    for (i, a), (j, b) in combinations(enumerate(sets), 2):
        assert len(a & b) < threshold * len(a | b) or signatures[i] & signatures[j]


def test_passage_shared_by_all_sets_yields_no_candidate_pairs():
    sets = [{*range(1, 61), *range(1000 * n, 1000 * n + 90)} for n in range(1, 400)]
    assert not joined_signatures(sets, Fraction(4, 5))


def test_groups_match_brute_force_on_edge_case_documents(spark, corpus_dir, rows):
    assert Counter(
        map(tuple, near_duplicate_groups(spark, corpus_dir).collect())
    ) == Counter(plain.duplicate_groups(rows))


def test_groups_spanning_many_blocks_match_brute_force(spark, like_a_cluster):
    base_text = generate_text("base", 140)
    chain_words = generate_text("story", 300).split()
    texts = [
        # Variants near the similarity threshold, so some are connected by a single edge and some by none.
        *(replace_random_words(base_text, seed, 1 + seed % 4) for seed in range(60)),
        # A chain of sliding windows in which only adjacent windows are similar.
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 200, 8)),
        # A Jaccard similarity of 4/5 exactly meets the threshold; 4/6 is below it.
        *(
            "a b c d e f g h",
            "a b c d e f g h i",
            "p q r s t u v w",
            "p q r s t u v w x y",
        ),
    ]
    rows = list(
        zip(random.Random(1).sample(range(1000), len(texts)), texts, strict=True)
    )
    actual = find_duplicate_groups(
        make_df(spark, rows), SimilarityConfig(block_shingles=300, shard_bytes=10_000)
    ).collect()
    assert sorted(map(tuple, actual)) == sorted(plain.duplicate_groups(rows))


def test_deduplication_keeps_one_row_per_group(spark, rows):
    groups = plain.duplicate_groups(rows)
    expected = {
        row
        for row, (doc_id, _, component_id, _) in zip(rows, groups, strict=True)
        if doc_id == component_id
    }
    assert Counter(
        row[:2] for row in drop_near_duplicates(make_df(spark, rows)).collect()
    ) == Counter(expected)


def test_connected_components_of_chains_and_random_edges(spark):
    rng = random.Random(2)
    edges = [
        *((n, n + 1) for n in range(20)),
        *(rng.choices(range(30, 90), k=2) for _ in range(45)),
        (95, 95),
    ]
    expected = {
        node: root
        for node, root in enumerate(plain.connected_components(100, edges))
        if node != root
    }
    assert sorted(
        map(tuple, find_connected_components(spark.createDataFrame(edges)).collect())
    ) == sorted(expected.items())


@pytest.mark.parametrize("threshold", [0, 1.1])
def test_rejects_out_of_range_threshold(threshold):
    with pytest.raises(ValueError, match="threshold"):
        SimilarityConfig(threshold)
