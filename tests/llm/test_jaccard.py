"""Tests that the prefix-filtered Jaccard similarity join matches an all-pairs comparison."""

import itertools
import random

import numpy as np
import pytest

from scorebox.llm.jaccard import (
    find_similar_pairs,
    find_similarity_groups,
    remove_near_duplicates,
)
from scorebox.llm.shingles import SimilarityConfig, choose_adaptive_prefix
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import (
    documents,
    mutate_text,
    make_edge_case_rows,
    generate_text,
    words,
)

SETTINGS = [
    SimilarityConfig(width=4, threshold=0.85),
    SimilarityConfig(
        width=5, threshold=0.8, crowd=3, tile_shingles=20_000, block_bytes=20_000
    ),
    SimilarityConfig(width=1, threshold=0.5, crowd=40, block_bytes=50_000),
]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    texts = [
        mutate_text(rng, generate_text("crowd", 120), rng.randrange(5))
        for _ in range(150)
    ]
    chain_text = generate_text("chain", 90)
    texts += [chain_text := mutate_text(rng, chain_text, 1) for _ in range(25)]
    texts += [
        mutate_text(rng, generate_text(n, 30 + 9 * n), rng.randrange(4))
        for n in list(range(25)) * 3
    ]
    texts += [
        " ".join(words(rng, rng.randrange(1, 14), vocabulary=25)) for _ in range(120)
    ]
    # Boundary cases: 17 of 20 shingles is exactly the 0.85 threshold, and 16 of 20 is exactly 0.8.
    texts += [generate_text("edge", size) for size in (20, 23, 28)] + [
        generate_text("rim", n) for n in (20, 24)
    ]
    texts += [generate_text("long", 30_000), generate_text("long", 29_000)]
    texts += ["Two Words", "two\twords", "TWO É", "two é"]
    ids = rng.sample(range(-100, 900), len(texts))
    return [*zip(ids, texts), *make_edge_case_rows(1000)]


def make_shingles(text, width):
    tokens = tuple((text or "").encode().lower().split())
    return frozenset(
        tokens[n : n + width] for n in range(max(1, len(tokens) - width + 1)) if tokens
    )


def links(shingle_sets, config):
    for (i, a), (j, b) in itertools.combinations(enumerate(shingle_sets), 2):
        if (overlap := len(a & b)) and overlap >= config.ratio * (
            len(a) + len(b) - overlap
        ):
            yield i, j


def find_clusters(shingle_sets, config):
    clusters = [{n} for n in range(len(shingle_sets))]
    for i, j in links(shingle_sets, config):
        if clusters[i] is not clusters[j]:
            clusters[i] |= clusters[j]
            for n in clusters[j]:
                clusters[n] = clusters[i]
    return clusters


def smallest_id(rows, cluster):
    return min((rows[n][0] for n in cluster if rows[n][0] is not None), default=None)


@pytest.mark.parametrize("similarity", SETTINGS)
def test_groups_match_brute_force(spark, rows, similarity):
    shingle_sets = [make_shingles(text, similarity.width) for _, text in rows]
    expected = [
        (doc_id, len(shingles), smallest_id(rows, cluster))
        for (doc_id, _), shingles, cluster in zip(
            rows, shingle_sets, find_clusters(shingle_sets, similarity)
        )
    ]
    assert_same_rows(
        find_similarity_groups(documents(spark, rows), similarity), expected
    )


@pytest.mark.parametrize("similarity", SETTINGS)
def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark, rows, similarity):
    rows = list(enumerate(text for _, text in rows))
    canonical_ids = {
        make_shingles(text, similarity.width): doc_id for doc_id, text in reversed(rows)
    }
    shingle_sets = sorted(canonical_ids, key=canonical_ids.get)
    expected = [
        (shingle_sets[i], shingle_sets[j]) for i, j in links(shingle_sets, similarity)
    ]
    pairs_df, membership_df = find_similar_pairs(documents(spark, rows), similarity)
    assert_same_rows(
        pairs_df,
        [
            (canonical_ids[a], canonical_ids[b], len(a & b), len(a & b) / len(a | b))
            for a, b in expected
        ],
    )
    del canonical_ids[frozenset()]
    expected_membership = [
        (n, canonical_ids.get(make_shingles(text, similarity.width), n))
        for n, text in rows
    ]
    assert_same_rows(membership_df, expected_membership)


def test_deduplication_keeps_one_row_per_group(spark):
    text = generate_text(1, 100)
    other_text = generate_text(2, 100)
    blank_rows = [(7, None), (7, None), (8, " ")]
    docs = documents(
        spark,
        [
            (3, text),
            (2, f"{text} more"),
            (2, f"{text} more"),
            (None, text),
            (3, other_text),
            *blank_rows,
        ],
    )
    deduplicated_df = remove_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"),
        [(2, f"{text} more"), (3, other_text), *blank_rows],
    )


def test_empty_input_returns_no_groups(spark):
    assert collect_rows(find_similarity_groups(documents(spark, []))) == []


def test_adaptive_prefix_extends_only_while_estimated_cost_decreases():
    def choose_prefix(*runs):
        frequencies = np.concatenate([np.full(count, value) for value, count in runs])
        return choose_adaptive_prefix(frequencies, SimilarityConfig(threshold=0.8))

    assert choose_prefix((1, 100)) == (21, 1)
    assert choose_prefix((1, 20), (2, 1), (60, 79)) == (21, 1)
    assert choose_prefix((3, 23), (60, 77)) == (23, 3)
    assert choose_prefix((3, 100)) == (27, 7)
    assert choose_prefix((3, 10), (500, 90)) == (21, 1)
