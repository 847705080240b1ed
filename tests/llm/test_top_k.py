"""Histogram-based top-k selection matches a full sort of the scores."""

import math
import random
import struct

import pytest

from scorebox.llm.top_k import quantise_embeddings, top_k
from tests.comparing import assert_same_rows
from tests.llm.corpus import documents

INVALID_VECTORS = [
    (900, None),
    (901, [1.0, None]),
    (902, [math.nan]),
    (903, [-math.inf]),
    (None, [1.0]),
]


def search_top_k(spark, rows, k, **options):
    vectors_df = quantise_embeddings(
        documents(spark, rows + INVALID_VECTORS, "vec_id long, embedding array<float>")
    )
    return top_k(vectors_df.where("vec_id % 10 = 0"), vectors_df, k, **options)


def brute_force(rows, k):
    def quantise(x):
        return math.floor(256 * struct.unpack("f", struct.pack("f", x))[0])

    vectors = [(vec_id, tuple(map(quantise, vector))) for vec_id, vector in rows]
    expected = []
    for query_id, query in {row for row in vectors if row[0] % 10 == 0}:
        dot_products = [
            (sum(map(int.__mul__, query, v)), n) for n, v in vectors if n != query_id
        ]
        ranked = sorted((-score, n) for score, n in dot_products)
        expected += [
            (query_id, rank, n, -neg_score)
            for rank, (neg_score, n) in enumerate(ranked[:k], 1)
        ]
    return expected


@pytest.mark.parametrize("options", [{}, {"bin_bits": 4, "block_components": 150}])
def test_handles_ties_duplicates_and_ragged_vectors(spark, options):
    rng = random.Random(3)
    rows = [(n, [rng.gauss(0, 0.5) for _ in range(6)]) for n in range(-50, 150)]
    rows += [(n, [0.9] * 6) for n in range(150, 260)]
    rows += [
        (260, []),
        (270, [0.0] * 6),
        (280, [-1.0]),
        (281, [0.5] * 9),
        rows[0],
        rows[1],
    ]
    assert_same_rows(search_top_k(spark, rows, 5, **options), brute_force(rows, 5))


def test_scores_are_exact_beyond_double_precision(spark):
    rows = [(n, [2.0**21, n / 256]) for n in range(12)] + [
        (12, [2.0**25]),
        (13, [-(2.0**25)]),
    ]
    assert_same_rows(search_top_k(spark, rows, 20, bin_bits=16), brute_force(rows, 20))


def test_scores_are_exact_across_int64_range(spark):
    rows = [(0, [2.0**24, 1 / 256]), (1, [5.3e6]), (2, [6.6e6]), (3, [-6.6e6])]
    rows += [(4, [2.0**23, -1 / 256]), (5, [-(2.0**23)])]
    expected = brute_force(rows, 5)
    assert (expected[0][3], expected[-1][3]) == (2**63 - 1, -(2**63))
    assert_same_rows(search_top_k(spark, rows, 5, bin_bits=16), expected)
    assert_same_rows(search_top_k(spark, rows, 2, bin_bits=16), expected[:2])


@pytest.mark.parametrize("component", [2.0**40, -(2.0**40), 2.0**60])
def test_int64_overflow_raises(spark, component):
    with pytest.raises(Exception, match="does not fit in 64 bits"):
        search_top_k(spark, [(0, [2.0**21]), (1, [component])], 1)


@pytest.mark.parametrize(
    "rows", [[], [(0, [1.0])], [(1, [1.0])], [(0, [1.0]), (1, [-1.0])]]
)
def test_handles_fewer_than_k_candidates(spark, rows):
    assert_same_rows(search_top_k(spark, rows, 5), brute_force(rows, 5))
