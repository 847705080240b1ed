"""Substring deduplication with bucketed suffix arrays matches a brute-force substring lookup."""

import math
import random
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st

from scorebox.llm.substrings import SubstringDedupConfig, remove_repeated_passages
from scorebox.llm.suffix_arrays import longest_previous_factors
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import documents, mutate_text, make_edge_case_rows, generate_text


@examples(deadline=None, database=None)
@given(
    st.lists(st.tuples(st.text("\0ab", max_size=6), st.integers(0, 5))),
    st.integers(1, 4),
)
def test_longest_previous_factors_match_brute_force(entries, min_length):
    def common_prefix_length(a, b):
        return max(n for n in range(min(len(a), len(b)) + 1) if a[:n] == b[:n])

    padded = "".join(text.ljust(6, "\0") for text, _ in entries).encode()
    actual = longest_previous_factors(
        np.frombuffer(padded, np.uint8).reshape(-1, 6),
        np.array([len(text) for text, _ in entries], int),
        np.array([position for _, position in entries], int),
        min_length,
    )
    longest = [
        max([0, *(common_prefix_length(a, b) for b, q in entries if q < p)])
        for a, p in entries
    ]
    assert actual.tolist() == [
        factor if factor >= min_length else 0 for factor in longest
    ]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(6)
    passage = generate_text("passage", 60)
    phrase = "é, the same thirty bytes here:"
    texts = [mutate_text(rng, passage, rng.randrange(4)) for _ in range(40)]
    texts += [
        f"{generate_text(n, 8)}{phrase}{generate_text(n % 40, 8)}" for n in range(80)
    ]
    texts += [
        f"<{n}{generate_text(size, 30)[:size]}{n}>"
        for size in (49, 50, 51)
        for n in "ab"
    ]
    texts += [
        "".join(rng.choices("ab", [9, 1], k=rng.randrange(300))) for _ in range(40)
    ]
    texts += [
        generate_text("self", 20) * 3,
        "\0" * 60,
        "\0" * 70,
        "x" * 25,
        "x" * 25,
        "x" * 50,
    ]
    texts += [
        generate_text("long", 20_000),
        mutate_text(rng, generate_text("long", 20_000), 500),
    ]
    return [
        *zip(rng.sample(range(-100, 900), len(texts)), texts),
        *make_edge_case_rows(1000),
    ]


def brute_force(rows, length):
    ranked = [(math.inf if n is None else n, (text or "").encode()) for n, text in rows]
    first_rank = {}
    for rank, data in sorted(ranked, reverse=True):
        first_rank.update(
            (data[i : i + length], rank) for i in range(len(data) - length + 1)
        )
    for (doc_id, _), (rank, data) in zip(rows, ranked):
        removal_mask = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if first_rank[data[i : i + length]] < rank:
                removal_mask[i : i + length] = b"\1" * length
        spans = [match.span() for match in re.finditer(b"\1+", removal_mask)]
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        yield doc_id, len(data), sum(removal_mask), spans, kept_bytes


@pytest.mark.parametrize(
    "repeats",
    [
        SubstringDedupConfig(),
        SubstringDedupConfig(50, hot_count=5, block_bytes=4000),
        SubstringDedupConfig(9, 30, block_bytes=20_000),
    ],
)
def test_removed_bytes_match_brute_force(spark, rows, repeats):
    actual = remove_repeated_passages(documents(spark, rows), repeats).collect()
    assert_same_rows(
        [(*row[:3], list(map(tuple, row.spans)), bytes(row.kept)) for row in actual],
        list(brute_force(rows, repeats.length)),
    )


def test_split_utf8_character_decodes_to_replacement_character(spark):
    prefix = generate_text(1, 20)
    result_df = remove_repeated_passages(
        documents(spark, [(1, f"{prefix}é"), (2, f"{prefix}è!")])
    )
    assert collect_rows(result_df.where("doc_id = 2").select("kept", "text")) == [
        (b"\xa8!", "�!")
    ]


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, "short"), (2, "short")]])
def test_removes_nothing_from_empty_null_or_short_input(spark, rows):
    result_df = remove_repeated_passages(documents(spark, rows)).select(
        "doc_id", "n_removed", "text"
    )
    assert_same_rows(result_df, [(doc_id, 0, text or "") for doc_id, text in rows])
