"""Tests that spaced-seed matching finds the same benchmark overlaps as brute-force alignment."""

import itertools
import random

import pytest
import regex

from scorebox.llm.decontamination import (
    SpacedSeeds,
    detect_contamination,
    find_excluded_items,
    remove_contaminated,
)
from tests.building import frame
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import (
    documents,
    mutate_text,
    make_edge_case_rows,
    generate_text,
    assert_jvm_only,
    words,
)

BENCHMARK_ITEMS = [
    (n, generate_text(f"item {n}", size)) for n, size in enumerate([13, 30, 11, 10, 60])
]
BENCHMARK_ITEMS += [
    (5, None),
    (6, ""),
    (7, BENCHMARK_ITEMS[1][1]),
    (None, generate_text("nameless", 40)),
    BENCHMARK_ITEMS[0],
]
CLEAN_RESULT = (False, None, None, None, None)


def make_benchmark(spark, items=BENCHMARK_ITEMS):
    return frame(spark, items, "item_id long, text string")


def split_words(text):
    return regex.findall(r"[\p{L}\p{N}\p{M}]+", (text or "").lower())


def max_matching_words(text, item, window):
    text, item = split_words(text), split_words(item)
    diagonals = {}
    for (i, text_word), (j, item_word) in itertools.product(
        enumerate(text), enumerate(item)
    ):
        if text_word == item_word:
            diagonals.setdefault(i - j, []).append(j)
    counts = [
        sum(j <= k < j + window for k in hits)
        for hits in diagonals.values()
        for j in hits
    ]
    return max(counts, default=0)


def brute_force(rows, seeds, items=BENCHMARK_ITEMS):
    expected = []
    min_matches = seeds.window - seeds.substitutions
    thresholds = [
        min(min_matches, len(split_words(item)) or min_matches) for _, item in items
    ]
    for doc_id, text in rows:
        scored = [
            (max_matching_words(text, item, seeds.window), item_id)
            for item_id, item in items
        ]
        hits = [
            (count, item_id)
            for (count, item_id), threshold in zip(scored, thresholds)
            if count >= threshold
        ]
        min_item_id = min(
            (item_id for _, item_id in hits if item_id is not None), default=None
        )
        expected.append(
            (
                doc_id,
                bool(hits),
                min_item_id,
                max((count for count, _ in hits), default=None),
            )
        )
    return expected


@pytest.fixture(scope="module")
def rows():
    rng, texts = random.Random(2), []
    for num_substitutions in (2, 3):
        for positions in itertools.combinations(range(13), num_substitutions):
            item = [
                ("new" if n in positions else w)
                for n, w in enumerate(BENCHMARK_ITEMS[0][1].split())
            ]
            texts.append(" ".join([generate_text(len(texts), rng.randrange(3)), *item]))
    for _, item in BENCHMARK_ITEMS[:5] * 20:
        texts.append(
            f"{generate_text(len(texts), 9)} {mutate_text(rng, item, rng.randrange(10))} end"
        )
    texts += [
        BENCHMARK_ITEMS[1][1].upper().replace(" ", ",\n"),
        f"{generate_text('long', 5000)} {BENCHMARK_ITEMS[2][1]}",
    ]
    return [*enumerate(texts), *make_edge_case_rows(1000)]


@pytest.mark.parametrize(
    "seeds",
    [SpacedSeeds(), SpacedSeeds(8, 1, ("###-#",), sieve_rows=2), SpacedSeeds(crowd=0)],
)
def test_overlaps_match_brute_force(spark, rows, seeds, monkeypatch):
    docs = documents(spark, rows)
    benchmark_df = make_benchmark(spark)
    actual = assert_jvm_only(
        lambda: detect_contamination(docs, benchmark_df, seeds), monkeypatch
    )
    assert_same_rows([row[:4] for row in actual], brute_force(rows, seeds))
    assert {row.contaminated for row in actual} == {True, False}


def test_high_frequency_seed_handling_does_not_change_results(spark):
    rng = random.Random(3)
    phrase = generate_text("stock phrase", 8)

    def make_text_with_phrase():
        before, after = (words(rng, rng.randrange(5), vocabulary=6) for _ in range(2))
        return " ".join([*before, phrase, *after])

    items = [(n or None, make_text_with_phrase()) for n in range(40)]
    rows = [(n, make_text_with_phrase()) for n in range(60)]
    docs = documents(spark, rows)
    actual = detect_contamination(
        docs, make_benchmark(spark, items), SpacedSeeds(crowd=10)
    ).collect()
    assert_same_rows(
        [row[:4] for row in actual], brute_force(rows, SpacedSeeds(), items)
    )

    # The bare phrase is an item contained in every document. Pad items to require a window match.
    items = [(n, f"{item} in no document") for n, item in items]
    benchmark_df = make_benchmark(spark, items)
    actual = detect_contamination(docs, benchmark_df, SpacedSeeds(crowd=10)).collect()
    assert_same_rows(
        [row[:4] for row in actual], brute_force(rows, SpacedSeeds(), items)
    )
    assert_same_rows(detect_contamination(docs, benchmark_df), list(map(tuple, actual)))
    assert {row.contaminated for row in actual} == {True, False}


def test_short_items_require_full_match(spark, monkeypatch):
    items = [
        (size, " ".join(f"s{size}w{n}" for n in range(size))) for size in range(1, 11)
    ]
    rows = [(0, None)]
    expected = [(0, *CLEAN_RESULT, None)]
    for size, item in items:
        rows += [
            (size, f"{item.upper()}, and then: {item}"),
            (20 + size, f"so {item}x end"),
        ]
        rows += [(40 + size, item.rpartition(" ")[0])]
        hit = (
            (True, size, size, 0, size + 2, None)
            if size >= 6
            else (*CLEAN_RESULT, size)
        )
        expected += [(size, *hit)]
        expected += [(id_offset + size, *CLEAN_RESULT, None) for id_offset in (20, 40)]
    docs = documents(spark, rows)
    benchmark_df = make_benchmark(
        spark, [*items, (11, items[3][1]), (12, "?!"), (13, None)]
    )
    assert_same_rows(
        assert_jvm_only(lambda: detect_contamination(docs, benchmark_df), monkeypatch),
        expected,
    )


def test_filter_ignores_trivial_items_but_matches_distinctive_short_items(spark):
    question = "Which river runs through the capital of Peru?"
    items = [
        (1, "A"),
        (2, "No."),
        (3, question),
        (4, "no no no no no no no no"),
        (5, None),
    ]
    docs = documents(
        spark, [(1, "A cat? No, a dog."), (2, f"A quiz: {question}"), (3, "no " * 9)]
    )
    benchmark_df = make_benchmark(spark, items)
    assert_same_rows(
        remove_contaminated(docs, benchmark_df).select("doc_id"), [(1,), (3,)]
    )
    assert_same_rows(
        find_excluded_items(benchmark_df).select("item_id"), [(1,), (2,), (4,), (5,)]
    )


def test_filter_checks_rows_with_same_id_independently_and_preserves_columns(spark):
    docs = documents(
        spark, [(1, BENCHMARK_ITEMS[0][1]), (1, "clean"), (1, "clean"), (None, None)]
    )
    clean_df = remove_contaminated(docs, make_benchmark(spark))
    assert clean_df.columns == docs.columns
    assert_same_rows(
        clean_df.select("doc_id", "text"), [(1, "clean"), (1, "clean"), (None, None)]
    )


def test_empty_inputs_have_no_overlap(spark):
    assert (
        collect_rows(detect_contamination(documents(spark, []), make_benchmark(spark)))
        == []
    )
    actual = detect_contamination(
        documents(spark, [(1, BENCHMARK_ITEMS[0][1])]), make_benchmark(spark, [])
    )
    assert collect_rows(actual) == [(1, *CLEAN_RESULT, None)]


def test_rejects_masks_that_allow_false_negatives():
    with pytest.raises(ValueError, match="would miss"):
        SpacedSeeds(masks=("######",))
