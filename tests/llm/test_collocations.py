"""Tests that branch-and-bound collocation mining matches brute-force counting and scoring."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from scorebox.llm import collocations as search
from scorebox.llm import phrase_counts
from scorebox.llm.collocations import MiningConfig, find_collocations
from scorebox.llm.phrase_counts import CountingConfig, WordBlocks
from tests.building import frame
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import documents, make_edge_case_rows, words

COLUMNS = "text string, lang string"


def count_ngrams(rows, max_words):
    counts = defaultdict(Counter)
    for text, lang in rows:
        for segment in re.split(rb"[.,;:!?\x0A-\x0D]", (text or "").encode().lower()):
            tokens = tuple(re.findall(rb"[^\x20\x09]+", segment))
            for size in range(1, max_words + 1):
                ngrams = (
                    tokens[start : start + size]
                    for start in range(len(tokens) - size + 1)
                )
                counts["und" if lang is None else lang].update(ngrams)
    return counts


def brute_force(rows, config):
    expected = []
    for lang, freq in count_ngrams(rows, config.most_words).items():
        total_words = sum(count for phrase, count in freq.items() if len(phrase) == 1)
        candidates = {
            p for p, count in freq.items() if len(p) > 1 and count >= config.least_count
        }
        subsumed = {
            subphrase
            for p in candidates
            for size in range(2, len(p))
            for subphrase in (
                p[start : start + size] for start in range(len(p) - size + 1)
            )
            if 100 * freq[p] >= config.absorbing_percent * freq[subphrase]
        }
        scored = []
        for p in candidates - subsumed:
            splits = [(k, freq[p[:k]], freq[p[k:]]) for k in range(1, len(p))]
            score, _, left, right = min(
                (2_000_000 * freq[p] // (x + y), k, x, y) for k, x, y in splits
            )
            scored.append((-score, -freq[p], b" ".join(p), left, right))
        for rank, (neg_score, neg_count, phrase, *split_counts) in enumerate(
            sorted(scored)[: config.top], 1
        ):
            expected.append(
                (
                    lang,
                    rank,
                    phrase.decode(),
                    -neg_count,
                    *split_counts,
                    total_words,
                    -neg_score,
                )
            )
    return expected


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(13)
    phrases = [
        " ".join(f"s{n}{word}" for word in "abcdef"[: 2 + n % 5]) for n in range(25)
    ]
    phrases += [
        "NEW York",
        "new\tyork  city",
        "la la la la la",
        "École É",
        "🏏 ￿",
        "￿ 🏏",
    ]
    phrases += [phrase.rpartition(" ")[0] for phrase in phrases[::4]]

    def make_text():
        parts = [
            *words(rng, 40, vocabulary=9),
            *rng.choices(phrases, k=8),
            *".,;:!?\n\r",
        ]
        return " ".join(rng.sample(parts, len(parts)))

    rows = [
        (make_text(), rng.choice(["en", "en", "en", "de", "", None, "und"]))
        for _ in range(500)
    ]
    rows += [
        (" ".join(words(rng, 100_000, vocabulary=12)), "long"),
        ("rare words", "rare"),
    ]
    return [
        *rows,
        *rows[:40],
        *[(text, "odd") for _, text in make_edge_case_rows(0)],
        (None, "none"),
    ]


@pytest.fixture
def passes(monkeypatch):
    """Record the phrases counted in each pass over the corpus."""
    phrases_by_pass = []
    original_extensions = WordBlocks.extensions

    def spy_extensions(*args):
        counts_df = original_extensions(*args)
        phrases_by_pass.append([row.phrase for row in counts_df.collect()])
        return counts_df

    monkeypatch.setattr(WordBlocks, "extensions", spy_extensions)
    return phrases_by_pass


@pytest.mark.parametrize(
    ("mining", "counting"),
    [
        (MiningConfig(), CountingConfig()),
        (
            MiningConfig(top=12, least_count=4),
            CountingConfig(block_bytes=9000, bucket_words=3000),
        ),
        (
            MiningConfig(top=30, most_words=5, least_count=2, absorbing_percent=45),
            CountingConfig(),
        ),
        (
            MiningConfig(top=5, most_words=3, least_count=4),
            CountingConfig(filter_rows=1),
        ),
    ],
)
def test_collocations_match_brute_force(spark, rows, mining, counting):
    actual = find_collocations(documents(spark, rows, COLUMNS), mining, counting)
    assert_same_rows(actual, brute_force(rows, mining))


def test_prunes_most_longer_phrases(spark, rows, passes):
    rows, config = [row for row in rows if row[1] == "en"], MiningConfig(
        top=8, least_count=4
    )
    assert_same_rows(
        find_collocations(frame(spark, rows, COLUMNS), config),
        brute_force(rows, config),
    )
    frequent = [
        p
        for p, count in count_ngrams(rows, 4)["en"].items()
        if len(p) > 2 and count >= 4
    ]
    assert 0 < len(set().union(*passes[1:])) < len(frequent) / 2


def test_extends_phrases_tied_with_cutoff_score(spark):
    rows = [(f"p{n} q{n}", "en") for n in range(50)] * 3 + [("z y x w", "en")] * 4
    actual = find_collocations(
        frame(spark, rows, COLUMNS), MiningConfig(top=2, least_count=3)
    )
    expected = [
        ("en", 1, "z y x w", 4, 4, 4, 316, 10**6),
        ("en", 2, "p0 q0", 3, 3, 3, 316, 10**6),
    ]
    assert_same_rows(actual, expected)


def test_search_continues_when_top_phrases_are_subsumed(spark, passes):
    texts = [f"the p{n} q{n}. " * 40 + f"p{n}. " * n for n in range(20)]
    texts += ["weak pair. " * 5 + "weak. pair. " * 20]
    rows = [(text, "en") for text in texts]
    config = MiningConfig(top=1, least_count=5)
    actual = collect_rows(find_collocations(frame(spark, rows, COLUMNS), config))
    assert actual == brute_force(rows, config)
    assert actual[0][2] == "weak pair" and len(passes) > 3


def test_bucket_memory_is_bounded_when_phrases_repeat_across_blocks():
    common_phrases = [f"of word{n}" for n in range(1000)]
    count_per_block = 2**32 - 1
    batch_data = {
        "lang": ["en"],
        "phrases": ["\n".join(common_phrases).encode()],
        "counts": [np.full(len(common_phrases), count_per_block, np.uint32).tobytes()],
    }
    allocated_bytes = []

    def generate_batches():
        for _ in range(2000):
            allocated_bytes.append(pa.total_allocated_bytes())
            yield pa.record_batch(batch_data)

    actual = phrase_counts._aggregate_frequent_phrases(
        generate_batches(), least_count=30
    ).to_pydict()
    assert dict(zip(actual["phrase"], actual["a"])) == dict.fromkeys(
        common_phrases, 2000 * count_per_block
    )
    assert max(allocated_bytes) <= max(allocated_bytes[:20])


def test_scores_are_exact_when_products_exceed_int64(spark):
    phrase_count = 2**62 + 1
    left_count = 2**63 - 1
    right_count = 2**63 - 7
    counts = [
        ("en", "x", left_count),
        ("en", "y", right_count),
        ("en", "x y", phrase_count),
    ]
    scored_df = search._score_phrases(
        frame(spark, counts, "lang string, phrase string, a long"), MiningConfig()
    )
    assert collect_rows(scored_df.select("score")) == [
        (2_000_000 * phrase_count // (left_count + right_count),)
    ]


@pytest.mark.parametrize("rows", [[], [(None, None), ("...", "en"), ("one", "en")]])
def test_input_without_phrases_returns_no_rows(spark, rows):
    assert collect_rows(find_collocations(documents(spark, rows, COLUMNS))) == []
