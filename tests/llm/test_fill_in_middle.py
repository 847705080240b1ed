"""Tests that fill-in-the-middle splits computed from chunk summaries match direct text slicing."""

import hashlib
import itertools
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from scorebox.llm.fill_in_middle import (
    TextSplitter,
    FillInMiddleConfig,
    find_chunk_boundaries,
    fill_in_middle,
    restore_text,
)
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import documents, make_edge_case_rows, generate_text

UNIT_PATTERNS = {
    "code points": r"(?s).",
    "words": r"(?a)\S+\s*|\s+",
    "lines": r".*\n|.+",
}
FRAGMENTS = ["a", "é", "你", "🏏", " ", "\n", "\t ", "<", "<S", "P>", "word "]


def brute_force(doc_id, text, config):
    text = text or ""
    units = re.findall(UNIT_PATTERNS[config.units], text)
    digest = hashlib.sha256(
        f"{config.seed}:{'' if doc_id is None else doc_id}".encode()
    )
    h1, h2, h3, h4 = (
        int(digest.hexdigest()[start : start + 8], 16) for start in (0, 8, 16, 24)
    )
    if (
        not text
        or any(marker in text for marker in config.markers)
        or h3 % 100 >= config.percent
    ):
        return doc_id, len(units), "plain", None, None, text, text
    low, high = sorted([h1 % (len(units) + 1), h2 % (len(units) + 1)])
    parts = list(map("".join, (units[:low], units[low:high], units[high:])))
    p, m, s = map(str.__add__, config.markers, parts)
    mode, output = (
        ("spm", s + p + m) if h4 % 100 < config.spm_percent else ("psm", p + s + m)
    )
    return doc_id, len(units), mode, len(parts[0]), len(parts[1]), output, text


def cut(splitter, texts, draws):
    return splitter.cut(pa.record_batch({"text": texts, "draws": draws})).to_pylist()


@pytest.mark.parametrize(
    "settings",
    [
        FillInMiddleConfig(),
        FillInMiddleConfig(100, 50, 7, "words", ("<|pre|>", "«mid»", "<|suf|>")),
        FillInMiddleConfig(50, 50, -1, "lines"),
    ],
)
def test_examples_match_brute_force_and_round_trip(spark, settings):
    rng = random.Random(12)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(9))) for _ in range(400)]
    texts += ["".join(rng.choices(FRAGMENTS[:7], k=3000)) for _ in range(30)] * 2
    texts += [
        "a <P>",
        "<M>",
        "b<S>c",
        generate_text("long", 300_000),
        "🏏" * 50_000,
        "你" * 50_000,
    ]
    rows = [*enumerate(texts, -20), *make_edge_case_rows(1000), (2**63 - 1, "last")]
    actual = fill_in_middle(documents(spark, rows), settings)
    expected = [brute_force(*row, settings) for row in rows]
    assert {row[2] for row in expected} == {"plain", "psm", "spm"}
    assert_same_rows(actual.withColumn("restored", restore_text(settings)), expected)


@pytest.mark.parametrize("units", UNIT_PATTERNS)
def test_splits_multi_chunk_text_at_every_position(units):
    text = "".join(random.Random(3).choices(FRAGMENTS, k=2000))
    segments = re.findall(UNIT_PATTERNS[units], text)
    split_points = range(len(segments) + 1)
    actual = cut(
        TextSplitter(units),
        [text] * len(split_points),
        [[len(segments), n] for n in split_points],
    )
    assert [row["prefix"] for row in actual] == ["", *itertools.accumulate(segments)]
    assert {(row["n"], row["suffix"]) for row in actual} == {(len(segments), "")}


def test_shared_passage_reuses_cached_summaries_at_any_offset():
    splitter = TextSplitter("code points")
    passage = generate_text("shared", 10_000)
    cut(splitter, [passage], [[0, 0]])
    num_chunks = splitter.summary_of.cache_info().misses
    cut(
        splitter,
        [f"{generate_text(n, n)} {passage} end {n}" for n in range(20)],
        [[1, 2]] * 20,
    )
    assert num_chunks > 50
    assert splitter.summary_of.cache_info().hits >= 20 * (num_chunks - 3)


@pytest.mark.parametrize("period", [b"a", b"ab", b"\x00", "你好".encode()])
def test_chunk_size_is_bounded_for_periodic_text(period):
    data = period * 50_000
    sizes = np.diff(find_chunk_boundaries(data, np.array([0, len(data)])))
    assert sizes.sum() == len(data) and sizes.max() <= 4096 and sizes.mean() > 16


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(fill_in_middle(documents(spark, []))) == []


@pytest.mark.parametrize(
    "markers", [("<P>", "<P>", "<S>"), ("##", "<M>", "<S>"), ("", "a", "b")]
)
def test_rejects_ambiguous_markers(markers):
    with pytest.raises(ValueError, match="must not overlap"):
        FillInMiddleConfig(markers=markers)
