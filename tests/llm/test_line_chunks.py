"""Tests for content-defined chunking and chunk deduplication, which keeps the first occurrence."""

import math
import random

import pytest
import xxhash
from pyspark.sql import functions as F

from scorebox.llm import line_chunks
from scorebox.llm.line_chunks import ChunkingConfig, remove_repeated_chunks
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    assert_jvm_only,
)

PASSAGE = [generate_text(f"shared {n}", 5) for n in range(40)]


def to_signed_int64(value):
    return (value + 2**63) % 2**64 - 2**63


def split_chunks(text, config):
    lines, radius = text.split("\n"), config.radius
    rolling_hashes = [0] * len(lines)
    for i, line in enumerate(lines):
        line_hash = xxhash.xxh64_intdigest(line.encode(), seed=42)
        for offset in range(min(config.window, len(lines) - i)):
            rolling_hashes[i + offset] ^= to_signed_int64(
                line_hash << offset | line_hash >> 64 - offset
            )
    boundaries = [
        i
        for i in range(radius + 1, len(lines) - radius)
        if all(
            rolling_hashes[i] < rolling_hashes[i + n]
            for n in range(-radius, radius + 1)
            if n
        )
    ]
    return [
        "\n".join(lines[start:end])
        for start, end in zip([0, *boundaries], [*boundaries, len(lines)])
    ]


def brute_force(rows, config):
    def sort_key(row):
        doc_id, text = row
        text_hash = to_signed_int64(xxhash.xxh64_intdigest(text.encode(), seed=42))
        return math.inf if doc_id is None else doc_id, text_hash

    rows = [(doc_id, text or "") for doc_id, text in rows]
    seen, results = set(), {}
    for doc_id, text in sorted(set(rows), key=sort_key):
        chunks = split_chunks(text, config)
        retained_chunks = []
        for chunk in chunks:
            if chunk not in seen:
                retained_chunks.append(chunk)
            if sum(bool(line.strip()) for line in chunk.encode().split(b"\n")) > 1:
                seen.add(chunk)
        output_text = "\n".join(retained_chunks)
        bytes_removed = len(text.encode()) - len(output_text.encode())
        results[doc_id, text] = (
            doc_id,
            output_text,
            len(chunks),
            len(chunks) - len(retained_chunks),
            bytes_removed,
        )
    return [results[row] for row in rows]


@pytest.fixture(scope="module")
def rows():
    rng, texts = random.Random(9), []
    for n in range(60):
        context_lines = [
            generate_text(f"{n} {line}", 4) for line in range(rng.randrange(6))
        ]
        texts.append(
            "\n".join(
                [
                    *context_lines,
                    *PASSAGE[rng.randrange(20) : rng.randrange(15, 41)],
                    *context_lines,
                ]
            )
        )
    texts += ["\n".join(rng.choices(["a", "b\r", "", " "], k=30)) for _ in range(20)]
    texts += ["\n".join(map(str, range(20_000)))] * 2
    rows = list(zip(rng.sample(range(-50, 500), len(texts)), texts))
    return [
        *rows,
        rows[0],
        (rows[1][0], texts[2]),
        (None, texts[3]),
        *make_edge_case_rows(1000),
    ]


@pytest.mark.parametrize(
    "chunking", [ChunkingConfig(), ChunkingConfig(window=3, radius=2)]
)
def test_deduplicated_texts_match_brute_force(spark, rows, chunking, monkeypatch):
    docs = documents(spark, rows)
    actual = assert_jvm_only(
        lambda: remove_repeated_chunks(docs, chunking), monkeypatch
    )
    assert_same_rows(actual, brute_force(rows, chunking))


def test_hash_collisions_do_not_remove_distinct_chunks(spark, rows, monkeypatch):
    monkeypatch.setattr(line_chunks, "_fingerprint", lambda chunk: F.length(chunk) % 3)
    assert_same_rows(
        remove_repeated_chunks(documents(spark, rows)),
        brute_force(rows, ChunkingConfig()),
    )


def test_detects_repeated_passage_at_any_offset(spark):
    rows = [
        (n, "\n".join([*[f"own {n} {k}" for k in range(n)], *PASSAGE]))
        for n in range(12)
    ]
    texts = dict(
        collect_rows(
            remove_repeated_chunks(documents(spark, rows)).select("doc_id", "text")
        )
    )
    assert texts.pop(0) == rows[0][1]
    for n, text in texts.items():
        assert text.count("own") == n and not set(text.split("\n")) & set(PASSAGE[8:])


def test_recall_increases_with_run_length_when_context_differs(spark):
    rows = []
    for n in range(300):
        shared_lines = [f"run {n} {k}" for k in range([1, 5, 12][n % 3])]
        for doc_id in (-1 - n, n):
            before, after = (
                [f"{side} {doc_id} {k}" for k in range(3 + n % 4)] for side in "ab"
            )
            rows.append((doc_id, "\n".join([*before, *shared_lines, *after])))
    modified_rows = (
        remove_repeated_chunks(documents(spark, rows)).where("n_removed > 0").collect()
    )
    single_line_hits, short_hits, long_hits = (
        sum(row.doc_id % 3 == group for row in modified_rows) for group in range(3)
    )
    assert 0 == single_line_hits < short_hits < 90 < long_hits
    for row in modified_rows:
        removed_lines = set(dict(rows)[row.doc_id].split("\n")) - set(
            row.text.split("\n")
        )
        assert row.doc_id >= 0 and all(line.startswith("run") for line in removed_lines)


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(remove_repeated_chunks(documents(spark, []))) == []
