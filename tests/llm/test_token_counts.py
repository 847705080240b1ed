"""Stored prefix token counts match the result of tokenizing each prefix separately."""

import itertools
from functools import cache
from pathlib import Path

import pytest
from hypothesis import example, given
from hypothesis import settings as examples
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from scorebox.llm.encoding import get_tokenizer_path
from scorebox.llm.token_counts import (
    PrefixCounter,
    prefix_token_counts,
    tokens_in_prefix,
    truncate_to_budget,
)
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import documents, make_edge_case_rows, generate_text

BYTE_BPE = "byte_bpe_50k.json"
FRAGMENTS = [
    *" \n\t\xa0\x1c'sltrev0.=é你🏏",
    "  ",
    "\n\n",
    "'ll",
    " the",
    "<|endoftext|>",
    "<|end",
]


@pytest.fixture(scope="module")
def count():
    tokenizer = Tokenizer.from_file(get_tokenizer_path(BYTE_BPE))
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


@pytest.fixture(scope="module")
def prefix_counts():
    return PrefixCounter(Path(get_tokenizer_path(BYTE_BPE)).read_text("utf-8")).counts


@examples(deadline=None, database=None, max_examples=500)
@given(
    st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2), max_size=25).map("".join)
)
@example(
    "Unbelievably, internationalization isn't they've\n\n\n  done "
    + "=" * 200
    + " " * 40
)
@example("a\U00010940b \U000323b0's \U00011de01")
@example("\n\n'll")
@example("Title\n\n'very well'")
def test_prefix_counts_match_reference_tokenizer(count, prefix_counts, text):
    batch = [text, text[: len(text) // 2], "", text[len(text) // 2 :]]
    for doc, counts in zip(batch, prefix_counts(batch), strict=True):
        assert counts.tolist() == [count(doc[:n]) for n in range(len(doc) + 1)]


def test_all_strings_of_up_to_four_fragments_match_reference_tokenizer(
    count, prefix_counts
):
    texts, count = list(map("".join, itertools.product(FRAGMENTS, repeat=4))), cache(
        count
    )
    for text, counts in zip(texts, prefix_counts(texts), strict=True):
        assert counts.tolist() == [count(text[:n]) for n in range(len(text) + 1)], text


def test_document_token_counts_match_reference_tokenizer(spark, count):
    rows = [(1, generate_text("long", 100_000)), *make_edge_case_rows(2)]
    counts_df = prefix_token_counts(
        documents(spark, rows), get_tokenizer_path(BYTE_BPE)
    )
    assert_same_rows(
        counts_df.select("doc_id", "n_bytes", "n_tokens"),
        [
            (doc_id, len((text or "").encode()), count(text or ""))
            for doc_id, text in rows
        ],
    )


def test_prefix_lookup_and_truncation_use_stored_counts(spark, count, tmp_path):
    text = "Unbelievably, the 🏏 internationalization worked."
    counts_df = prefix_token_counts(
        documents(spark, [(1, text)]), get_tokenizer_path(BYTE_BPE)
    )
    counts_df.write.parquet(str(tmp_path / "counts"))
    queries_df = spark.read.parquet(str(tmp_path / "counts"))
    queries_df = queries_df.withColumn("n", F.explode(F.sequence(F.lit(0), F.lit(60))))
    prefixes = [text[:n] for n in range(len(text) + 1)]
    assert_same_rows(
        queries_df.select(
            "n", tokens_in_prefix(F.col("n")), truncate_to_budget(F.col("n"))
        ),
        [
            (n, count(text[:n]), max(p for p in prefixes if count(p) <= n))
            for n in range(61)
        ],
    )


def test_empty_input_returns_no_counts(spark):
    assert (
        collect_rows(
            prefix_token_counts(documents(spark, []), get_tokenizer_path(BYTE_BPE))
        )
        == []
    )


def test_rejects_tokenizer_that_normalises_text(spark):
    with pytest.raises(ValueError, match="byte-level BPE"):
        prefix_token_counts(
            documents(spark, []), get_tokenizer_path("word_bpe_49k.json")
        )
