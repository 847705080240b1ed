"""Tests that backtracking BPE encoding and offset-table decoding match the reference tokenizers."""

import base64
import hashlib
import itertools
import json
import random
from pathlib import Path

import numpy as np
import pytest
import tiktoken
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from scorebox.llm import jobs
from scorebox.llm.bpe import BacktrackingEncoder, OffsetTable, decode, encode
from scorebox.llm.encoding import get_tokenizer_path
from scorebox.llm.fill_in_middle import FillInMiddleConfig, fill_in_middle
from scorebox.llm.vocabularies import read_vocabulary
from tests.building import frame
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import documents, make_edge_case_rows, generate_text

BYTE_BPE = "byte_bpe_50k.json"
# Pre-tokenization regex used with the tiktoken rank files.
PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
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
def definition():
    return Path(get_tokenizer_path(BYTE_BPE)).read_text("utf-8")


@pytest.fixture(scope="module")
def library(definition):
    return Tokenizer.from_str(definition)


@pytest.fixture(scope="module")
def encoder(definition):
    return BacktrackingEncoder(definition)


def encode_with_reference(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def assert_same_encoding(encoder, reference, texts):
    ids, lengths = encoder.encode(texts)
    for text, actual_ids in zip(
        texts, np.split(ids, np.cumsum(lengths)[:-1]), strict=True
    ):
        assert actual_ids.tolist() == encode_with_reference(reference, text), text[:100]


def make_tokenizer_with_merges(definition, merges):
    """Return the JSON for a synthetic tokenizer with all single-byte tokens and the given merges."""
    config = json.loads(definition)
    tokens = [token for token in config["model"]["vocab"] if len(token) == 1]
    tokens = dict.fromkeys([*tokens, *map("".join, merges)])
    config["model"] |= {
        "vocab": {token: n for n, token in enumerate(tokens)},
        "merges": merges,
    }
    return json.dumps(config | {"added_tokens": []})


@examples(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=25).map("".join)
)
def test_encode_matches_reference_for_arbitrary_text(encoder, library, text):
    midpoint = len(text) // 2
    assert_same_encoding(encoder, library, [text, text[:midpoint], "", text[midpoint:]])


def test_encode_matches_reference_for_all_tokens_and_sampled_pairs(encoder, library):
    rng = random.Random(11)
    tokens = library.decode_batch(
        [[n] for n in range(50_257)], skip_special_tokens=False
    )
    pairs = [rng.choice(tokens) + rng.choice(tokens).strip() for _ in range(30_000)]
    triples = map("".join, itertools.product(FRAGMENTS, repeat=3))
    assert_same_encoding(encoder, library, [*tokens, *pairs, *triples])


def test_handles_overlapping_repeated_and_unreachable_merges(definition):
    rng = random.Random(12)
    base_definition = make_tokenizer_with_merges(definition, [])
    texts = ["".join(rng.choices("aab", k=rng.randrange(1, 30))) for _ in range(300)]
    for _ in range(60):
        merges, tokens = [], ["a", "b"]
        while len(merges) < 14:
            pair = rng.choices(tokens, k=2)
            if "".join(pair) not in tokens and len("".join(pair)) < 8:
                merges.append(pair)
                tokens.append("".join(pair))
        tokenizer_json = make_tokenizer_with_merges(base_definition, merges)
        assert_same_encoding(
            BacktrackingEncoder(tokenizer_json),
            Tokenizer.from_str(tokenizer_json),
            texts,
        )


@pytest.mark.parametrize(
    "letters", ["a", "=", " ", "0123456789", "abcdefghijklmnopqrstuvwxyz"]
)
def test_pair_checks_per_byte_are_bounded_for_long_pretoken(
    encoder, library, letters, monkeypatch
):
    text = "".join(random.Random(13).choices(letters, k=200_001))
    call_counter = itertools.count()
    original_compatible = encoder._compatible

    def spy_compatible(left, right):
        next(call_counter)
        return original_compatible(left, right)

    monkeypatch.setattr(encoder, "_compatible", spy_compatible)
    assert_same_encoding(encoder, library, [text])
    assert 0 < next(call_counter) < 4 * len(text)


@pytest.mark.parametrize("packed", [False, True])
def test_edge_case_rows_round_trip(spark, library, packed):
    rows = [
        (1, generate_text("long", 100_000)),
        (2, "a<|endoftext|> b<|endoftext|>"),
        *make_edge_case_rows(3),
    ]
    encoded_df = encode(documents(spark, rows), get_tokenizer_path(BYTE_BPE), packed)
    serialize_ids = (lambda ids: np.array(ids, "<u4").tobytes()) if packed else list
    expected = [
        (n, encode_with_reference(library, text), text or "") for n, text in rows
    ]
    assert_same_rows(
        decode(encoded_df, get_tokenizer_path(BYTE_BPE)),
        [(n, len(ids), serialize_ids(ids), text) for n, ids, text in expected],
    )


def test_decode_matches_reference_for_arbitrary_ids(spark, library):
    rng = random.Random(14)
    id_lists = [
        rng.choices(range(rng.choice([256, 50_300])), k=12) for _ in range(500)
    ] + [[50_256]]
    edge_cases = [(None, ""), ([], ""), ([None, -5, 64, 2**40], "a")]
    rows = [
        (ids, library.decode(ids, skip_special_tokens=False)) for ids in id_lists
    ] + edge_cases
    input_df = frame(
        spark, [("old", ids) for ids, _ in rows], "text string, ids array<long>"
    )
    assert_same_rows(decode(input_df, get_tokenizer_path(BYTE_BPE)), rows)


def test_replaces_invalid_utf8_bytes(spark, library):
    # The text is deliberately invalid UTF-8.
    docs = spark.range(1).select(
        F.col("id").alias("doc_id"), F.expr("string(X'61FF') AS text")
    )
    [row] = encode(docs, get_tokenizer_path(BYTE_BPE)).collect()
    assert row.ids == encode_with_reference(library, "a�")


def test_round_trip_job_digests_match_reference(spark, library, sample_folder):
    expected = []
    for row in jobs.read_table(spark, sample_folder, "documents").collect():
        ids = encode_with_reference(library, row.text)
        outputs = (
            np.array(ids, "<u4"),
            library.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (row.doc_id, len(ids), *[hashlib.sha256(o).hexdigest() for o in outputs])
        )
    assert_same_rows(jobs.bpe_round_trip(spark, sample_folder), expected)


def test_empty_input_returns_no_rows(spark):
    path = get_tokenizer_path(BYTE_BPE)
    assert collect_rows(decode(encode(documents(spark, []), path), path)) == []


def test_rejects_unsupported_tokenizers(spark, definition):
    with pytest.raises(ValueError, match="byte-level BPE"):
        encode(documents(spark, []), get_tokenizer_path("word_bpe_49k.json"))
    with pytest.raises(ValueError, match="must come after"):
        BacktrackingEncoder(
            make_tokenizer_with_merges(definition, [["ab", "c"], ["a", "b"]])
        )


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_rank_file_encoding_matches_tiktoken(name):
    lines = map(bytes.split, Path(get_tokenizer_path(name)).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    reference = tiktoken.Encoding(
        name, pat_str=PRETOKENIZE_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    rng = random.Random(15)
    tokens = [token.decode(errors="replace") for token in ranks]
    texts = [
        *tokens,
        *[rng.choice(tokens) + rng.choice(tokens).strip() for _ in range(30_000)],
    ]
    texts += map("".join, itertools.product(FRAGMENTS, repeat=3))
    vocabulary = read_vocabulary(get_tokenizer_path(name))
    ids, lengths = BacktrackingEncoder(vocabulary).encode(texts)
    for text, actual_ids in zip(
        texts, np.split(ids, np.cumsum(lengths)[:-1]), strict=True
    ):
        assert actual_ids.tolist() == reference.encode_ordinary(text), text
    assert OffsetTable(vocabulary).decode(ids, lengths) == texts


def test_fill_in_middle_markers_encode_as_special_tokens(spark, definition):
    path = get_tokenizer_path(BYTE_BPE)
    markers = FillInMiddleConfig().markers
    reference = Tokenizer.from_str(definition)
    reference.add_special_tokens(list(markers))
    special_tokens = {marker: reference.token_to_id(marker) for marker in markers}
    rng = random.Random(16)
    rows = [(n, "".join(rng.choices(FRAGMENTS, k=12))) for n in range(200)]
    fim_df = fill_in_middle(documents(spark, rows)).selectExpr(
        "doc_id", "output AS text"
    )
    actual = decode(
        encode(fim_df, path, specials=special_tokens), path, special_tokens
    ).drop("n_tokens")
    expected = [
        (n, encode_with_reference(reference, text), text)
        for n, text in collect_rows(fim_df)
    ]
    assert sum(set(special_tokens.values()) <= set(ids) for _, ids, _ in expected) > 150
    assert_same_rows(actual, expected)


@pytest.mark.parametrize(
    ("specials", "complaint"),
    [
        ({"<P>": 7}, "not free"),
        ({"<P>": 60_000, "<S>": 60_000}, "not free"),
        ({"<|end": 60_000}, "told apart"),
        ({"": 60_000}, "told apart"),
    ],
)
def test_rejects_conflicting_special_tokens(specials, complaint):
    with pytest.raises(ValueError, match=complaint):
        read_vocabulary(get_tokenizer_path(BYTE_BPE), specials)


def test_rejects_rank_file_with_unreachable_token(tmp_path):
    # The synthetic vocabulary has "abc" but neither "ab" nor "bc" to merge it from.
    tokens = [*[bytes([byte]) for byte in range(256)], b"abc"]
    path = tmp_path / "odd.tiktoken"
    lines = [
        b"%s %d" % (base64.b64encode(token), rank) for rank, token in enumerate(tokens)
    ]
    path.write_bytes(b"\n".join(lines))
    with pytest.raises(ValueError, match="lower rank"):
        read_vocabulary(str(path))
