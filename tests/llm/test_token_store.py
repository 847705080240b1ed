"""Token IDs round-trip through the shards and the perfect hash index."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from scorebox.llm import encoding
from scorebox.llm.encoding import Encoder, get_tokenizer_path
from scorebox.llm.perfect_hash import PerfectHash
from scorebox.llm.token_store import TokenStore, write_token_store
from tests.building import frame
from tests.comparing import assert_same_rows, collect_rows, settings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_rows,
    generate_text,
)

WORD_BPE = "word_bpe_49k.json"
TEXTS = ["It's<|endoftext|>here <|startoftext|> ́x", generate_text("long", 50_000)]
ROWS = [
    *[(7 * n - 99, generate_text(n, n % 50)) for n in range(300)],
    *enumerate(TEXTS),
    *make_edge_case_rows(5000),
]


def encode_with_reference(tokenizer_name, texts):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tokens") / "my store")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        docs_df = documents(spark, ROWS)
        write_token_store(
            docs_df, folder, get_tokenizer_path(WORD_BPE), 2, keys_per_part=40
        )
    return TokenStore.open(folder)


@pytest.fixture(scope="module")
def stored(spark, store):
    return sorted(store.read(store.keys(spark)).collect(), key=lambda row: row.start)


def test_all_rows_round_trip_in_doc_id_order(stored):
    expected = encode_with_reference(WORD_BPE, [text for _, text in ROWS])
    assert_same_rows(
        [(row.doc_id, row.ids) for row in stored],
        [(doc_id, [*ids, 2]) for (doc_id, _), ids in zip(ROWS, expected)],
    )
    keys = [(row.doc_id is not None, row.doc_id, row["copy"]) for row in stored]
    assert keys == sorted(set(keys))
    assert [row.start for row in stored] == [
        0,
        *np.cumsum([row.n_tokens for row in stored])[:-1],
    ]


def test_shards_contain_only_token_ids(store, stored):
    payload = [np.fromfile(Path(store.folder, name), "<u2") for name, _ in store.shards]
    assert len(payload) > 1 and len(store.parts) > 1
    assert np.concatenate(payload).tolist() == [
        token for row in stored for token in row.ids
    ]


def test_get_looks_up_documents_by_key_without_spark(store, stored):
    assert all(store.get(row.doc_id, row["copy"]).tolist() == row.ids for row in stored)
    assert all(store.get(doc_id) is None for doc_id in range(10_000, 10_300))
    assert store.get(-99, copy=1) is None


def test_read_skips_unknown_keys(spark, store):
    keys_df = frame(
        spark, [(-99, 0), (-98, 0), (-99, None), (-99, 0)], "doc_id int, copy int"
    )
    result_df = store.read(keys_df, packed=True)
    assert collect_rows(result_df.select("doc_id", "ids")) == [(-99, b"\2\0\0\0")] * 2


def test_write_rejects_existing_folder(spark, store):
    with pytest.raises(FileExistsError):
        write_token_store(
            documents(spark, []), store.folder, get_tokenizer_path(WORD_BPE), 2
        )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_minimal_input_and_token_ids_over_16_bits(spark, tmp_path, rows):
    folder = str(tmp_path / "store")
    store = write_token_store(
        documents(spark, rows), folder, get_tokenizer_path(WORD_BPE), 70_000
    )
    assert collect_rows(store.read(store.keys(spark)).select("ids")) == [
        ([70_000],)
    ] * len(rows)
    assert store.get(2) is None


@pytest.mark.parametrize("name", [WORD_BPE, "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer_after_cache_eviction(name, monkeypatch):
    monkeypatch.setattr(encoding, "_REMEMBERED_WORDS", 30)
    encoder = Encoder(Path(get_tokenizer_path(name)).read_text("utf-8"))
    for texts in (
        EDGE_CASE_TEXTS[1:],
        EDGE_CASE_TEXTS[1:],
        TEXTS,
        [""],
        EDGE_CASE_TEXTS[:0:-1],
    ):
        ids, lengths = encoder.encode(pa.array(texts))
        actual = [part.tolist() for part in np.split(ids, np.cumsum(lengths)[:-1])]
        assert actual == encode_with_reference(name, texts)


@pytest.mark.parametrize("count", [0, 1, 64, 20_000])
def test_hash_function_is_minimal_and_perfect(count):
    keys = np.stack([np.arange(count) // 2 * -(2**40), np.arange(count) % 2], axis=1)
    data = PerfectHash.build(keys).to_bytes()
    assert sorted(PerfectHash.from_bytes(data).slots(keys)) == list(range(count))
    assert 8 * len(data) < 4 * count + 1000
