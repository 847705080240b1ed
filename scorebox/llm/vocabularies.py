"""Load byte-level BPE vocabularies from tokenizers or tiktoken files and add special tokens."""

import base64
import itertools
import json
from collections.abc import Mapping
from pathlib import Path

from scorebox.llm.byte_level import BYTE_TO_SYMBOL, read_tokenizer_definition

Specials = Mapping[str, int] | None


def read_vocabulary(path: str, special_tokens: Specials = None) -> str:
    """Return a file's vocabulary, merges and special tokens as ``tokenizers``-format JSON.

    A ``*.tiktoken`` file has one base64-encoded token and its rank per line. It does not specify
    pre-tokenization, so the scheme described in :mod:`scorebox.llm.byte_level` is assumed.
    ``special_tokens`` maps extra strings, such as fill-in-the-middle markers, to unused ids.
    """
    is_tiktoken = Path(path).suffix == ".tiktoken"
    definition = (
        _from_ranks(path)
        if is_tiktoken
        else json.loads(read_tokenizer_definition(path))
    )
    vocabulary = definition["model"]["vocab"]
    added_tokens = definition["added_tokens"]
    used_ids = {*vocabulary.values(), *(token["id"] for token in added_tokens)}
    for text, token_id in (special_tokens or {}).items():
        if token_id in used_ids or token_id < 0:
            raise ValueError(f"The id {token_id} is not free for {text!r}.")
        if not text or any(
            text in token["content"] or token["content"] in text
            for token in added_tokens
        ):
            raise ValueError(
                f"{text!r} cannot be told apart from the other special tokens."
            )
        used_ids.add(token_id)
        added_tokens.append({"content": text, "id": token_id})
    model = {"vocab": vocabulary, "merges": definition["model"]["merges"]}
    return json.dumps({"model": model, "added_tokens": added_tokens})


def _from_ranks(path: str) -> dict:
    lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(f"{path} lacks a token for some byte.")
    merges = [
        _find_merge_pair(token, ranks)
        for token in sorted(ranks, key=ranks.get)
        if len(token) > 1
    ]
    model = {
        "vocab": {_bytes_to_symbols(token): rank for token, rank in ranks.items()},
        "merges": [list(map(_bytes_to_symbols, pair)) for pair in merges],
    }
    return {"model": model, "added_tokens": []}


def _find_merge_pair(token: bytes, ranks: Mapping[bytes, int]) -> list[bytes]:
    """Find the pair that merges into ``token`` by applying lower-ranked merges to its bytes."""
    parts = [bytes([byte]) for byte in token]
    token_rank = ranks[token]
    while len(parts) > 2:
        pairs = enumerate(itertools.pairwise(parts))
        min_rank, index = min(
            (ranks.get(left + right, token_rank), i) for i, (left, right) in pairs
        )
        if min_rank >= token_rank:
            raise ValueError(f"No two tokens of lower rank merge into {token!r}.")
        parts[index : index + 2] = [parts[index] + parts[index + 1]]
    return parts


def _bytes_to_symbols(token: bytes) -> str:
    return token.decode("latin-1").translate(BYTE_TO_SYMBOL)
