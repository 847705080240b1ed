"""Encode texts with a ``tokenizers`` file, caching the token IDs of each distinct word."""

import os
from array import array
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from scorebox.llm.arrays import lengths_to_offsets, concat_ranges

# Variable-length numeric lists, stored as (flattened values, length of each list).
RaggedArray = tuple[np.ndarray, np.ndarray]

_REMEMBERED_WORDS = 1_500_000
_CACHE_BYTES = 64 << 20
_CHUNK_BYTES = 1 << 20
_ENCODE_BATCH_SIZE = 32
_PROBE_TEXT = " It's 10 o'clock,\n\nsaid  the\tumpire. "


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return a tokenizer's path in ``folder`` (default: the TOKENIZER_DIR environment variable)."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise RuntimeError(f"Set TOKENIZER_DIR to the folder that holds {name}.")
    return str(Path(folder, name))


def load_tokenizer(definition: str) -> Tokenizer:
    """Load a tokenizer from its JSON definition, with truncation and padding disabled."""
    # Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class WordCache:
    """Size-bounded cache that maps each word to a list of numbers, backed by flat arrays.

    The arrays grow in place because the allocator would retain the memory of discarded copies.
    """

    def __init__(
        self, compute_fn: Callable[[list[str]], RaggedArray], dtype: type
    ) -> None:
        self._work_out, self._dtype = compute_fn, dtype
        self._forget()

    def look_up(self, words: pa.Array) -> RaggedArray:
        """Return each word's values, computing all cache misses in one sorted batch."""
        cached_bytes = self._words.nbytes + self._numbers.nbytes
        if len(self._words) > _REMEMBERED_WORDS or cached_bytes > _CACHE_BYTES:
            self._forget()
        dict_encoded = words.dictionary_encode()
        cache_indices = self._places(dict_encoded.dictionary)
        starts = self._offsets[cache_indices]
        ends = self._offsets[cache_indices + 1]
        dict_indices = dict_encoded.indices.to_numpy()
        lengths = (ends - starts)[dict_indices]
        return self._numbers[concat_ranges(starts[dict_indices], lengths)], lengths

    def _forget(self) -> None:
        self._words = pa.chunked_array([[]], pa.string())
        self._numbers = np.empty(0, self._dtype)
        self._offsets = np.zeros(1, np.int64)

    def _places(self, unique_words: pa.Array) -> np.ndarray:
        matches = pc.index_in(self._words, unique_words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(unique_words), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        misses = np.flatnonzero(cache_indices < 0)
        misses = misses[pc.sort_indices(unique_words.take(misses)).to_numpy()]
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        values, lengths = self._work_out(unique_words.take(misses).to_pylist())
        self._words = _append_chunk(self._words, unique_words.take(misses))
        _extend(self._offsets, len(self._numbers) + np.cumsum(lengths))
        _extend(self._numbers, values)
        return cache_indices


def _append_chunk(words: pa.ChunkedArray, new_words: pa.Array) -> pa.ChunkedArray:
    """Append words to a chunked array, allocating from the system memory pool.

    Chunks are long-lived, and in Arrow's default pool each would pin a large page of scratch space.
    """
    *full_chunks, last_chunk = words.chunks
    full_chunks, tail = (
        (full_chunks, [last_chunk, new_words])
        if last_chunk.nbytes < _CHUNK_BYTES
        else (words.chunks, [new_words])
    )
    return pa.chunked_array(
        [*full_chunks, pa.concat_arrays(tail, pa.system_memory_pool())]
    )


def _extend(values: np.ndarray, new_values: np.ndarray) -> None:
    """Extend an array in place. No views of the array may exist."""
    old_length = len(values)
    values.resize(old_length + len(new_values), refcheck=False)
    values[old_length:] = new_values


class Encoder:
    """Encodes texts to the same token IDs as ``tokenizers``, without adding special tokens.

    If the tokenizer discards whitespace, a text's IDs are the concatenated IDs of its words, which
    are cached. Otherwise each text is encoded whole.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = load_tokenizer(definition)
        whitespace, full_text, per_word = map(
            self._ask_library, ([" \t\n\v\f\r"], [_PROBE_TEXT], _PROBE_TEXT.split())
        )
        self._by_word = not len(whitespace[0]) and np.array_equal(
            full_text[0], per_word[0]
        )
        self._memory = WordCache(self._ask_library, np.uint32)

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return the token IDs of each text."""
        if not self._by_word:
            return self._ask_library(texts.to_pylist())
        words = pc.ascii_split_whitespace(texts)
        ids, lengths = self._memory.look_up(words.flatten().cast(pa.string()))
        text_offsets = lengths_to_offsets(lengths)[
            lengths_to_offsets(pc.list_value_length(words).to_numpy())
        ]
        return ids, np.diff(text_offsets)

    def _ask_library(self, texts: list[str]) -> RaggedArray:
        """Call the tokenizer directly, using small batches and flat lists for CPU cache locality."""
        ids, lengths = array("I"), []
        for start in range(0, len(texts), _ENCODE_BATCH_SIZE):
            batch = texts[start : start + _ENCODE_BATCH_SIZE]
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            ):
                ids.fromlist(encoding.ids)
                lengths.append(len(encoding))
        return np.array(ids, np.uint32), np.array(lengths, np.int64)
