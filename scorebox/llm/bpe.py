"""Byte-level BPE with a linear-time backtracking encoder and an offset-table decoder.

A token sequence is a valid BPE encoding if and only if every adjacent pair is *compatible*: BPE on
their concatenated bytes yields the same two tokens (Berglund and van der Merwe, 2023). Merges
therefore need not be replayed. An Aho-Corasick automaton finds the longest token at each position,
and the encoder accepts it if it is compatible with the previous token. Otherwise it tries shorter
tokens, and backtracks when none remain. Dead-end positions are never revisited, which keeps the
running time linear.
"""

import itertools
import json
import math
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from scorebox.llm import arrays
from scorebox.llm.byte_level import BYTE_TO_SYMBOL, PreTokenizer, split_at_offsets
from scorebox.llm.documents import unicode_text
from scorebox.llm.encoding import RaggedArray, WordCache
from scorebox.llm.vocabularies import Specials, read_vocabulary

_BatchMap = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]

_PACKED_ID_DTYPE = np.dtype("<u4")
_SYMBOL_TO_BYTE = {symbol: byte for byte, symbol in BYTE_TO_SYMBOL.items()}
# The vocabulary maps spaces to a different symbol, so no token can match across this separator.
_PIECE_SEPARATOR = " "
_NO_TOKEN = -1
_PAIR_CACHE_SIZE = 1 << 18
_SYMBOLS_PER_BATCH = 1 << 16
_TEXT_BYTES_PER_BATCH = 2 << 20
_IDS_PER_BATCH = 1 << 18


def encode(
    docs: DataFrame,
    tokenizer_path: str,
    packed: bool = False,
    specials: Specials = None,
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens`` and ``ids`` per row, matching the ``tokenizers`` library.

    ``ids`` is an array or, if ``packed``, a binary of little-endian unsigned 32-bit integers.
    No special tokens are added, but one that appears in the text is encoded as a single id. See
    :func:`read_vocabulary` for the supported file formats and for ``specials``.

    Null text is treated as empty and has no ids, and invalid UTF-8 is treated as U+FFFD. Rows with
    a null or duplicate id are encoded normally, and empty input returns no rows. A very long text
    is encoded whole by one task, which needs tens of times its size in memory. Nothing is shuffled.
    """
    encode_batches = _make_batch_encoder(
        docs.sparkSession, read_vocabulary(tokenizer_path, specials), packed
    )
    return _select_texts(docs).mapInArrow(encode_batches, _encoded_schema(packed))


def decode(df: DataFrame, tokenizer_path: str, specials: Specials = None) -> DataFrame:
    """Decode array or packed ``ids`` from :func:`encode`, adding or replacing the ``text`` column.

    Special tokens are included in the output. Null ``ids`` decode to empty text, individual null or
    unknown ids are skipped, and invalid UTF-8 becomes U+FFFD. Empty input returns no rows.
    """
    df = df.drop("text")
    schema = StructType([*df.schema, StructField("text", StringType())])
    decode_batches = _make_batch_decoder(
        df.sparkSession, read_vocabulary(tokenizer_path, specials)
    )
    return df.mapInArrow(decode_batches, schema)


def round_trip(
    docs: DataFrame,
    tokenizer_path: str,
    packed: bool = False,
    specials: Specials = None,
) -> DataFrame:
    """Run :func:`encode` and then :func:`decode` in one Python worker per task instead of two."""
    spark = docs.sparkSession
    definition = read_vocabulary(tokenizer_path, specials)
    encode_batches = _make_batch_encoder(spark, definition, packed)
    decode_batches = _make_batch_decoder(spark, definition)
    schema = f"{_encoded_schema(packed)}, text string"
    return _select_texts(docs).mapInArrow(
        lambda batches: decode_batches(encode_batches(batches)), schema
    )


def _select_texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), unicode_text().alias("text"))


def _encoded_schema(packed: bool) -> str:
    return f"doc_id long, n_tokens long, ids {'binary' if packed else 'array<int>'}"


def _make_batch_encoder(
    spark: SparkSession, definition: str, packed: bool
) -> _BatchMap:
    get_encoder = arrays.cache_per_worker(spark, definition, BacktrackingEncoder)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.small_batches(batches, _TEXT_BYTES_PER_BATCH):
            ids, lengths = get_encoder().encode(batch["text"].to_pylist())
            offsets = arrays.lengths_to_offsets(lengths)
            if packed:
                column = arrays.packed(ids.astype(_PACKED_ID_DTYPE), offsets)
            else:
                column = arrays.listed(ids, offsets)
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "n_tokens": lengths, "ids": column}
            )

    return encode_batches


def _make_batch_decoder(spark: SparkSession, definition: str) -> _BatchMap:
    get_decoder = arrays.cache_per_worker(spark, definition, OffsetTable)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            is_packed = batch["ids"].type == pa.binary()
            ids, lengths = (
                _unpack_ids(batch["ids"]) if is_packed else _flatten_ids(batch["ids"])
            )
            offsets = arrays.lengths_to_offsets(lengths)
            for chunk in arrays.split_by_size(lengths, _IDS_PER_BATCH):
                texts = get_decoder().decode(
                    ids[offsets[chunk.start] : offsets[chunk.stop]], lengths[chunk]
                )
                yield batch[chunk].append_column("text", pa.array(texts, pa.string()))

    return decode_batches


def _unpack_ids(column: pa.Array) -> RaggedArray:
    column = column.fill_null(b"")
    lengths, remainders = np.divmod(
        pc.binary_length(column).to_numpy(), _PACKED_ID_DTYPE.itemsize
    )
    if remainders.any():
        raise ValueError("Packed ids take four bytes each.")
    return arrays.unpack_column(column, _PACKED_ID_DTYPE), lengths


def _flatten_ids(column: pa.Array) -> RaggedArray:
    ids = pc.list_flatten(column).fill_null(_NO_TOKEN)
    return ids.to_numpy(), pc.list_value_length(column).fill_null(0).to_numpy()


def _get_special_token_ids(definition: dict) -> dict[str, int]:
    return {token["content"]: token["id"] for token in definition["added_tokens"]}


class OffsetTable:
    """Decoding table holding the concatenated bytes of all tokens and the offset of each id."""

    def __init__(self, definition: str) -> None:
        config = json.loads(definition)
        bytes_by_id = {
            token: symbols.translate(_SYMBOL_TO_BYTE).encode("latin-1")
            for symbols, token in config["model"]["vocab"].items()
        }
        bytes_by_id |= {
            token: text.encode()
            for text, token in _get_special_token_ids(config).items()
        }
        self._unknown = max(bytes_by_id) + 1
        token_bytes = [
            bytes_by_id.get(token, b"") for token in range(self._unknown + 1)
        ]
        self._bytes = np.frombuffer(b"".join(token_bytes), np.uint8)
        self._offsets = arrays.lengths_to_offsets(list(map(len, token_bytes)))

    def decode(self, ids: np.ndarray, lengths: np.ndarray) -> list[str]:
        """Decode flattened token ids into one text per sequence, given the sequence lengths."""
        ids = np.where(
            (ids >= 0) & (ids < self._unknown), ids.astype(np.int64), self._unknown
        )
        starts = self._offsets[ids]
        sizes = self._offsets[ids + 1] - starts
        data = self._bytes[arrays.concat_ranges(starts, sizes)].tobytes()
        offsets = arrays.lengths_to_offsets(sizes)[
            arrays.lengths_to_offsets(lengths)
        ].tolist()
        return [
            data[start:end].decode(errors="replace")
            for start, end in itertools.pairwise(offsets)
        ]


class _MergeTable:
    """The tokens reachable by BPE, each with the rank and token pair of the merge producing it."""

    def __init__(self, model: dict) -> None:
        vocab = model["vocab"]
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self._ranks = {
            (vocab[left], vocab[right]): rank
            for rank, (left, right) in enumerate(merges)
        }
        self.origins = {
            vocab[chr(BYTE_TO_SYMBOL.get(byte, byte))]: (-1, _NO_TOKEN, _NO_TOKEN)
            for byte in range(256)
        }
        all_missing_ids = set()
        for rank, (left, right) in enumerate(merges):
            pair_ids = vocab[left], vocab[right]
            missing_ids = [token for token in pair_ids if token not in self.origins]
            all_missing_ids.update(missing_ids)
            if not missing_ids and self.stay_apart(*pair_ids, until=rank):
                self.origins.setdefault(vocab[left + right], (rank, *pair_ids))
        if not all_missing_ids.isdisjoint(self.origins):
            raise ValueError("Every merge must come after those that make its halves.")

    def stay_apart(self, left: int, right: int, until: float = math.inf) -> bool:
        """Return True if no merge ranked below ``until`` joins two adjacent tokens or their parts.

        Undoes the tokens' merges in reverse order to check every pair that spanned their boundary.
        When two merges have equal rank, BPE applies the leftmost first.
        """
        while self._ranks.get((left, right), math.inf) >= until:
            left_rank, _, left_suffix = self.origins[left]
            right_rank, right_prefix, _ = self.origins[right]
            if left_rank > right_rank:
                left, until = left_suffix, left_rank
            elif right_rank >= 0:
                right, until = right_prefix, right_rank + 1
            else:
                return True
        return False


class BacktrackingEncoder:
    """BPE encoder that encodes each distinct piece once and lazily caches pair compatibility."""

    def __init__(self, definition: str) -> None:
        config = json.loads(definition)
        merges = _MergeTable(config["model"])
        self._compatible = lru_cache(_PAIR_CACHE_SIZE)(merges.stay_apart)
        vocab = {
            text: id_
            for text, id_ in config["model"]["vocab"].items()
            if id_ in merges.origins
        }
        # On reversed input, the automaton groups matches by start position, longest first.
        self._backwards = ahocorasick.Automaton()
        self._sizes, self._shorter = {}, {}
        for symbols, token in vocab.items():
            self._backwards.add_word(symbols[::-1], token)
            prefixes = (symbols[:size] for size in reversed(range(len(symbols))))
            self._shorter[token] = next(
                (vocab[prefix] for prefix in prefixes if prefix in vocab), _NO_TOKEN
            )
            self._sizes[token] = len(symbols)
        self._backwards.make_automaton()
        self._reach = max(self._sizes.values())

        self._specials = _get_special_token_ids(config)
        self._special = re.compile("|".join(map(re.escape, self._specials)) or "(?!)")
        self._splitter = PreTokenizer()
        self._memory = WordCache(self._encode_pieces, np.int32)

    def encode(self, texts: list[str]) -> RaggedArray:
        """Return the flattened token ids of all texts and the token count of each text."""
        joined = "".join(texts)
        offsets = arrays.lengths_to_offsets(list(map(len, texts)))
        specials = [
            match.span()
            for start, end in itertools.pairwise(offsets.tolist())
            for match in self._special.finditer(joined, start, end)
        ]
        starts, *_ = self._splitter.split(
            joined, np.union1d(offsets, np.array(specials, np.int64))
        )
        for start, end in specials:
            starts[start + 1 : end] = False
        starts = np.flatnonzero(starts)
        ids, lengths = self._memory.look_up(split_at_offsets(joined, starts))
        return ids, np.diff(
            arrays.lengths_to_offsets(lengths)[np.searchsorted(starts, offsets)]
        )

    def _encode_pieces(self, pieces: list[str]) -> RaggedArray:
        piece_symbols = [
            piece.encode().decode("latin-1").translate(BYTE_TO_SYMBOL)
            for piece in pieces
        ]
        longest = self._longest_tokens(_PIECE_SEPARATOR.join([*piece_symbols, ""]))
        dead_ends = bytearray(len(longest))
        ids, lengths, start = [], [], 0
        for piece, symbols in zip(pieces, piece_symbols, strict=True):
            end = start + len(symbols)
            if piece in self._specials:
                piece_ids = [self._specials[piece]]
            else:
                piece_ids = self._backtrack(longest, dead_ends, start, end)
            ids += piece_ids
            lengths.append(len(piece_ids))
            start = end + len(_PIECE_SEPARATOR)
        return np.array(ids, np.int32), np.array(lengths, np.int64)

    def _longest_tokens(self, symbols: str) -> memoryview:
        """Return the id of the longest token starting at each position."""
        longest = np.full(len(symbols), _NO_TOKEN, np.int32)
        for start in range(0, len(symbols), _SYMBOLS_PER_BATCH):
            window = symbols[start : start + _SYMBOLS_PER_BATCH + self._reach]
            matches = itertools.chain.from_iterable(self._backwards.iter(window[::-1]))
            reverse_offsets, tokens = np.fromiter(matches, np.int32).reshape(-1, 2).T
            run_starts = arrays.find_run_starts(reverse_offsets)
            longest[start + len(window) - 1 - reverse_offsets[run_starts]] = tokens[
                run_starts
            ]
        return longest.data

    def _backtrack(
        self, longest: memoryview, dead_ends: bytearray, pos: int, end: int
    ) -> list[int]:
        sizes = self._sizes
        longest_prefix = self._shorter
        is_compatible = self._compatible
        tokens, token = [], longest[pos]
        while pos < end:
            next_pos = pos + sizes[token]
            if not dead_ends[next_pos] and (
                not tokens or is_compatible(tokens[-1], token)
            ):
                tokens.append(token)
                pos, token = next_pos, longest[next_pos]
            elif longest_prefix[token] != _NO_TOKEN:
                token = longest_prefix[token]
            else:
                dead_ends[pos] = True
                token = tokens.pop()
                pos -= sizes[token]
        return tokens
