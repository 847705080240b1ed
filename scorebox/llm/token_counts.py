"""The exact number of tokens in every prefix of a text, for byte-level BPE tokenizers.

Cutting a text changes how its end is tokenised, so a prefix's count cannot be read off the tokens
of the whole. It does follow from shorter prefixes, because a sequence of tokens is what BPE gives
exactly if each two neighbours are (Berglund and van der Merwe, 2023). Of the tokens that a prefix
could end with, just one goes with the last token of what precedes it, and the count is one more
than there. With these counts stored, questions about budgets are look-ups in Spark SQL.
"""

import itertools
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorebox.llm.arrays import (
    listed,
    lengths_to_offsets,
    cache_per_worker,
    small_batches,
)
from scorebox.llm.byte_level import (
    BYTE_TO_SYMBOL,
    PreTokenizer,
    split_at_offsets,
    read_tokenizer_definition,
)
from scorebox.llm.documents import unicode_text
from scorebox.llm.encoding import RaggedArray, WordCache, load_tokenizer

_PAIR_CACHE_SIZE = 1 << 18
_TEXT_BATCH_BYTES = 2 << 20


def prefix_token_counts(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return doc_id, text, ``n_bytes``, ``n_tokens`` and ``prefix_counts`` for each row.

    ``prefix_counts[i]`` (zero-based) is the number of tokens the ``tokenizers`` library produces
    for the first i characters, without adding special tokens. A special token that appears in the
    text counts as one token.

    Null text is treated as empty, duplicate rows are kept, and empty input returns no rows. Each
    text is processed by a single task, which needs tens of times the text's size in memory.
    """
    get_counter = cache_per_worker(
        docs.sparkSession, read_tokenizer_definition(tokenizer_path), PrefixCounter
    )

    def add_prefix_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, _TEXT_BATCH_BYTES):
            counts = get_counter().counts(batch["text"].to_pylist())
            column = listed(
                np.concatenate(counts), lengths_to_offsets(list(map(len, counts)))
            )
            yield batch.append_column("prefix_counts", column)

    texts = docs.select(F.col("doc_id").cast("long"), unicode_text().alias("text"))
    return texts.mapInArrow(
        add_prefix_counts, "doc_id long, text string, prefix_counts array<int>"
    ).select(
        "doc_id",
        "text",
        F.octet_length("text").cast("long").alias("n_bytes"),
        F.element_at("prefix_counts", -1).cast("long").alias("n_tokens"),
        "prefix_counts",
    )


def tokens_in_prefix(num_chars: Column | int) -> Column:
    """Look up the token count of the first ``num_chars`` characters, clamped to the text length."""
    length = F.least(
        F.greatest(F.lit(num_chars), F.lit(0)), F.size("prefix_counts") - 1
    )
    return F.col("prefix_counts")[length]


def longest_prefix_within(budget: Column | int) -> Column:
    """Return the character length of the longest prefix that fits the token budget.

    ``prefix_counts`` is not monotonic, since completing a word can reduce the count, so this finds
    the last prefix that fits.
    """
    lengths = F.transform(
        "prefix_counts", lambda count, length: F.when(count <= budget, length)
    )
    full_length = F.when(F.col("n_tokens") <= budget, F.size("prefix_counts") - 1)
    return F.coalesce(full_length, F.array_max(lengths), F.lit(0))


def truncate_to_budget(budget: Column | int) -> Column:
    """Truncate ``text`` to its longest prefix within the token budget, using ``prefix_counts``."""
    return F.left("text", longest_prefix_within(budget))


class PrefixCounter:
    """Computes prefix token counts, caching the per-character count deltas of each pre-token."""

    def __init__(self, definition: str) -> None:
        tokenizer = load_tokenizer(definition)
        self._model = tokenizer.model
        self._splitter = PreTokenizer()
        self._tokens = {
            token: token for token in tokenizer.get_vocab(with_added_tokens=False)
        }
        special_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        self._special = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")
        self._follows = lru_cache(_PAIR_CACHE_SIZE)(self._is_encoding)
        self._steps = WordCache(self._steps_of_pieces, np.int16)

    def counts(self, texts: list[str]) -> list[np.ndarray]:
        """Return each text's token counts for all prefix lengths from 0 to ``len(text)``."""
        special_spans = [
            [match.span() for match in self._special.finditer(text)] for text in texts
        ]
        # A special token is tokenised as ordinary text until its last character is included.
        segment_counts = self._ordinary_counts(
            [
                text[start : end - 1]
                for text, spans in zip(texts, special_spans, strict=True)
                for start, end in itertools.pairwise(
                    [0, *(end for _, end in spans), len(text) + 1]
                )
            ]
        )
        results = [np.zeros(len(text) + 1, np.int32) for text in texts]
        for counts, spans in zip(results, special_spans, strict=True):
            offset = 0
            for start, end in spans:
                counts[offset:end] = counts[offset] + next(segment_counts)
                counts[end], offset = counts[start] + 1, end
            counts[offset:] = counts[offset] + next(segment_counts)
        return results

    def _ordinary_counts(self, texts: list[str]) -> Iterator[np.ndarray]:
        joined = "".join(texts)
        offsets = lengths_to_offsets(list(map(len, texts)))
        starts, last_spaces, contractions = self._splitter.split(joined, offsets)
        starts = np.flatnonzero(starts)
        pretokens = split_at_offsets(joined, starts)

        # A prefix can be pre-tokenised differently from the full text: trailing whitespace stays a
        # single pre-token, and a truncated contraction splits into an apostrophe and a letter.
        runs = starts[np.searchsorted(starts, last_spaces) - 1], last_spaces + 1
        whitespace = pa.array(
            [joined[start:end] for start, end in zip(*runs)], pa.string()
        )
        deltas, lengths = self._steps.look_up(pa.concat_arrays([pretokens, whitespace]))
        counts = lengths_to_offsets(deltas)
        counts[contractions + 2] = counts[contractions] + 2
        counts[runs[1]] = counts[runs[0]] + np.diff(
            counts[lengths_to_offsets(lengths)[len(pretokens) :]]
        )
        return (
            counts[start : end + 1] - counts[start]
            for start, end in itertools.pairwise(offsets)
        )

    def _is_encoding(self, left: str, right: str) -> bool:
        encoded = [token.value for token in self._model.tokenize(left + right)]
        return encoded == ([left, right] if left else [right])

    def _steps_of_pieces(self, pretokens: list[str]) -> RaggedArray:
        """Compute the per-character token count deltas of each pre-token.

        Dynamic programming finds the last token and token count of every prefix. The input is
        sorted, so each pre-token reuses the entries for its common prefix with the previous one.
        """
        data = "".join(pretokens).encode()
        symbols = data.decode("latin-1").translate(BYTE_TO_SYMBOL)
        offsets = lengths_to_offsets([len(pretoken.encode()) for pretoken in pretokens])
        get_token = self._tokens.get
        is_valid_pair = self._follows
        last_tokens = [""]
        counts = [0]
        all_counts = []
        previous = ""
        for byte_start, byte_end in itertools.pairwise(offsets.tolist()):
            pretoken = symbols[byte_start:byte_end]
            num_reused = _common_prefix_length(previous, pretoken) + 1
            del last_tokens[num_reused:], counts[num_reused:]
            for end in range(num_reused, len(pretoken) + 1):
                start = end - 1
                while not (
                    (token := get_token(pretoken[start:end]))
                    and is_valid_pair(last_tokens[start], token)
                ):
                    start -= 1
                last_tokens.append(token)
                counts.append(counts[start] + 1)
            all_counts += counts[1:]
            previous = pretoken

        is_char_end = np.append(np.frombuffer(data, np.uint8) & 0xC0 != 0x80, True)[1:]
        prefix_counts = np.array(all_counts, np.int64)[is_char_end]
        lengths = np.array(list(map(len, pretokens)), np.int64)
        deltas = np.diff(prefix_counts, prepend=0)
        starts = lengths_to_offsets(lengths)[:-1]
        deltas[starts] = prefix_counts[starts]
        return deltas, lengths


def _common_prefix_length(left: str, right: str) -> int:
    return next(
        itertools.compress(itertools.count(), map(str.__ne__, left, right)), len(left)
    )
