"""Extract terms from texts: lower-cased words and 4- to 7-character stems such as ``idio-``.

A word or stem that occurs more than once in a text also yields a repeat term, such as ``idio-+``,
because two occurrences are much less likely to be noise than one. Words are runs of letters and
digits. Each batch is first split on ASCII separators and dictionary-encoded, so the more expensive
steps process each distinct word only once.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from scorebox.llm.arrays import lengths_to_offsets, concat_ranges, find_run_starts

_STEM_LENGTHS = (4, 5, 6, 7)
MIN_STEM_LENGTH = min(_STEM_LENGTHS)
REPEAT_MARKER = "+"
_SEPARATORS = r"[^\pL\pN\pM]+"
_ASCII_SEPARATORS_AS_SPACES = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)
).lower()


@dataclass(frozen=True)
class TermCounts:
    """A sparse document-term matrix in coordinate format, with unique (row, id) pairs.

    Term ``vocabulary[ids[i]]`` occurs ``counts[i]`` times in text ``rows[i]``.
    """

    rows: np.ndarray
    ids: np.ndarray
    counts: np.ndarray
    vocabulary: pa.Array

    @classmethod
    def of(cls, texts: pa.Array, vocabulary: pa.Array | None = None) -> TermCounts:
        """Count the terms in each text, using a fixed ``vocabulary`` if one is given."""
        base_terms = (
            None if vocabulary is None else pc.utf8_rtrim(vocabulary, REPEAT_MARKER)
        )
        rows, ids, counts, terms = _count_terms(texts, base_terms)
        is_repeated = counts > 1
        repeated_ids, inverse = np.unique(ids[is_repeated], return_inverse=True)
        marked = pc.binary_join_element_wise(
            terms.take(repeated_ids), REPEAT_MARKER, ""
        )
        rows = np.append(rows, rows[is_repeated])
        ids = np.append(ids, len(terms) + inverse)
        counts = np.append(counts, counts[is_repeated])
        terms = pa.concat_arrays([terms, marked])
        if vocabulary is not None:
            ids = pc.index_in(terms, vocabulary).fill_null(-1).to_numpy()[ids]
            terms = vocabulary
        return cls(rows[ids >= 0], ids[ids >= 0], counts[ids >= 0], terms)


def without_overlaps(terms: Sequence[str]) -> list[str]:
    """Drop terms that match the same word as an earlier selected term, to avoid double counting.

    Repeat terms can only overlap other repeat terms.
    """
    selected, selected_stems = {}, set()
    for term in terms:
        base_term, marker, _ = term.partition(REPEAT_MARKER)
        letters = base_term.rstrip("-")
        stems = {
            f"{letters[:size]}-{marker}"
            for size in _STEM_LENGTHS
            if size <= len(letters)
        }
        if term not in selected_stems and stems.isdisjoint(selected):
            selected[term] = True
            selected_stems |= stems
    return list(selected)


def _count_terms(
    texts: pa.Array, vocabulary: pa.Array | None
) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]:
    """Count words and stems per text, returning (row indices, term ids, counts, terms)."""
    text_bytes = texts.cast(pa.binary()).to_pylist()
    normalised = pa.array(
        [text.translate(_ASCII_SEPARATORS_AS_SPACES) for text in text_bytes]
    )
    tokens = pc.ascii_split_whitespace(normalised.view(pa.string()))
    encoded = tokens.flatten().dictionary_encode()
    terms, term_to_token = _extract_terms(encoded.dictionary)
    if vocabulary is not None:
        in_vocabulary = pc.is_in(terms, vocabulary).to_numpy(zero_copy_only=False)
        terms = terms.filter(in_vocabulary)
        term_to_token = term_to_token[in_vocabulary]
    terms = terms.dictionary_encode()

    counts = np.bincount(term_to_token, minlength=len(encoded.dictionary))
    positions = np.flatnonzero((counts > 0)[encoded.indices.to_numpy()])
    token_ids = encoded.indices.to_numpy()[positions]
    rows = np.repeat(
        pc.list_parent_indices(tokens).to_numpy()[positions], counts[token_ids]
    )
    ids = terms.indices.to_numpy()[np.argsort(term_to_token)]
    pairs = np.sort(
        rows << 32
        | ids[concat_ranges(lengths_to_offsets(counts)[token_ids], counts[token_ids])]
    )
    run_starts = find_run_starts(pairs)
    frequencies = np.diff(run_starts, append=len(pairs))
    return (
        pairs[run_starts] >> 32,
        pairs[run_starts] & 0xFFFFFFFF,
        frequencies,
        terms.dictionary,
    )


def _extract_terms(tokens: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all words and stems, along with the index of each one's source token."""
    word_lists = pc.split_pattern_regex(pc.utf8_lower(tokens), _SEPARATORS)
    words = word_lists.flatten()
    word_to_token = pc.list_parent_indices(word_lists).to_numpy()
    word_lengths = pc.utf8_length(words).to_numpy()
    terms = [words.filter(word_lengths > 0)]
    token_ids = [word_to_token[word_lengths > 0]]
    for length in _STEM_LENGTHS:
        stems = pc.utf8_slice_codeunits(words.filter(word_lengths >= length), 0, length)
        terms.append(pc.binary_join_element_wise(stems, "-", ""))
        token_ids.append(word_to_token[word_lengths >= length])
    return pa.concat_arrays(terms), np.concatenate(token_ids)
