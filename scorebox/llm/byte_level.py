"""What byte-level BPE tokenizers have in common: their alphabet, and how they split a text.

Tokens never cross a *piece*: a contraction, a run of white space, or a run of letters, of digits
or of anything else, together with one space before it.
"""

import itertools
import json
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers.pre_tokenizers import ByteLevel

from scorebox.llm.arrays import packed

_CONTRACTION = re.compile("'(?:s|t|re|ve|m|ll|d)")
_UNSEEN, _LETTER, _DIGIT, _OTHER, _BLANK = range(5)
_CHAR_CLASS_EXAMPLES = {_LETTER: "a", _DIGIT: "1", _OTHER: "!"}
# Bytes that map to themselves in the vocabulary; the rest map to code points starting at U+0100.
_PRINTABLE = frozenset([*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)])
BYTE_TO_SYMBOL = dict(zip(sorted(set(range(256)) - _PRINTABLE), itertools.count(0x100)))


def read_tokenizer_definition(tokenizer_path: str) -> str:
    """The text of a ``tokenizers`` file, which must be plain byte-level BPE."""
    text = Path(tokenizer_path).read_text(encoding="utf-8")
    definition = json.loads(text)
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    added_tokens = [token["content"] for token in definition["added_tokens"]]
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or definition["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(map(model.get, model_options))
        or any(
            token[option]
            for token in definition["added_tokens"]
            for option in token_options
        )
        or any(
            inner in outer for inner, outer in itertools.permutations(added_tokens, 2)
        )
    ):
        raise ValueError(f"{tokenizer_path} is not a plain byte-level BPE tokenizer.")
    return text


def split_at_offsets(text: str, char_offsets: np.ndarray) -> pa.Array:
    """Return the substrings between consecutive character offsets."""
    data = np.frombuffer(text.encode(), np.uint8)
    byte_offsets = np.flatnonzero(np.append(data & 0xC0 != 0x80, True))
    return packed(data, byte_offsets[char_offsets]).view(pa.string())


class PreTokenizer:
    """Vectorized pre-tokenizer for batches of texts."""

    def __init__(self) -> None:
        self._library = ByteLevel(add_prefix_space=False)
        self._kinds = np.full(0x110000, _UNSEEN, np.uint8)

    def split(
        self, text: str, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Pre-tokenize concatenated texts delimited by ``offsets``.

        Returns a mask of pre-token boundaries (including the final end), the positions where a
        whitespace run's last character is split off, and the starts of three-character contractions.
        """
        code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        for code_point in np.unique(code_points[self._kinds[code_points] == _UNSEEN]):
            self._kinds[code_point] = self._kind_of(chr(code_point))
        char_classes = self._kinds[code_points]
        is_start = np.zeros(len(code_points) + 1, bool)
        is_start[offsets] = True
        before_word = (
            (char_classes[:-1] == _BLANK)
            & (char_classes[1:] != _BLANK)
            & ~is_start[1:-1]
        )
        last_whitespace = np.flatnonzero(before_word)
        is_start[1:-1] |= char_classes[1:] != char_classes[:-1]
        whitespace_splits = last_whitespace[~is_start[last_whitespace]]
        is_start[last_whitespace] = True
        is_start[last_whitespace + 1] = code_points[last_whitespace] != ord(" ")
        return (
            is_start,
            whitespace_splits,
            _split_contractions(text, code_points, offsets, is_start),
        )

    def _kind_of(self, character: str) -> int:
        """Classify a character through ``tokenizers`` so the result follows its Unicode version."""
        for char_class, example in _CHAR_CLASS_EXAMPLES.items():
            if len(self._library.pre_tokenize_str(example + character)) == 1:
                return char_class
        return _BLANK


def _split_contractions(
    text: str, code_points: np.ndarray, offsets: np.ndarray, is_start: np.ndarray
) -> np.ndarray:
    """Mark contractions in ``is_start`` in place and return the starts of three-character ones."""
    apostrophes = np.flatnonzero((code_points == ord("'")) & is_start[:-1])
    long_starts = []
    for pos, text_end in zip(
        apostrophes, offsets[np.searchsorted(offsets, apostrophes, "right")]
    ):
        if contraction := _CONTRACTION.match(text, pos, text_end):
            is_start[pos + 1], is_start[contraction.end()] = False, True
            if len(contraction[0]) == 3:
                long_starts.append(pos)
    return np.array(long_starts, np.int64)
