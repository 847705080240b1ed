"""Cheap, noisy labelling functions that each vote on whether a text is toxic, or abstain."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from scorebox.llm.terms import REPEAT_MARKER, TermCounts


@dataclass(frozen=True)
class Lexicon:
    """Votes on texts with ``at_least`` distinct lexicon terms; a repeated term counts twice.

    ``lean`` is the vote's prior log-odds of toxicity, so it is negative for a non-toxic vote.
    """

    name: str
    lean: float
    terms: frozenset[str]
    at_least: int = 1

    def votes(self, texts: pa.Array, term_counts: TermCounts) -> np.ndarray:
        """Return a boolean mask of the texts that contain enough lexicon terms."""
        weights = pc.add(
            pc.ends_with(term_counts.vocabulary, REPEAT_MARKER).cast(pa.int8()), 1
        ).to_numpy()
        return (
            self._totals(texts, term_counts, weights[term_counts.ids]) >= self.at_least
        )

    def _totals(
        self, texts: pa.Array, term_counts: TermCounts, weights: np.ndarray
    ) -> np.ndarray:
        in_lexicon = pc.is_in(term_counts.vocabulary, pa.array(self.terms, pa.string()))
        in_lexicon = in_lexicon.to_numpy(zero_copy_only=False)[term_counts.ids]
        return np.bincount(
            term_counts.rows[in_lexicon], weights[in_lexicon], len(texts)
        )


@dataclass(frozen=True)
class DenseLexicon(Lexicon):
    """Counts all matches and requires one per ``bytes_each`` bytes, as long texts match by chance."""

    bytes_each: int = 1000

    def votes(self, texts: pa.Array, term_counts: TermCounts) -> np.ndarray:
        """Return a boolean mask of the texts that meet both the count and density thresholds."""
        thresholds = np.maximum(
            self.at_least, pc.binary_length(texts).to_numpy() / self.bytes_each
        )
        return self._totals(texts, term_counts, term_counts.counts) >= thresholds


@dataclass(frozen=True)
class Pattern:
    """Votes on texts that match a regular expression. Uses RE2, which never backtracks."""

    name: str
    lean: float
    expression: str

    def votes(self, texts: pa.Array, _: TermCounts) -> np.ndarray:
        """Return a boolean mask of the texts that match the expression."""
        return pc.match_substring_regex(texts, self.expression).to_numpy(
            zero_copy_only=False
        )


LabellingFunction = Lexicon | Pattern


class FeatureExtractor:
    """Extracts text features, indexing labelling functions first and then individual terms."""

    def __init__(
        self,
        labelling_functions: Sequence[LabellingFunction],
        terms: Sequence[str] = (),
    ) -> None:
        self.voters = tuple(labelling_functions)
        self._own_terms = len(terms)
        lexicon_terms = {
            term
            for lf in labelling_functions
            if isinstance(lf, Lexicon)
            for term in lf.terms
        }
        self._wanted = pa.array(
            [*terms, *sorted(lexicon_terms.difference(terms))], pa.string()
        )

    def features(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted (row, feature) indices of each text's votes and matched terms."""
        term_counts = TermCounts.of(texts, self._wanted)
        pairs = [
            (term_counts.rows << 32 | term_counts.ids + len(self.voters))[
                term_counts.ids < self._own_terms
            ]
        ]
        for feature_id, lf in enumerate(self.voters):
            pairs.append(
                np.flatnonzero(lf.votes(texts, term_counts)) << 32 | feature_id
            )
        pairs = np.sort(np.concatenate(pairs))
        return pairs >> 32, pairs & 0xFFFFFFFF


# Common English insults, abuse and profanity, plus terms typical of polite or formal writing.
_INSULT_TERMS = frozenset(
    "buffoon clown coward creep cretin dimwit fool freak halfwit idiot idiots imbecile jerk loser "
    "losers moron morons nitwit".split()
)
_SCORN_TERMS = frozenset(
    "brainless despicable disgusting dumb idiotic moronic pathetic repulsive stupid ugly useless "
    "vile worthless".split()
)
_DEHUMANISING_TERMS = frozenset(
    "cockroaches filth garbage parasites scum subhuman trash vermin".split()
)
_PROFANITY_TERMS = frozenset(
    "asshole- bastard- bitch- bullshit dickhead fuck- shit shitty".split()
)
_COURTESY_TERMS = frozenset(
    "appreciate grateful kindly please regards thank thanks welcome".split()
)
_FORMAL_TERMS = frozenset(
    "abstract according analysis hypothesis pursuant respectively theorem".split()
)

DEFAULT_LABELLING_FUNCTIONS: tuple[LabellingFunction, ...] = (
    Lexicon("name-calling", 3.0, _INSULT_TERMS),
    Lexicon("scorn", 2.5, _SCORN_TERMS),
    Lexicon("dehumanising", 2.5, _DEHUMANISING_TERMS),
    Lexicon("swearing", 3.5, _PROFANITY_TERMS),
    Lexicon(
        "several insults",
        3.0,
        _INSULT_TERMS | _SCORN_TERMS | _DEHUMANISING_TERMS | _PROFANITY_TERMS,
        at_least=2,
    ),
    Lexicon("courtesy", -1.0, _COURTESY_TERMS, at_least=2),
    Lexicon("formal writing", -1.0, _FORMAL_TERMS, at_least=2),
    Pattern(
        "personal attack",
        3.5,
        rf"(?i)\byou(?:'re| are)?(?: \w+){{0,2}} (?:{'|'.join(sorted(_INSULT_TERMS | _SCORN_TERMS))})\b",
    ),
    Pattern(
        "threat",
        4.0,
        r"(?i)\b(?:i|we)(?:'ll| will|'m going to) (?:kill|hurt|destroy) you\b",
    ),
    Pattern(
        "dismissal",
        3.5,
        r"(?i)\b(?:shut up|go to hell|drop dead|kill yourself|go die)\b",
    ),
    Pattern(
        "disguised abuse",
        3.5,
        r"(?i)\b(?:f[*#@]+c?k|sh[*1!]t|b[*1!]tch|id[i1]0t|m0r[o0]n)",
    ),
    Pattern("shouting", 0.5, r"\b(?:[A-Z]{2,} +){3}[A-Z]{2,}!"),
)
