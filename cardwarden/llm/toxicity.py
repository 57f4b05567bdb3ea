"""Lexicon-based toxicity scoring, using Aho-Corasick matching on text normalized to undo obfuscation.

A lexicon entry is a word, a phrase, or a stem with a trailing ``*``. The weights of all matches are summed,
divided by a power of the text length, and mapped to a score between 0 and 1.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Mapping
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwarden.llm.batches import TextKernel, apply_text_kernel

TOXICITY_THRESHOLD = 0.3

# Added to the word count so that very short texts do not get an extreme match density.
LENGTH_OFFSET = 20

# Maps each Latin letter to the lowercase Cyrillic and Greek letters and the digits used as its lookalikes.
# The digit 1 can replace both i and l, so those two letters are normalized to the same character.
HOMOGLYPHS = {
    "a": "аα4",
    "b": "вβ8",
    "c": "сϲ",
    "d": "ԁ",
    "e": "еε3",
    "g": "ɡ9",
    "h": "нһ",
    "i": "іιıl1",
    "j": "ј",
    "k": "кκ",
    "m": "мμ",
    "n": "ηп",
    "o": "оο0",
    "p": "рρ",
    "s": "ѕ5",
    "t": "тτ7",
    "u": "υ",
    "v": "ν",
    "w": "ԝω",
    "x": "хχ",
    "y": "уγ",
}

# Symbols treated as letters when followed by a letter; "!" is only replaced inside a word.
_SYMBOL_TO_LETTER = {"@": "a", "$": "s", "!": "i"}
_SYMBOL_IN_WORD = re.compile(r"[@$!](?:(?<=[@$])|(?<=\w!))(?=[@$]?[^\W\d_])")

# Default lexicon of common English insults, and an allowlist of harmless phrases that contain an insult.
COMMON_INSULTS = (
    "asshole*",
    "bastard*",
    "bitch*",
    "cretin*",
    "dimwit*",
    "dumbass*",
    "fuck*",
    "idiot*",
    "imbecil*",
    "jackass*",
    "kill yourself",
    "moron*",
    "piece of shit",
    "scumbag*",
    "stupid",
)
ALLOWLISTED_PHRASES = (
    "bastard sword",
    "idiot proof",
    "idiot savant",
    "keep it simple stupid",
    "trash bag",
    "trash can",
)


@dataclass(frozen=True)
class Lexicon:
    """Weighted entries, allowlisted phrases in which matches are ignored, and the scoring coefficients.

    The log-odds of the score are ``bias + match_slope * log(weight) - length_slope * log(words + LENGTH_OFFSET)``.
    """

    weights: Mapping[str, float] = field(
        default_factory=lambda: dict.fromkeys(COMMON_INSULTS, 1.0)
    )
    exceptions: tuple[str, ...] = ALLOWLISTED_PHRASES
    bias: float = 10.0
    match_slope: float = 3.0
    length_slope: float = 2.0

    def score(self, weight: np.ndarray, n_words: np.ndarray) -> np.ndarray:
        with np.errstate(divide="ignore"):
            log_odds = (
                self.bias
                + self.match_slope * np.log(weight)
                - self.length_slope * np.log(n_words + LENGTH_OFFSET)
            )
        return np.exp(-np.logaddexp(0, -log_odds))


class TextNormalizer(dict):
    """Normalizes text to lowercase, space-separated words. Also acts as its own ``str.translate`` table."""

    _PLAIN = {
        ord(homoglyph): letter
        for letter, homoglyphs in HOMOGLYPHS.items()
        for homoglyph in homoglyphs
    }

    def __missing__(self, code_point: int) -> str:
        if unicodedata.category(chr(code_point)) in ("Cf", "Mn", "Me"):
            replacement = ""
        else:
            normalized = (
                unicodedata.normalize("NFKC", chr(code_point))
                .casefold()
                .translate(self._PLAIN)
            )
            replacement = "".join(
                c if unicodedata.category(c)[0] in "LMN" else " " for c in normalized
            )
        self[code_point] = replacement
        return replacement

    def words(self, text: str) -> list[str]:
        """Normalize and tokenize ``text``, dropping invisible characters and leftover combining marks.

        Accents that compose with a letter are kept because they distinguish words.
        """
        substituted = _SYMBOL_IN_WORD.sub(
            lambda match: _SYMBOL_TO_LETTER[match[0]],
            unicodedata.normalize("NFC", text),
        )
        return substituted.translate(self).split()

    def pattern(self, entry: str) -> str:
        return " " + " ".join(self.words(entry)) + ("" if entry.endswith("*") else " ")


class LexiconMatcher:
    """Matches all entries and allowlisted phrases of a lexicon with a single automaton."""

    def __init__(self, lexicon: Lexicon):
        self._folding = TextNormalizer()
        self._automaton = ahocorasick.Automaton()
        for entry, weight in [
            *lexicon.weights.items(),
            *dict.fromkeys(lexicon.exceptions).items(),
        ]:
            if (pattern := self._folding.pattern(entry)).strip():
                self._automaton.add_word(pattern, (len(pattern), weight))
        self._automaton.make_automaton()

    def measure(self, text: str) -> tuple[float, int]:
        """Return the total match weight and the word count. Only the highest-weight match at each word counts."""
        words = self._folding.words(text)
        max_weight_by_start: dict[int, float] = {}
        allowlisted_positions: set[int] = set()
        for end, (length, weight) in (
            self._automaton.iter(f" {' '.join(words)} ") if len(self._automaton) else ()
        ):
            start = end + 1 - length
            if weight is None:
                allowlisted_positions.update(range(start, end))
            else:
                max_weight_by_start[start] = max(
                    weight, max_weight_by_start.get(start, 0.0)
                )
        return sum(
            weight
            for start, weight in max_weight_by_start.items()
            if start not in allowlisted_positions
        ), len(words)


def toxicity_score(lexicon: Lexicon) -> Column:
    """Return the toxicity score of the full ``text`` column. Text with no matches, including null or empty, scores 0."""

    def create_kernel() -> TextKernel:
        matcher = LexiconMatcher(lexicon)
        return lambda texts: pa.array(
            lexicon.score(*np.array(list(map(matcher.measure, texts.to_pylist()))).T)
        )

    return apply_text_kernel(create_kernel, "double")


def score_toxicity(
    docs: DataFrame, lexicon: Lexicon, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``predicted`` (1 at or above ``threshold``) for every row, including duplicates.

    Texts are never truncated; null or empty text scores 0. Null IDs are kept, other columns are ignored,
    and empty input produces empty output.
    """
    scored = docs.select("doc_id", toxicity_score(lexicon).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, lexicon: Lexicon, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged and without a shuffle."""
    return docs.filter(toxicity_score(lexicon) < threshold)
