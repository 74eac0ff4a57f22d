"""Toxicity scoring with a weighted lexicon.

Text and lexicon terms are normalized the same way, so homoglyphs and leetspeak do not evade matching. An Aho-Corasick
automaton then finds all terms and exception phrases in a single pass over each text. The weights of terms outside
exception phrases are summed, scaled by text length and converted to a score between 0 and 1.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lorehouse.llm.tasks import filter_texts, map_texts

THRESHOLD = 0.7
# Harmless phrases that contain a common insult.
EXCEPTIONS = (
    "clown fish",
    "dumb waiter",
    "garbage collection",
    "idiot proof",
    "pond scum",
    "soap scum",
    "trash can",
)

# Maps Cyrillic and Greek letters to the Latin letters they resemble in lowercase or uppercase.
_HOMOGLYPHS = str.maketrans(
    "авекмнорстухѕіјԁαβεζηικμνορτυχ", "abekmhopctyxsijdabezhikmnoptux"
)
# Leetspeak substitutions. "1" can mean "i" or "l", so normalization treats those two letters as the same.
_SUBSTITUTIONS = str.maketrans("0134578@$!", "oieastbasi")
# Zero-width characters, including combining marks that do not compose with a letter, such as strikethrough.
_INVISIBLE_PATTERN = re.compile("[\u00ad\u0300-\u036f\u200b-\u200d\u2060\ufeff]")
_GREEK_CYRILLIC_PATTERN = re.compile("[\u0370-\u052f]+")
_OBFUSCATION_HINT_PATTERN = re.compile(r"[0-9@$]|!\w")
_OBFUSCATED_WORD_PATTERN = re.compile(
    r"(?<![\w@$])[^\W0-9]*+(?:[0-9@$]|(?<=\w)!(?=\w))(?:[\w@$]|!(?=\w))*+"
)
_WORD_PATTERN = re.compile(r"[^\W_]+")


@dataclass(frozen=True)
class Lexicon:
    """Weighted terms: words, phrases, or prefixes ending in ``*``.

    A text's log-odds are ``bias`` plus the summed weights of its matches times :func:`length_factor`. Matches inside
    one of the ``exceptions`` are ignored.
    """

    weights: Mapping[str, float]
    bias: float = -4.0
    exceptions: Sequence[str] = EXCEPTIONS


class TermMatcher:
    """Counts occurrences of lexicon terms in normalized text."""

    def __init__(self, terms: Iterable[str], exceptions: Iterable[str]) -> None:
        self._automaton = ahocorasick.Automaton()
        for phrase, term in [
            *((term, term) for term in terms),
            *((phrase, None) for phrase in exceptions),
        ]:
            if normalized := normalize_text(phrase):
                key = f" {normalized}" if phrase.endswith("*") else f" {normalized} "
                self._automaton.add_word(key, (len(key), term))
        self._automaton.make_automaton()

    def count(self, normalized: str) -> Counter[str]:
        matches = (
            list(self._automaton.iter(f" {normalized} "))
            if len(self._automaton)
            else []
        )
        exception_ends = {}
        for end, (length, term) in matches:
            if term is None:
                exception_ends.update(dict.fromkeys(range(end - length, end), end))
        return Counter(
            term
            for end, (length, term) in matches
            if exception_ends.get(end - length, -1) < end
        )


def normalize_text(text: str) -> str:
    """Normalize text to lowercase, space-separated words and undo common obfuscations. Numbers are preserved."""
    text = _INVISIBLE_PATTERN.sub("", unicodedata.normalize("NFKC", text).lower())
    text = _GREEK_CYRILLIC_PATTERN.sub(
        lambda match: match[0].translate(_HOMOGLYPHS), text
    )
    if _OBFUSCATION_HINT_PATTERN.search(text):
        text = _OBFUSCATED_WORD_PATTERN.sub(_deobfuscate_word, text)
    return " ".join(_WORD_PATTERN.findall(text.replace("l", "i")))


def length_factor(normalized: str) -> float:
    """Return the per-match weight multiplier: 1 for a 75-word text, decreasing with the square root of the length."""
    return 10 / math.sqrt(normalized.count(" ") + 26)


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return ``doc_id``, the full text's toxicity ``score`` and the matched ``terms`` for each row, without a shuffle.

    The score depends only on the text. Null or empty text scores the same as text with no matches. Other columns are
    ignored. Empty input produces empty output.
    """
    return map_texts(
        docs, partial(_build_scorer, lexicon), "score double, terms array<string>"
    )


def drop_toxic(
    docs: DataFrame, lexicon: Lexicon, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep rows that score below ``threshold``, regardless of id. Preserves all columns and does not shuffle."""

    def build_predicate() -> Callable[[pa.Array], np.ndarray]:
        score_text = _build_scorer(lexicon)
        return (
            lambda texts: np.array([score_text(text)[0] for text in texts.to_pylist()])
            < threshold
        )

    return filter_texts(docs, build_predicate)


def _build_scorer(lexicon: Lexicon) -> Callable[[str], tuple[float, list[str]]]:
    """Build a function that returns a text's toxicity score and matched terms."""
    matcher = TermMatcher(lexicon.weights, lexicon.exceptions)

    def score_text(text: str) -> tuple[float, list[str]]:
        term_counts = matcher.count(normalized := normalize_text(text))
        total_weight = sum(
            lexicon.weights[term] * count for term, count in term_counts.items()
        )
        return (
            1 + math.tanh((lexicon.bias + total_weight * length_factor(normalized)) / 2)
        ) / 2, sorted(term_counts)

    return score_text


def _deobfuscate_word(word: re.Match) -> str:
    return (
        word[0].translate(_SUBSTITUTIONS) if any(map(str.isalpha, word[0])) else word[0]
    )
