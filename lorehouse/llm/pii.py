"""Detect and redact personally identifiable information (PII).

For each kind of PII, a regex finds non-overlapping candidate spans from left to right. A validator (a checksum where
available) accepts or rejects each candidate; rejected candidates are not retried with a shorter span. Context words
then raise or lower the score. Kinds with a distinctive format or a checksum meet ``MIN_SCORE`` in any context, while
ambiguous kinds need a supporting context word to reach it.

The permissive card and phone patterns greedily consume trailing digits, such as an expiry date, and then fail
validation. The ``grouped_`` kinds catch these numbers by their conventional digit grouping.
"""

from __future__ import annotations

import ipaddress
import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from lorehouse.llm.tasks import map_texts

MIN_SCORE = 0.5
CONTEXT_CHARS = 40
CONTEXT_BOOST = 0.3
CONTEXT_PENALTY = 0.2
# Context words suggesting that a number or address is not PII.
NEGATIVE_CONTEXT_WORDS = frozenset(
    "build dummy invoice isbn order placeholder sample serial sku tracking version".split()
)
# Supporting context words for IP addresses, payment cards and phone numbers.
ADDRESS_WORDS = "address client host ip login server"
CARD_WORDS = "amex card credit cvv debit expires mastercard visa"
PHONE_WORDS = "call cell fax mobile phone tel telephone"

_SPANS_SCHEMA = "spans array<struct<kind: string, start: long, end: long, score: double>>, redacted string"
_LETTERS_PATTERN = re.compile(r"[^\W\d_]+")
_NON_DIGIT_PATTERN = re.compile(r"[^0-9]")


class Span(NamedTuple):
    """A detected PII span. Offsets are zero-based code points, and ``end`` is exclusive."""

    kind: str
    start: int
    end: int
    score: float


@dataclass(frozen=True)
class Recognizer:
    """A regex-based detector for one ``kind`` of PII.

    ``clue`` is a cheap prefilter pattern that every match contains. ``run`` is the repeated character class at the
    start of ``pattern``; setting it keeps the search linear on long runs of those characters. When ``is_fallback`` is
    set, only spans that earlier recognizers have not fully covered are reported.
    """

    kind: str
    pattern: str
    clue: str
    is_valid: Callable[[str], bool]
    score: float
    supporting_words: str
    run: str | None = None
    is_fallback: bool = False

    def spans(self, text: str) -> Iterator[Span]:
        for match in self._proposals(text):
            if self.is_valid(match[0]):
                yield Span(self.kind, *match.span(), self._score(text, *match.span()))

    def _proposals(self, text: str) -> Iterator[re.Match]:
        """Yield the same matches as ``re.finditer``. A match can start mid-run only where the previous one ended."""
        if not re.search(self.clue, text):
            return
        match_regex = re.compile(self.pattern)
        search_regex = (
            re.compile(f"(?<!{self.run}){self.pattern}") if self.run else match_regex
        )
        end = 0
        while match := match_regex.match(text, end) or search_regex.search(text, end):
            yield match
            end = match.end()

    def _score(self, text: str, start: int, end: int) -> float:
        context = f"{text[max(start - CONTEXT_CHARS, 0) : start]} {text[end : end + CONTEXT_CHARS]}"
        words = set(_LETTERS_PATTERN.findall(context.lower()))
        has_positive = not words.isdisjoint(self.supporting_words.split())
        has_negative = not words.isdisjoint(NEGATIVE_CONTEXT_WORDS)
        return round(
            min(
                self.score
                + CONTEXT_BOOST * has_positive
                - CONTEXT_PENALTY * has_negative,
                1.0,
            ),
            2,
        )


def is_card_number(text: str) -> bool:
    """Check for 12 to 19 digits with a valid Luhn checksum."""
    digits = _NON_DIGIT_PATTERN.sub("", text)[::-1]
    if not 12 <= len(digits) <= 19:
        return False
    return (
        sum(map(int, digits[::2]))
        + sum(sum(divmod(2 * int(digit), 10)) for digit in digits[1::2])
    ) % 10 == 0


def is_iban(text: str) -> bool:
    """Check for 15 to 34 characters with a valid ISO 13616 mod-97 checksum."""
    iban = text.replace(" ", "")
    return (
        15 <= len(iban) <= 34
        and int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
    )


def is_ip_address(text: str) -> bool:
    """Check that every octet is at most 255, ignoring leading zeros."""
    return all(
        len(octet := padded.lstrip("0")) <= 3 and int(octet or 0) <= 255
        for padded in text.split(".")
    )


def is_ipv6_address(text: str) -> bool:
    """Check for a valid IPv6 address with at least three groups, to exclude slices and scoped names in code."""
    try:
        ipaddress.IPv6Address(text)
    except ValueError:
        return False
    return sum(map(bool, text.split(":"))) >= 3


def is_phone_number(text: str) -> bool:
    return 9 <= len(_NON_DIGIT_PATTERN.sub("", text)) <= 15


def is_social_security_number(text: str) -> bool:
    """Check that the area, group and serial numbers are all in assignable ranges."""
    area, group, serial = map(int, text.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


RECOGNIZERS = (
    Recognizer(
        "email",
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
        clue="@",
        is_valid=bool,
        score=0.8,
        supporting_words="contact email mail mailto reply write",
        run="[A-Za-z0-9._%+-]",
    ),
    Recognizer(
        "ip",
        r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+",
        clue=r"\.[0-9]",
        is_valid=is_ip_address,
        score=0.7,
        supporting_words=ADDRESS_WORDS,
        run="[0-9]",
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])+",
        clue="[0-9]",
        is_valid=is_card_number,
        score=0.7,
        supporting_words=CARD_WORDS,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        clue=r"\+",
        is_valid=is_phone_number,
        score=0.7,
        supporting_words=PHONE_WORDS,
    ),
    Recognizer(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [0-9][A-Z0-9]{0,2})?)\b",
        clue="[0-9](?<=[A-Z]{2}.)",
        is_valid=is_iban,
        score=0.8,
        supporting_words="account bank iban transfer",
    ),
    Recognizer(
        "ssn",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        clue="-[0-9]{2}-",
        is_valid=is_social_security_number,
        score=0.4,
        supporting_words="security social ssn taxpayer",
    ),
    Recognizer(
        "local_phone",
        r"(?<![\w+-])(?<![0-9] )(?:\([2-9][0-9]{2}\) ?|[2-9][0-9]{2}[.-])[0-9]{3}[.-][0-9]{4}(?![\w-])",
        clue="[.-][0-9]{4}",
        is_valid=is_phone_number,
        score=0.4,
        supporting_words=PHONE_WORDS,
    ),
    Recognizer(
        "ipv6",
        r"(?<![\w:])[0-9A-Fa-f]{1,4}(?:::?[0-9A-Fa-f]{1,4}){2,7}(?!:*\w)",
        clue=":[0-9A-Fa-f]{0,4}:",
        is_valid=is_ipv6_address,
        score=0.7,
        supporting_words=ADDRESS_WORDS,
    ),
    Recognizer(
        "grouped_card",
        r"(?<![\w.])[2-6][0-9]{3}(?:[0-9]{11,12}|([ -])(?:[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{6}\1[0-9]{5}))(?!\w)",
        clue="[0-9]{4}",
        is_valid=is_card_number,
        score=0.6,
        supporting_words=CARD_WORDS,
        is_fallback=True,
    ),
    Recognizer(
        "grouped_phone",
        r"\+[0-9]{1,3}[ .-]?(?:\([0-9]{2,4}\) ?|[0-9]{2,4}[ .-])[0-9]{3,4}[ .-][0-9]{4}(?![0-9])",
        clue=r"\+",
        is_valid=is_phone_number,
        score=0.6,
        supporting_words=PHONE_WORDS,
        is_fallback=True,
    ),
)


def detect_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``spans`` scoring at least ``min_score`` and ``redacted`` text, without a shuffle.

    Spans are sorted by start offset, then by the order of ``recognizers``, and spans of different kinds may overlap.
    Each is redacted with a placeholder for its kind, such as ``[EMAIL]``; overlapping spans are merged under the first
    placeholder. Null text is treated as empty. Other columns are ignored. Empty input returns an empty DataFrame.
    """
    return map_texts(
        docs, lambda: partial(_detect_and_redact, recognizers, min_score), _SPANS_SCHEMA
    )


def _detect_and_redact(
    recognizers: Sequence[Recognizer], min_score: float, text: str
) -> tuple[list[Span], str]:
    spans: list[Span] = []
    for recognizer in recognizers:
        detected = [span for span in recognizer.spans(text) if span.score >= min_score]
        spans += (
            _filter_uncovered_spans(detected, spans, len(text))
            if detected and recognizer.is_fallback
            else detected
        )
    spans.sort(key=lambda span: span.start)
    segments, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            segments += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return spans, "".join(segments) + text[cursor:]


def _filter_uncovered_spans(
    candidates: list[Span], existing_spans: list[Span], text_length: int
) -> list[Span]:
    """Return the ``candidates`` that are not fully covered by ``existing_spans``."""
    is_covered = np.zeros(text_length, bool)
    for span in existing_spans:
        is_covered[span.start : span.end] = True
    return [span for span in candidates if not is_covered[span.start : span.end].all()]
