"""Count byte-level BPE tokens without materializing them.

Text is pre-tokenized into pieces, roughly words. Each piece starts as a linked list with one symbol per byte, and a
min-heap selects the lowest-ranked adjacent pair until no merges remain. Its token count is its byte length minus the
number of merges. Counts are cached by piece, so a common word is merged only once per worker.
"""

from __future__ import annotations

import heapq
import json
import re
import unicodedata
from collections.abc import Callable
from itertools import groupby

from pyspark.sql import DataFrame
from tokenizers.pre_tokenizers import ByteLevel

from lorehouse.errors import ConfigurationError
from lorehouse.llm.tasks import map_texts
from lorehouse.llm.vocabulary import read_tokenizer

# Together, these limits cap each worker's cache at about 150 MB.
MAX_CACHED_PIECES = 1_200_000
MAX_CACHED_PIECE_LENGTH = 32


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for the full text of each row, without a shuffle.

    Counts match the ``tokenizers`` library with no BOS or EOS tokens added; a special token in the text counts as one
    token. Null text is treated as empty and counts as 0. Other columns are ignored. Empty input produces empty output.
    """
    broadcast = docs.sparkSession.sparkContext.broadcast(
        TokenCounter(json.loads(read_tokenizer(tokenizer_file)))
    )

    def build_mapper() -> Callable[[str], tuple[int, int]]:
        counter = broadcast.value
        return lambda text: (len(text.encode()), counter.count(text))

    return map_texts(docs, build_mapper, "n_bytes long, n_tokens long")


class TokenCounter:
    """Counts tokens for the byte-level BPE tokenizer defined by ``description``, its parsed JSON config."""

    def __init__(self, description: dict) -> None:
        _require_plain_byte_level(description)
        special_tokens = sorted(
            (token["content"] for token in description["added_tokens"]),
            key=len,
            reverse=True,
        )
        self._special = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")
        self._piece, self._recent_character = _build_pretokenize_patterns()
        self._counts = _TokenCountCache(description["model"])

    def count(self, text: str) -> int:
        parts = self._special.split(text)
        return (
            len(parts)
            - 1
            + sum(
                sum(map(self._counts.__getitem__, self._pieces(part))) for part in parts
            )
        )

    def _pieces(self, text: str) -> list[str]:
        """Pre-tokenize text, using ``tokenizers`` for newer characters, whose category varies by Unicode version."""
        if self._recent_character.search(text):
            return [
                text[start:end]
                for _, (start, end) in ByteLevel(
                    add_prefix_space=False
                ).pre_tokenize_str(text)
            ]
        return self._piece.findall(text)


class _TokenCountCache(dict):
    """Cache of token counts by piece, computed on first access."""

    def __init__(self, model: dict) -> None:
        super().__init__()
        vocab = model["vocab"]
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self._of_byte = [vocab[char] for char in _byte_characters()]
        self._merges = {
            (vocab[a], vocab[b]): (rank, vocab[a + b])
            for rank, (a, b) in enumerate(pairs)
        }

    def __missing__(self, piece: str) -> int:
        count = self._merge([self._of_byte[byte] for byte in piece.encode()])
        if len(piece) <= MAX_CACHED_PIECE_LENGTH:
            if len(self) >= MAX_CACHED_PIECES:
                self.clear()
            self[piece] = count
        return count

    def _merge(self, symbols: list[int | None]) -> int:
        """Apply all BPE merges and return the number of remaining symbols. Equal-rank pairs merge left to right."""
        size, get_merge = len(symbols), self._merges.get
        heap = [
            (merge, pos)
            for pos, merge in enumerate(map(get_merge, zip(symbols, symbols[1:])))
            if merge
        ]
        heapq.heapify(heap)
        # None is the sentinel for both ends of the list (index -1 wraps around to it) and also marks deleted nodes.
        symbols.append(None)
        prev_links = list(range(-1, size))
        next_links = list(range(1, size + 2))
        num_merges = 0
        while heap:
            merge, left = heapq.heappop(heap)
            right = next_links[left]
            if get_merge((symbols[left], symbols[right])) is not merge:
                continue
            symbols[left], symbols[right] = merge[1], None
            prev_pos = prev_links[left]
            next_pos = next_links[right]
            next_links[left], prev_links[next_pos] = next_pos, left
            num_merges += 1
            if prev_merge := get_merge((symbols[prev_pos], merge[1])):
                heapq.heappush(heap, (prev_merge, prev_pos))
            if next_merge := get_merge((merge[1], symbols[next_pos])):
                heapq.heappush(heap, (next_merge, left))
        return size - num_merges


def _require_plain_byte_level(description: dict) -> None:
    model = description["model"]
    pre_tokenizer = description["pre_tokenizer"] or {}
    unsupported_options = [
        description["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[option]
            for token in description["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        ),
    ]
    tokenizer_type = (
        model.get("type"),
        pre_tokenizer.get("type"),
        pre_tokenizer.get("use_regex", True),
    )
    if tokenizer_type != ("BPE", "ByteLevel", True) or any(unsupported_options):
        raise ConfigurationError(
            "tokens can be counted only for plain byte-level BPE, without a normalizer"
        )


def _byte_characters() -> list[str]:
    """Map bytes to vocabulary characters: visible Latin-1 is unchanged, the rest are assigned in order from U+0100."""
    fallback_codes = iter(range(256, 512))
    return [
        chr(byte if chr(byte).isprintable() and byte != 32 else next(fallback_codes))
        for byte in range(256)
    ]


def _build_pretokenize_patterns() -> tuple[re.Pattern, re.Pattern]:
    """Build the pre-tokenizer regex for Unicode 3.2 BMP characters, and a regex that matches any other character."""
    known_chars = [
        chr(code)
        for code in range(0x10000)
        if unicodedata.ucd_3_2_0.category(chr(code)) not in ("Cn", "Cs")
    ]

    def build_char_class(predicate: Callable[[str], bool]) -> str:
        runs = groupby(
            enumerate(filter(predicate, known_chars)),
            key=lambda item: ord(item[1]) - item[0],
        )
        return "".join(
            f"{re.escape(run[0][1])}-{re.escape(run[-1][1])}"
            for run in (list(run) for _, run in runs)
        )

    letter = build_char_class(lambda char: unicodedata.category(char)[0] == "L")
    number = build_char_class(lambda char: unicodedata.category(char)[0] == "N")
    space = build_char_class(
        lambda char: unicodedata.category(char)[0] == "Z" or char in "\t\n\v\f\r\x85"
    )
    piece = f" ?[{letter}]+|'(?:s|t|re|ve|m|ll|d)| ?[{number}]+| ?[^{space}{letter}{number}]+"
    return re.compile(f"{piece}|[{space}]+(?![^{space}])|[{space}]+"), re.compile(
        f"[^{build_char_class(bool)}]"
    )
