"""Encode text to token ids and decode it back. Special-token strings in the input are treated as ordinary text."""

from __future__ import annotations

import base64
import re

import tiktoken
from tokenizers import Tokenizer

# Pre-tokenization pattern for byte-level BPE, which is not stored in the ranks file.
_PRETOKENIZE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Matches chunks of up to 100,000 characters, ending on a pre-token boundary if a word starts within that limit.
_CHUNK_PATTERN = re.compile(r".{1,100000}(?= \S|\Z)|.{1,100000}", re.DOTALL)


class JsonEncoder:
    """Encoder for any tokenizer in the ``tokenizers`` library's JSON format. All token ids are below ``id_limit``."""

    def __init__(self, content: str) -> None:
        self._tokenizer = tokenizer = Tokenizer.from_str(content)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.specials = [
            token.content
            for token in tokenizer.get_added_tokens_decoder().values()
            if token.special
        ]
        self.id_limit = max(tokenizer.get_vocab().values()) + 1

    def encode(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def decode(self, ids: list[int]) -> str:
        return self._tokenizer.decode(ids, skip_special_tokens=False)


class TiktokenEncoder:
    """Byte-level BPE encoder for a ``.tiktoken`` file, about five times as fast as :class:`JsonEncoder`.

    The end-of-text token takes the id after the highest rank.
    """

    def __init__(self, content: str) -> None:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(str.split, content.splitlines())
        }
        self._encoding = tiktoken.Encoding(
            "ranks",
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )
        self.specials = ["<|endoftext|>"]
        self.id_limit = max(ranks.values()) + 1 + len(self.specials)

    def encode(self, text: str) -> list[int]:
        """Encode text in chunks, because a million consecutive spaces would overflow tiktoken's stack."""
        return [
            token_id
            for chunk in _CHUNK_PATTERN.findall(text)
            for token_id in self._encoding.encode_ordinary(chunk)
        ]

    def decode(self, ids: list[int]) -> str:
        return self._encoding.decode(ids)


Encoder = JsonEncoder | TiktokenEncoder


def load_encoder(content: str) -> Encoder:
    """Build an encoder from the ``content`` of a JSON or ``.tiktoken`` tokenizer file."""
    return (
        JsonEncoder(content)
        if content.lstrip().startswith("{")
        else TiktokenEncoder(content)
    )
