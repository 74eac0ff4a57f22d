"""Vectorized tokenization and n-gram hashing for a batch of texts within a task.

A word is a sequence of characters delimited by ASCII whitespace.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash


@dataclass(frozen=True)
class TokenizedTexts:
    """Flattened, dictionary-encoded words. ``codes`` index the ``vocabulary``; ``counts`` are word counts per text."""

    vocabulary: pa.Array
    codes: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray) -> TokenizedTexts:
        """Tokenize ``texts``, treating nulls as empty strings."""
        if isinstance(texts, pa.ChunkedArray):
            texts = texts.combine_chunks()
        words, counts = _flatten(pc.ascii_split_whitespace(texts.fill_null("")))
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), counts)

    def respelt(self, replacements: pa.ListArray) -> TokenizedTexts:
        """Return the texts with each vocabulary entry expanded to its list of ``replacements``."""
        vocabulary, lengths = _flatten(replacements)
        replacement_counts = lengths[self.codes]
        codes = concat_ranges(
            (np.cumsum(lengths) - lengths)[self.codes], replacement_counts
        )
        return TokenizedTexts(
            vocabulary,
            codes,
            np.diff(np.concatenate(([0], np.cumsum(replacement_counts)))[self.offsets]),
        )

    @property
    def offsets(self) -> np.ndarray:
        """The start offset of each text in ``codes``, followed by the total word count."""
        return np.concatenate(([0], np.cumsum(self.counts)))

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each word position."""
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Return a 64-bit hash of every word. Different seeds give independent hashes."""
        vocab_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        vocab_hashes = np.fromiter(
            (xxhash.xxh3_64_intdigest(word, seed) for word in vocab_bytes),
            np.uint64,
            len(vocab_bytes),
        )
        return vocab_hashes[self.codes]

    def window_starts(self, size: int) -> np.ndarray:
        """Return the start position of every window of ``size`` words that fits within a single text."""
        return concat_ranges(self.offsets[:-1], np.maximum(self.counts - size + 1, 0))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash every sliding window of ``size`` consecutive ``hashes`` by repeatedly doubling the window length."""
    current_size = 1
    while current_size < size:
        step = min(current_size, size - current_size)
        hashes = combine(hashes[:-step], hashes[step:])
        current_size += step
    return hashes


def combine(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two hash arrays element-wise. The result depends on argument order."""
    return mix64(first) + second


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to each 64-bit value."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - (np.cumsum(lengths) - lengths), lengths
    )


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first row of ``columns`` and each row that differs from the previous one."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return is_start


def split_by_cost(costs: np.ndarray, limit: int) -> list[slice]:
    """Split a sequence into batches whose total cost, excluding each batch's first item, is below ``limit``."""
    starts = np.flatnonzero(run_starts(np.cumsum(costs) // limit)).tolist()
    return [slice(start, end) for start, end in zip(starts, [*starts[1:], len(costs)])]


def _flatten(lists: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened non-empty strings of ``lists`` and their count per list."""
    strings = lists.flatten()
    is_non_empty = pc.binary_length(strings).to_numpy() > 0
    offsets = np.concatenate(([0], np.cumsum(lists.value_lengths().to_numpy())))
    return strings.filter(is_non_empty), np.diff(
        offsets - np.searchsorted(np.flatnonzero(~is_non_empty), offsets)
    )
