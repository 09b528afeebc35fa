"""Vectorized word tokenization and hashing for batches of texts. Words are delimited by ASCII whitespace."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)


@dataclass(frozen=True)
class TokenizedTexts:
    """The words of all texts, flattened and dictionary-encoded as ``ids`` into ``vocabulary``, with per-text ``counts``."""

    ids: np.ndarray
    counts: np.ndarray
    vocabulary: pa.StringArray

    @classmethod
    def of(cls, texts: pa.StringArray) -> TokenizedTexts:
        trimmed = pc.ascii_trim_whitespace(texts)
        words = pc.ascii_split_whitespace(
            pc.if_else(pc.equal(trimmed, ""), None, trimmed)
        )
        encoded = words.flatten().dictionary_encode()
        counts = pc.list_value_length(words).fill_null(0).to_numpy()
        return cls(
            encoded.indices.to_numpy(), counts.astype(np.int64), encoded.dictionary
        )

    @classmethod
    def lower_cased(cls, texts: pa.StringArray) -> TokenizedTexts:
        """Tokenize after lowercasing ASCII letters. All other characters are unchanged."""
        return cls.of(pc.ascii_lower(texts))

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def vocabulary_hashes(self) -> np.ndarray:
        """A 64-bit hash of each vocabulary entry, stable across tasks."""
        word_bytes = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )

    def count_marked(self, mask: np.ndarray) -> np.ndarray:
        """Count the words selected by ``mask`` in each text."""
        return np.bincount(self.owners[mask], minlength=len(self.counts))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to uniformly distributed 64-bit values with the bijective SplitMix64 mixer."""
    values = values.astype(np.uint64) + GOLDEN_GAMMA
    values ^= values >> 30
    values *= FIRST_MULTIPLIER
    values ^= values >> 27
    values *= SECOND_MULTIPLIER
    values ^= values >> 31
    return values


def window_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return one hash per sliding window of ``window_size`` consecutive hashes."""
    n_windows = max(len(hashes) - window_size + 1, 0)
    combined = hashes[:n_windows].copy()
    for offset in range(1, window_size):
        combined *= GOLDEN_GAMMA
        combined += hashes[offset : offset + n_windows]
    return splitmix64(combined)


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Deduplicate like ``np.unique``, but always by sorting, which is several times faster for hashes."""
    values = np.sort(values)
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    return values[is_first]
