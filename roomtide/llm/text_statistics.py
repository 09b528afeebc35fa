"""Counts and ratios for text quality filtering, in any language that separates words with spaces."""

from __future__ import annotations

import string
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from roomtide.llm.words import (
    TokenizedTexts,
    splitmix64,
    sorted_distinct,
    window_hashes,
)

SYMBOLS = b"#*$%&|<>"
WHITE_SPACE = b" \t\n\v\f\r"
UTF8_CONTINUATION = bytes(range(0x80, 0xC0))
UTF8_LEADING = bytes(range(0xC0, 0x100))
REPEAT_WINDOW = 8

# Each class yields one feature: its fraction of a text's non-whitespace characters.
CHARACTER_CLASSES = {
    "upper_case": string.ascii_uppercase.encode(),
    "lower_case": string.ascii_lowercase.encode(),
    "digit": string.digits.encode(),
    "punctuation": string.punctuation.encode(),
    "symbol": SYMBOLS,
    "full_stop": b".",
    "comma": b",",
    "exclamation": b"!?",
    "non_ascii": UTF8_LEADING,
}


class TextStatistics:
    """Lazily computed statistics for a batch of texts. Each is an array with one entry per text."""

    def __init__(self, texts: pa.StringArray):
        self._texts = texts
        self._words = TokenizedTexts.of(texts)
        self.n_words = self._words.counts

    @cached_property
    def word_chars(self) -> np.ndarray:
        """Number of code points, excluding ASCII whitespace."""
        return self._byte_counts.sum(axis=1) - self._count_bytes(
            WHITE_SPACE + UTF8_CONTINUATION
        )

    @cached_property
    def n_symbols(self) -> np.ndarray:
        return self._count_bytes(SYMBOLS)

    @cached_property
    def n_lines(self) -> np.ndarray:
        """Number of non-blank lines."""
        return self._sum_by_text(self._line_codes >> 32)

    @cached_property
    def n_dup_lines(self) -> np.ndarray:
        """Number of non-blank lines that duplicate an earlier line."""
        return self.n_lines - self._sum_by_text(sorted_distinct(self._line_codes) >> 32)

    @cached_property
    def n_repeat_words(self) -> np.ndarray:
        """Number of words covered by an n-gram of ``REPEAT_WINDOW`` words that occurs more than once in the text."""
        ngram_hashes = window_hashes(splitmix64(self._word_codes), REPEAT_WINDOW)
        # Word codes include the text index, so an n-gram that spans two texts is unique.
        order = np.argsort(ngram_hashes)
        duplicates = np.flatnonzero(np.diff(ngram_hashes[order]) == 0)
        starts = np.concatenate([order[duplicates], order[duplicates + 1]])
        covered = np.zeros(len(self._word_codes), bool)
        for offset in range(REPEAT_WINDOW):
            covered[starts + offset] = True
        return self._words.count_marked(covered)

    def features(self) -> dict[str, np.ndarray]:
        """Return the quality model's features by name. Values are always finite, and all 0 for a text without words."""
        words, codes = self._words, self._word_codes
        n_words, n_chars, n_lines = (
            np.maximum(count, 1)
            for count in (self.n_words, self.word_chars, self.n_lines)
        )
        lengths = pc.utf8_length(words.vocabulary).to_numpy()[words.ids]
        distinct_codes, term_counts = np.unique(codes, return_counts=True)
        text_indices = distinct_codes >> 32
        term_freqs = term_counts / n_words[text_indices]
        return {
            "log_words": np.log1p(self.n_words),
            "word_length": self.word_chars / n_words,
            "words_per_line": self.n_words / n_lines,
            "short_words": words.count_marked(lengths <= 3) / n_words,
            "long_words": words.count_marked(lengths >= 15) / n_words,
            "distinct_words": self._sum_by_text(text_indices) / n_words,
            "word_entropy": self._sum_by_text(
                text_indices, -term_freqs * np.log2(term_freqs)
            ),
            "word_concentration": self._sum_by_text(text_indices, term_freqs**2),
            "doubled_words": words.count_marked(np.diff(codes, prepend=-1) == 0)
            / n_words,
            "repeat_words": self.n_repeat_words / n_words,
            "dup_lines": self.n_dup_lines / n_lines,
            **{
                name: self._count_bytes(byte_values) / n_chars
                for name, byte_values in CHARACTER_CLASSES.items()
            },
        }

    @cached_property
    def _byte_counts(self) -> np.ndarray:
        encoded = self._texts.cast(pa.binary()).to_pylist()
        return np.array(
            [
                np.bincount(np.frombuffer(text, np.uint8), minlength=256)
                for text in encoded
            ]
        )

    @cached_property
    def _word_codes(self) -> np.ndarray:
        """One integer per word: the text index in the high 32 bits and the vocabulary id in the low 32 bits."""
        return self._words.owners << 32 | self._words.ids

    @cached_property
    def _line_codes(self) -> np.ndarray:
        """One integer per non-blank line: the text index in the high 32 bits and the dictionary id in the low 32 bits."""
        lines_by_text = pc.split_pattern(self._texts, "\n")
        lines = lines_by_text.flatten()
        codes = (
            pc.list_parent_indices(lines_by_text).to_numpy() << 32
            | lines.dictionary_encode().indices.to_numpy()
        )
        return codes[pc.binary_length(pc.ascii_trim_whitespace(lines)).to_numpy() > 0]

    def _count_bytes(self, byte_values: bytes) -> np.ndarray:
        return self._byte_counts[:, list(byte_values)].sum(axis=1)

    def _sum_by_text(
        self, text_indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(text_indices, weights, minlength=len(self._texts))
