"""Licence notice detection in full texts, with fuzzy matching for misspellings.

If a notice is split into k + 1 equal seeds, any match with at most k edits contains one seed unchanged. The seeds of
all notices are searched in one Aho-Corasick pass, and fuzzy matching runs only on a small window around each hit.

Texts are normalised before matching: they are split into words, lowercased (ASCII only) and joined by single spaces.
Words are runs of ASCII letters, digits and non-ASCII characters, so ASCII punctuation and line breaks between the words
of a notice do not count as edits.
"""

from __future__ import annotations

import string
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    coalesce,
    col,
    length,
    lit,
    sort_array,
    transform,
)

from roomtide.llm.frames import map_texts, select_text_columns

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
NORMALISATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + SEPARATORS,
    string.ascii_lowercase.encode() + b" " * len(SEPARATORS),
)
MATCH_SCHEMA = "struct<label: string, phrase: string, edits: int, word: long, start: long, stop: long>"


def _normalise_text(text: str) -> str:
    return b" ".join(text.encode().translate(NORMALISATION_TABLE).split()).decode()


@dataclass(frozen=True)
class LicenseNotice:
    """A phrase that identifies the licence ``label``, and the maximum Levenshtein distance allowed in a match."""

    label: str
    phrase: str
    max_edits: int = 0

    def __post_init__(self) -> None:
        if self.phrase != _normalise_text(self.phrase) or not 0 <= self.max_edits < len(
            self.phrase
        ):
            raise ValueError(
                f"{self.phrase!r} must be lower-case words and longer than its {self.max_edits} edits"
            )

    def seeds(self) -> Iterator[tuple[int, str]]:
        """Split the phrase into ``max_edits + 1`` seeds and yield ``(offset, seed)`` pairs."""
        n_seeds = self.max_edits + 1
        for start, stop in pairwise(
            len(self.phrase) * i // n_seeds for i in range(n_seeds + 1)
        ):
            yield start, self.phrase[start:stop]


# Names and boilerplate phrases of common licences. Longer phrases tolerate more edits without false positives.
LICENSE_NOTICES = (
    LicenseNotice("agpl", "gnu affero general public license", 3),
    LicenseNotice("all-rights-reserved", "all rights reserved", 2),
    LicenseNotice("apache", "apache license", 2),
    LicenseNotice("bsd", "bsd license", 1),
    LicenseNotice("bsd", "redistribution and use in source and binary forms", 4),
    LicenseNotice("cc-by", "cc by"),
    LicenseNotice("cc-by", "creative commons attribution", 3),
    LicenseNotice("cc-by-nc", "cc by nc"),
    LicenseNotice("cc-by-nc", "attribution noncommercial", 2),
    LicenseNotice("cc-by-nd", "cc by nd"),
    LicenseNotice("cc-by-sa", "cc by sa"),
    LicenseNotice("cc-by-sa", "attribution sharealike", 2),
    LicenseNotice("cc0", "cc0 1 0 universal", 1),
    LicenseNotice("epl", "eclipse public license", 2),
    LicenseNotice("gfdl", "gnu free documentation license", 3),
    LicenseNotice("gpl", "gnu general public license", 3),
    LicenseNotice("lgpl", "gnu lesser general public license", 3),
    LicenseNotice("mit", "mit license", 1),
    LicenseNotice("mit", "permission is hereby granted free of charge", 4),
    LicenseNotice("mpl", "mozilla public license", 2),
    LicenseNotice("public-domain", "released into the public domain", 3),
)


def scan_licenses(
    docs: DataFrame, notices: Sequence[LicenseNotice] = LICENSE_NOTICES
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ordered ``matches``, their distinct ``labels`` and ``score`` for each row.

    Matches align with word boundaries. Each has the number of ``edits``, the zero-based index of its first ``word``,
    and ``start`` and ``stop`` code point offsets in the original text. Every exact match is reported; a fuzzy match is
    dropped if it overlaps a better match of the same notice. ``score`` is ``1 - edits / len(phrase)`` for the best
    match, or 0 if there is none.

    A null or empty text has no words and no matches. Duplicate rows and rows with a null id are preserved, other
    columns are ignored, and empty input returns an empty result. No shuffle is required.
    """
    if not notices:
        raise ValueError("there must be a notice to search for")

    def scan_batch(texts: pa.StringArray) -> dict[str, Sequence]:
        word_counts, matches = zip(
            *map(_LicenseScanner(notices).scan, texts.to_pylist())
        )
        return {"n_words": word_counts, "matches": matches}

    similarity = transform(
        "matches", lambda match: 1 - match["edits"] / length(match["phrase"])
    )
    summary = {
        "labels": distinct_labels(col("matches")),
        "score": coalesce(array_max(similarity), lit(0.0)),
    }
    return map_texts(
        select_text_columns(docs),
        scan_batch,
        f"n_words long, matches array<{MATCH_SCHEMA}>",
    ).withColumns(summary)


def distinct_labels(matches: Column) -> Column:
    """Return the sorted, distinct labels from an array of matches."""
    return sort_array(array_distinct(matches["label"]))


class _LicenseScanner:
    def __init__(self, notices: Sequence[LicenseNotice]):
        self._seeds = ahocorasick.Automaton()
        for notice in dict.fromkeys(notices):
            for offset, seed in notice.seeds():
                self._seeds.add_word(
                    seed, [*self._seeds.get(seed, []), (notice, offset + len(seed) - 1)]
                )
        self._seeds.make_automaton()

    def scan(self, text: str) -> tuple[int, list[tuple]]:
        """Return the word count and licence matches for ``text``."""
        normalised = _normalise_text(text)
        padded = f" {normalised} "
        candidates = defaultdict(set)
        for end_in_text, seed_entries in self._seeds.iter(padded):
            for notice, end_in_phrase in seed_entries:
                candidates[notice].add(end_in_text - end_in_phrase)
        matches = [
            (start, stop, notice.label, notice.phrase, edits)
            for notice, starts in candidates.items()
            for edits, start, stop in _resolve_overlaps(
                {_verify_match(padded, notice, pos) for pos in starts} - {None}
            )
        ]
        return normalised.count(" ") + bool(normalised), (
            _map_to_source_offsets(text, sorted(matches)) if matches else []
        )


def _verify_match(
    padded: str, notice: LicenseNotice, expected_start: int
) -> tuple[int, int, int] | None:
    """Return ``(edits, start, stop)`` for the whole-word match with the fewest edits near ``expected_start``."""
    for edits in range(notice.max_edits + 1):
        window_start = max(expected_start - edits - 1, 0)
        window = padded[window_start : expected_start + len(notice.phrase) + edits + 1]
        if match := regex.search(
            f"(?<= )(?:{notice.phrase}){{e<={edits}}}(?= )", window
        ):
            return edits, window_start + match.start(), window_start + match.end()
    return None


def _resolve_overlaps(
    spans: set[tuple[int, int, int]],
) -> Iterator[tuple[int, int, int]]:
    covered: set[int] = set()
    for edits, start, stop in sorted(spans):
        if not edits or covered.isdisjoint(range(start, stop)):
            covered.update(range(start, stop))
            yield edits, start, stop


def _map_to_source_offsets(text: str, normalised_matches: list[tuple]) -> list[tuple]:
    """Convert offsets in the padded, normalised text to word indices and offsets in ``text``."""
    spans = [word.span() for word in regex.finditer(WORD_PATTERN, text)]
    normalised_starts = list(
        accumulate((stop - start + 1 for start, stop in spans), initial=1)
    )
    matches = []
    for start, stop, *metadata in normalised_matches:
        first_word, last_word = (
            bisect_right(normalised_starts, offset) - 1 for offset in (start, stop)
        )
        matches.append(
            (*metadata, first_word, spans[first_word][0], spans[last_word][1])
        )
    return matches
