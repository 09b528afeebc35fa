"""Shingling, MinHash signatures, and posting-list merging for near-duplicate detection within a block of documents."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from roomtide.functions.draws import DEFAULT_SEED
from roomtide.llm.frames import as_matrix
from roomtide.llm.words import (
    TokenizedTexts,
    splitmix64,
    sorted_distinct,
    window_hashes,
)

# Small enough for a batch's permuted hashes to fit in the CPU cache.
SHINGLES_PER_BATCH = 512


@dataclass(frozen=True)
class MinHashConfig:
    """MinHash settings for near-duplicate detection.

    Two documents match if their ``shingle_words``-word shingle sets have a Jaccard similarity of at least
    ``min_percent`` percent. The false negative rate is below ``miss_rate`` at that threshold, and far lower for more
    similar pairs. A task holds about ``block_documents`` documents or ``block_shingles`` shingles at a time.
    """

    shingle_words: int = 5
    min_percent: int = 75
    coordinates: int = 64
    miss_rate: float = 1e-6
    block_documents: int = 1_500
    block_shingles: int = 1_000_000
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        if not self.min_matches:
            raise ValueError(
                f"{self.coordinates} coordinates are too few for a miss rate of {self.miss_rate}"
            )

    @property
    def min_matches(self) -> int:
        """The highest number of matching signature coordinates that can be required without exceeding ``miss_rate``."""
        n, p = self.coordinates, self.min_percent / 100
        binomial_cdf = accumulate(
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n)
        )
        return sum(probability <= self.miss_rate for probability in binomial_cdf)

    def shingle_sets(self, texts: pa.StringArray) -> dict[str, list]:
        """Return each text's sorted, distinct shingle hashes and their 128-bit fingerprint."""
        words = TokenizedTexts.lower_cased(texts)
        hashes_by_text = np.split(
            words.vocabulary_hashes[words.ids], np.cumsum(words.counts)[:-1]
        )
        sets = [
            sorted_distinct(
                window_hashes(hashes, min(self.shingle_words, len(hashes) or 1))
            )
            for hashes in hashes_by_text
        ]
        fingerprints = [xxhash.xxh3_128_digest(shingles) for shingles in sets]
        return {
            "fingerprint": fingerprints,
            "shingles": [shingles.view(np.int64) for shingles in sets],
        }

    def sketches(self, texts: pa.StringArray) -> dict[str, list]:
        """Return each text's fingerprint, shingles, shingle count and signature (the minimum hash per permutation)."""
        sets = self.shingle_sets(texts)
        multipliers = (
            splitmix64(np.arange(self.coordinates) + self.seed * self.coordinates) | 1
        ).view(np.int64)[:, None]
        signatures = np.full((len(texts), self.coordinates), np.iinfo(np.int64).max)
        for signature, shingles in zip(signatures, sets["shingles"]):
            for start in range(0, len(shingles), SHINGLES_PER_BATCH):
                permuted = multipliers * shingles[start : start + SHINGLES_PER_BATCH]
                np.minimum(signature, permuted.min(axis=1), out=signature)
        return {
            **sets,
            "n_shingles": list(map(len, sets["shingles"])),
            "signature": list(signatures),
        }


class JaccardVerifier:
    """Checks exact Jaccard similarity within a block. Intersections skip ``shingles`` unique to one document."""

    def __init__(self, shingles: pa.ChunkedArray, min_percent: int):
        self._min_percent = min_percent
        self._sizes = pc.list_value_length(shingles).to_numpy().astype(np.int64)
        _, shingle_ids, doc_freq = np.unique(
            pc.list_flatten(shingles).to_numpy(),
            return_inverse=True,
            return_counts=True,
        )
        self._shared = [
            ids[doc_freq[ids] > 1]
            for ids in np.split(shingle_ids, np.cumsum(self._sizes)[:-1])
        ]
        self._shared_sizes = np.array([len(ids) for ids in self._shared])
        self._holder = np.full(len(doc_freq), -1)

    def first_similar(self, document: int, candidates: np.ndarray) -> int | None:
        """Return the index in ``candidates`` of the first document similar to ``document``, or ``None``."""
        self._holder[self._shared[document]] = document
        upper_bounds = np.minimum(
            self._shared_sizes[candidates], self._shared_sizes[document]
        )
        for index in np.flatnonzero(
            self._suffices(upper_bounds, document, candidates)
        ).tolist():
            overlap = np.count_nonzero(
                self._holder[self._shared[candidates[index]]] == document
            )
            if self._suffices(overlap, document, candidates[index]):
                return index
        return None

    def _suffices(self, overlap, document, candidates):
        return 100 * overlap >= self._min_percent * (
            self._sizes[document] + self._sizes[candidates] - overlap
        )


def merge_component_labels(
    block: pa.Table, min_matches: int, verifier: JaccardVerifier | None = None
) -> np.ndarray:
    """Return the minimum ``label`` in each row's connected component within the block.

    A candidate pair is an edge if at least ``min_matches`` signature coordinates match. If ``verifier`` is given, the
    pair must also pass verification, best candidates first. Pairs already in the same component are skipped, so a
    cluster of near-duplicates costs about one verification per member.
    """
    labels = block["label"].to_numpy().copy()
    signatures = as_matrix(block["codes"])
    for document, candidates in _iter_prefix_candidates(
        signatures, block["prefix"].to_pylist()
    ):
        candidates = candidates[labels[candidates] != labels[document]]
        # Compare signatures directly to avoid scanning the long posting lists outside the prefix.
        matches = np.count_nonzero(
            signatures[candidates] == signatures[document], axis=1
        )
        candidates = candidates[
            np.argsort(-matches)[: np.count_nonzero(matches >= min_matches)]
        ]
        while (
            len(candidates)
            and (
                index := verifier.first_similar(document, candidates) if verifier else 0
            )
            is not None
        ):
            min_label, max_label = sorted((labels[document], labels[candidates[index]]))
            labels[labels == max_label] = min_label
            candidates = candidates[index:][labels[candidates[index:]] != min_label]
    return labels


def _iter_prefix_candidates(
    signatures: np.ndarray, prefixes: list[list[int]]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each document with the earlier documents in its prefix's posting lists, which are stored as bitsets."""
    postings: dict[tuple[int, int], int] = defaultdict(int)
    for document, prefix in enumerate(prefixes):
        candidate_mask, document_bit = 0, 1 << document
        for key in zip(prefix, signatures[document, prefix].tolist()):
            candidate_mask |= postings[key]
            postings[key] |= document_bit
        if candidate_mask:
            bits = np.frombuffer(
                candidate_mask.to_bytes(document // 8 + 1, "little"), np.uint8
            )
            yield document, np.flatnonzero(np.unpackbits(bits, bitorder="little"))
