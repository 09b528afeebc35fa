"""An n-gram language model represented as a weighted automaton with failure (backoff) arcs.

The construction is from Allauzen, Mohri and Roark, "Generalized Algorithms for Constructing Statistical Language
Models" (2003). Every context seen in training is a state, and every n-gram is an arc. If a state has no arc for a word,
the lookup backs off along the failure arc to the next shorter context, down to the root, which has an arc for every word.

Counts are smoothed with a Dirichlet prior on the shorter context,

    p(word | context) = (count(context word) + prior * p(word | shorter context)) / (count(context) + prior),

so each state's probabilities sum to one and need no statistics beyond the counts. The prior scales with the square root
of the context count, which approximates how the number of distinct successors grows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd

ROOT_STATE = 0
TOKENS_PER_LANE = 64


@dataclass(frozen=True)
class NgramTable:
    """The distinct n-grams of a single order n > 1. ``contexts`` and ``suffixes`` are indices into the (n-1)-grams."""

    counts: np.ndarray
    words: np.ndarray
    contexts: np.ndarray
    suffixes: np.ndarray


@dataclass(frozen=True)
class BackoffAutomaton:
    """A backoff n-gram model with log10 weights. Each key in ``arcs`` is packed as ``state << 32 | word``."""

    order: int
    arcs: pd.Index
    targets: np.ndarray
    weights: np.ndarray
    failures: np.ndarray
    failure_weights: np.ndarray

    @classmethod
    def build(
        cls,
        word_counts: np.ndarray,
        word_probs: np.ndarray,
        ngram_tables: Sequence[NgramTable],
        smoothing: float,
    ) -> BackoffAutomaton:
        """Build the states and arcs from the unigram statistics and ``ngram_tables``, given lowest order first."""
        counts = word_counts
        probs = word_probs
        words = np.arange(len(word_counts))
        sources = backoff_states = np.full(len(words), ROOT_STATE)
        arcs = []
        failures = [np.array([ROOT_STATE])]
        failure_weights = [np.zeros(1)]
        for ngrams in ngram_tables:
            is_observed = counts > 0
            states = np.where(
                is_observed,
                sum(map(len, failures)) + np.cumsum(is_observed) - 1,
                ROOT_STATE,
            )
            arcs.append(
                _build_arcs(is_observed | (not arcs), sources, words, states, probs)
            )
            priors = smoothing * np.sqrt(counts + 1)
            failures.append(backoff_states[is_observed])
            failure_weights.append(np.log10(priors / (counts + priors))[is_observed])

            context_priors = priors[ngrams.contexts]
            probs = (ngrams.counts + context_priors * probs[ngrams.suffixes]) / (
                counts[ngrams.contexts] + context_priors
            )
            counts, words = ngrams.counts, ngrams.words
            sources = states[ngrams.contexts]
            backoff_states = states[ngrams.suffixes]
        arcs.append(
            _build_arcs(
                (counts > 0) | (not arcs), sources, words, backoff_states, probs
            )
        )

        arc_keys, targets, weights = map(np.concatenate, zip(*arcs))
        return cls(
            len(arcs),
            pd.Index(arc_keys),
            targets,
            weights,
            *map(np.concatenate, (failures, failure_weights)),
        )

    def traverse(self, tokens: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each token, scoring left to right from the root state.

        The state depends only on the last ``order - 1`` tokens, so the input is split into lanes that overlap by that
        many tokens. All lanes then advance together, one token per vectorized step.
        """
        overlap = self.order - 1
        num_lanes = -(-len(tokens) // TOKENS_PER_LANE)
        lane_starts = np.arange(num_lanes) * TOKENS_PER_LANE
        states = np.full(num_lanes, ROOT_STATE)
        log_probs = np.zeros((overlap + TOKENS_PER_LANE, num_lanes))
        for step, step_log_probs in enumerate(log_probs, start=-overlap):
            if step == 0:
                states[0] = ROOT_STATE
            self._advance(
                states, tokens.take(lane_starts + step, mode="clip"), step_log_probs
            )
        return log_probs[overlap:].T.ravel()[: len(tokens)]

    def _advance(
        self, states: np.ndarray, words: np.ndarray, log_probs: np.ndarray
    ) -> None:
        """Advance each state by its word and add the traversed arc weights to ``log_probs``, both in place."""
        pending = np.arange(len(states))
        while len(pending):
            arc_indices = self.arcs.get_indexer(states[pending] << 32 | words[pending])
            matched_lanes = pending[arc_indices >= 0]
            matched_arcs = arc_indices[arc_indices >= 0]
            pending = pending[arc_indices < 0]
            log_probs[matched_lanes] += self.weights[matched_arcs]
            states[matched_lanes] = self.targets[matched_arcs]
            log_probs[pending] += self.failure_weights[states[pending]]
            states[pending] = self.failures[states[pending]]


def _build_arcs(
    mask: np.ndarray,
    sources: np.ndarray,
    words: np.ndarray,
    targets: np.ndarray,
    probs: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return (sources << 32 | words)[mask], targets[mask], np.log10(probs[mask])
