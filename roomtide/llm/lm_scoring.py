"""Score texts with an n-gram language model trained on the corpus itself.

The model contains every n-gram of every training text, so it grows with the corpus and does not fit on one machine.
Each bucket of texts (the ``pool`` column) therefore fetches counts for only its own n-grams, builds the part of the
backoff automaton that its texts can reach, and scores them with it. N-grams are identified by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_distinct, lit, posexplode, when

from roomtide.llm.backoff_automaton import BackoffAutomaton, NgramTable
from roomtide.llm.frames import (
    arrow_schema,
    assign_buckets,
    map_texts,
    estimate_row_bytes,
    select_text_columns,
)
from roomtide.llm.tally import with_corpus_counts
from roomtide.llm.words import (
    TokenizedTexts,
    splitmix64,
    sorted_distinct,
    window_hashes,
)

SCORES_SCHEMA = "doc_id long, is_training boolean, n_tokens long, n_known long, unigram_score double, score double"
START, END = MARKERS = (0, 1)


@dataclass(frozen=True)
class NgramConfig:
    """N-gram model settings.

    ``added_count`` is the pseudocount added to every word and to one unknown word; ``smoothing`` scales the priors.
    Each order above 1 adds about seven bytes of shuffle data per token.
    """

    order: int = 2
    added_count: float = 0.1
    smoothing: float = 40.0
    pool_bytes: int = 6 << 20


def score_texts(
    docs: DataFrame, is_training: Column, config: NgramConfig = NgramConfig()
) -> DataFrame:
    """Train on the rows where ``is_training`` is true and score every row with the log10 probability of its full text.

    Tokens are the lowercased (ASCII only) words plus one end token. Besides ``score``, each row has ``n_tokens``,
    ``n_known`` (tokens seen in training), ``unigram_score`` (using only the root state's arcs) and ``train_tokens``.

    A null or empty text has only the end token, and a null ``is_training`` is treated as false. Duplicate rows and rows
    with a null id are each counted and returned. Without training rows, every token is unknown and all scores are 0.
    Other columns are ignored, and empty input returns an empty result. Scores do not depend on the bucketing.
    """
    texts = select_text_columns(
        docs, coalesce(is_training, lit(False)).alias("is_training")
    )
    train_tokens, distinct_tokens = _count_training_tokens(texts)
    smoothed_total = train_tokens + config.added_count * (distinct_tokens + 1)
    bucketed, n_buckets = assign_buckets(texts, estimate_row_bytes(), config.pool_bytes)
    bucketed = bucketed.groupBy("pool", *texts.columns).agg(
        F.count("*").alias("repeats")
    )
    schema = arrow_schema(SCORES_SCHEMA)

    def count_ngrams(bucket: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        return _TokenStream(bucket, config.order).count(
            bucket["repeats"].to_numpy() * bucket["is_training"].to_numpy()
        )

    def score_bucket(bucket: pa.Table, corpus_counts: np.ndarray) -> pa.Table:
        stream = _TokenStream(bucket, config.order)
        word_counts, ngram_tables = stream.grams(corpus_counts)
        word_probs = (word_counts + config.added_count) / smoothed_total
        automaton = BackoffAutomaton.build(
            word_counts, word_probs, ngram_tables, config.smoothing
        )
        scores = [
            stream.lengths - 1,
            stream.sum_by_text(np.sign(word_counts)[stream.tokens]),
            stream.sum_by_text(np.log10(word_probs)[stream.tokens]),
            stream.sum_by_text(automaton.traverse(stream.tokens)),
        ]
        scored = pa.table(
            [bucket["doc_id"], bucket["is_training"], *scores], schema=schema
        )
        return scored.take(
            np.repeat(np.arange(len(bucket)), bucket["repeats"].to_numpy())
        )

    scores = with_corpus_counts(
        bucketed, n_buckets, count_ngrams, score_bucket, SCORES_SCHEMA
    )
    return scores.withColumn("train_tokens", lit(train_tokens).cast("long"))


def _count_training_tokens(docs: DataFrame) -> tuple[int, int]:
    """Return the total and distinct token counts of the training texts."""

    def summarise(texts: pa.StringArray) -> dict[str, list]:
        # Store the summary of the whole batch in its first row and pad the other rows with nulls.
        words = TokenizedTexts.lower_cased(texts)
        padding = [None] * (len(texts) - 1)
        return {
            "tokens": [len(words.ids) + len(texts), *padding],
            "words": [_hashes(words)[END:].view(np.int64), *padding],
        }

    batches = map_texts(
        docs.filter("is_training").select("doc_id", "text"),
        summarise,
        "tokens long, words array<long>",
    )
    words = batches.select("tokens", posexplode("words").alias("place", "word"))
    total, distinct = words.agg(
        F.sum(when(col("place") == 0, col("tokens"))), count_distinct("word")
    ).first()
    return total or 0, distinct


def _hashes(words: TokenizedTexts) -> np.ndarray:
    """Return the hashes of the start and end markers, followed by the vocabulary hashes."""
    return np.concatenate([splitmix64(np.array(MARKERS)), words.vocabulary_hashes])


class _TokenStream:
    """The concatenated tokens of a bucket's texts, with each text wrapped in start and end markers."""

    def __init__(self, bucket: pa.Table, order: int):
        words = TokenizedTexts.lower_cased(
            bucket["text"].combine_chunks().fill_null("")
        )
        self.lengths = words.counts + len(MARKERS)
        self._order, self._starts, self._hashes = (
            order,
            np.cumsum(self.lengths) - self.lengths,
            _hashes(words),
        )
        self.tokens = np.full(self.lengths.sum(), END, np.int32)
        self.tokens[self._starts] = START
        self.tokens[np.arange(len(words.ids)) + len(MARKERS) * words.owners + 1] = (
            words.ids + len(MARKERS)
        )

    def count(self, text_weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct n-gram hashes in ascending order and their counts, weighted by ``text_weights``."""
        weights = np.repeat(text_weights, self.lengths)
        keys = [self._hashes]
        counts = [np.bincount(self.tokens, weights)]
        for ends, hashes in self._windows():
            keys.append(hashes)
            counts.append(weights[ends])
        unique_keys, inverse = np.unique(np.concatenate(keys), return_inverse=True)
        return unique_keys, np.bincount(inverse, np.concatenate(counts))

    def grams(self, corpus_counts: np.ndarray) -> tuple[np.ndarray, list[NgramTable]]:
        """Return unigram counts and higher-order n-gram tables, given ``corpus_counts`` ordered as in :meth:`count`."""
        keys = [self._hashes]
        table_fields = []
        lower_order_ids = self.tokens
        for ends, hashes in self._windows():
            unique_keys, inverse = np.unique(hashes, return_inverse=True)
            ngram_ends = np.empty(len(unique_keys), np.intp)
            ngram_ends[inverse] = ends
            keys.append(unique_keys)
            table_fields.append(
                (
                    self.tokens[ngram_ends],
                    lower_order_ids[ngram_ends - 1],
                    lower_order_ids[ngram_ends],
                )
            )
            lower_order_ids = np.zeros_like(lower_order_ids)
            lower_order_ids[ends] = inverse
        all_keys = sorted_distinct(np.concatenate(keys))
        word_counts, *counts = (
            corpus_counts[np.searchsorted(all_keys, order_keys)] for order_keys in keys
        )
        return word_counts, [
            NgramTable(count, *fields) for count, fields in zip(counts, table_fields)
        ]

    def sum_by_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-token values for each text. The start marker is excluded because it is never predicted."""
        return np.add.reduceat(np.where(self.tokens == START, 0, values), self._starts)

    def _windows(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each order from 2, yield the end indices and hashes of the n-grams that do not cross a text boundary."""
        offsets = np.arange(len(self.tokens)) - np.repeat(self._starts, self.lengths)
        for length in range(2, self._order + 1):
            ends = np.flatnonzero(offsets >= length - 1)
            yield ends, window_hashes(self._hashes[self.tokens], length)[
                ends - (length - 1)
            ]
