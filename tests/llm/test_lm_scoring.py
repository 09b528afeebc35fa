import math
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from roomtide.llm import queries
from roomtide.llm.lm_scoring import NgramConfig, score_texts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    make_document_rows,
    generate_text,
    split_words,
)
from tests.support import frame


class ReferenceInterpolatedModel:
    """Reference n-gram model that evaluates the interpolation formula directly, without building an automaton."""

    def __init__(self, texts, config):
        self.model = config
        self.counts = Counter(
            tuple(tokens[start : start + length])
            for tokens in map(self.tokens, texts)
            for length in range(1, config.order + 1)
            for start in range(len(tokens) - length + 1)
        )
        self.words = {ngram[0] for ngram in self.counts if len(ngram) == 1} - {" start"}
        self.total = sum(self.counts[word,] for word in self.words) + 0.1 * (
            len(self.words) + 1
        )

    def tokens(self, text):
        return [" start", *split_words(text, lower=True), " end"]

    def chance(self, ngram):
        if len(ngram) == 1:
            return (self.counts[ngram] + 0.1) / self.total
        prior = self.model.smoothing * math.sqrt(self.counts[ngram[:-1]] + 1)
        return (self.counts[ngram] + prior * self.chance(ngram[1:])) / (
            self.counts[ngram[:-1]] + prior
        )

    def score(self, text):
        tokens = self.tokens(text)
        ngrams = (
            tuple(tokens[max(stop - self.model.order, 0) : stop])
            for stop in range(2, len(tokens) + 1)
        )
        return sum(math.log10(self.chance(ngram)) for ngram in ngrams)


@pytest.mark.parametrize(
    ("order", "pool_bytes"), [(1, 9_000), (2, 1 << 20), (3, 3_000), (4, 20_000)]
)
def test_automaton_scores_match_reference_model(spark, order, pool_bytes):
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            replace_random_words(generate_text(seed % 9, 150), seed, 20)
            for seed in range(40)
        ),
        "a a a a a a",
        *EDGE_CASE_TEXTS,
    ]
    rows = [*make_document_rows(texts), (10, texts[10], "web"), (None, texts[11], None)]
    config = NgramConfig(order, smoothing=2.0, pool_bytes=pool_bytes)
    reference = ReferenceInterpolatedModel(
        [text for doc_id, text, _ in rows if doc_id and doc_id % 3], config
    )
    context = (" start", *split_words(texts[10], lower=True))[: order - 1]
    assert sum(
        reference.chance((*context, word)) for word in {*reference.words, " unknown"}
    ) == pytest.approx(1)

    scores = score_texts(
        documents(spark, rows), col("doc_id") % 3 > 0, config
    ).collect()
    assert len(scores) == len(rows)
    assert {row.doc_id: row.score for row in scores} == pytest.approx(
        {row[0]: reference.score(row[1]) for row in rows}
    )


def test_held_out_log_likelihood_beats_unigram_baseline(spark, medium_dir):
    held_out_pdf = frame(
        queries.language_model_scores(spark, medium_dir).filter("held_out")
    )
    assert held_out_pdf.base_score.sum() * 0.99 < held_out_pdf.score.sum() < 0


def test_scores_long_text_without_truncation(spark):
    texts = [generate_text(1, 200_000), generate_text(2, 100)]
    row = (
        score_texts(documents(spark, make_document_rows(texts)), lit(True))
        .filter("doc_id = 0")
        .first()
    )
    assert (row.n_tokens, row.n_known, row.train_tokens) == (200_001, 200_001, 200_102)
    assert row.score == pytest.approx(
        ReferenceInterpolatedModel(texts, NgramConfig()).score(texts[0])
    )


def test_all_tokens_are_out_of_vocabulary_without_training_rows(spark):
    rows = score_texts(
        documents(spark, make_document_rows(EDGE_CASE_TEXTS)), lit(False)
    ).collect()
    assert {(row.n_known, row.train_tokens, row.score) for row in rows} == {(0, 0, 0.0)}
    assert score_texts(documents(spark, []), lit(True)).isEmpty()


def test_plan_shuffles_texts_once_without_broadcast(spark, small_dir):
    scores_df = queries.language_model_scores(spark, small_dir)
    scores_df.collect()
    plan = (
        scores_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
    assert (
        plan.count("FileScan") == 1
        and "ReusedExchange" in plan
        and "Broadcast" not in plan
    )
