"""A boosted-tree quality classifier that uses only document-level text statistics as features."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col

from roomtide.functions.draws import DEFAULT_SEED, random_long
from roomtide.llm.boosted_trees import BoostedTrees, BoostingConfig
from roomtide.llm.frames import (
    TextMetricsFn,
    as_matrix,
    join_to_documents,
    map_texts,
    text_metrics_struct,
    select_text_columns,
)
from roomtide.llm.text_statistics import TextStatistics
from roomtide.sources.workspace import materialize

MAX_LABELLED_ROWS = 50_000
MIN_SCORE = 0.5


def fit(
    docs: DataFrame,
    labels: DataFrame,
    max_labelled_rows: int = MAX_LABELLED_ROWS,
    config: BoostingConfig = BoostingConfig(),
    seed: int = DEFAULT_SEED,
) -> BoostedTrees:
    """Train on ``labels.quality`` for at most ``max_labelled_rows`` documents, sampled by a seeded hash of the id.

    Labels that are null, are not 0 or 1, or have no matching document are ignored. Multiple labels for one document are
    averaged, and duplicate documents count once. With no labels, the model scores every text 0.5.
    """
    sample_key = random_long(seed, "doc_id")
    valid_labels = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("quality").alias("label"))
    )
    matched_labels = valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    sampled_labels = materialize(
        matched_labels.orderBy(sample_key, "doc_id")
        .limit(max_labelled_rows)
        .toDF("labelled_id", "label")
    )

    texts = select_text_columns(docs)
    labelled = join_to_documents(
        texts, {"labelled_id": texts["doc_id"]}, sampled_labels, "inner"
    ).drop("labelled_id")
    examples = map_texts(
        labelled,
        lambda batch: {"inputs": list(_extract_features(batch))},
        "inputs array<double>",
    ).distinct()
    sample = (
        examples.orderBy(sample_key, "doc_id", "inputs")
        .limit(max_labelled_rows)
        .toArrow()
    )
    features = as_matrix(sample["inputs"]) if len(sample) else np.empty((0, 0))
    return BoostedTrees.fit(features, sample["label"].to_numpy(), config)


def score(docs: DataFrame, model: BoostedTrees, *extra_cols: Column) -> DataFrame:
    """Return ``doc_id``, ``extra_cols`` and ``score``, the probability of good quality, in one pass without a shuffle.

    Every input row is scored, including duplicates and rows with a null id. A null text is scored as an empty string,
    identical texts get the same score, other columns are ignored, and empty input gives an empty result.
    """
    return map_texts(
        select_text_columns(docs, *extra_cols), _make_scorer(model), "score double"
    )


def drop_low_quality(
    docs: DataFrame, model: BoostedTrees, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep the rows that score at least ``min_score``, with all their columns, in one pass without a shuffle."""
    return docs.filter(
        text_metrics_struct(docs["text"], _make_scorer(model), "score double")["score"]
        >= min_score
    )


def _make_scorer(model: BoostedTrees) -> TextMetricsFn:
    return lambda texts: {"score": model.predict(_extract_features(texts))}


def _extract_features(texts: pa.StringArray) -> np.ndarray:
    return np.column_stack(list(TextStatistics(texts).features().values()))
