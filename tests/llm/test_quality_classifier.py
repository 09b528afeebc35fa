import math
from unittest.mock import patch

import numpy as np
import pytest

from roomtide.llm import quality_classifier, queries
from roomtide.llm.boosted_trees import BoostedTrees
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_document_rows,
    generate_text,
    table,
    write_corpus,
)
from tests.support import auc, frame, collect_sorted_rows

# Synthetic documents. Odd IDs are low quality: uppercase text with excessive punctuation.
TEXTS = [
    (
        generate_text(seed, 30 + seed).upper().replace(" ", "!! ")
        if seed % 2
        else generate_text(seed, 30 + seed)
    )
    for seed in range(80)
]
LABELS = [(doc_id, 1 - doc_id % 2) for doc_id in range(80)]


def test_boosted_trees_learn_feature_interaction_and_match_recursive_traversal():
    features = np.random.default_rng(1).normal(size=(4_000, 5))
    labels = ((features[:, 0] > 0.3) ^ (features[:, 3] > -0.5)).astype(float)
    model = BoostedTrees.fit(features[:3_000], labels[:3_000])
    assert ((model.predict(features[3_000:]) > 0.5) == labels[3_000:]).mean() > 0.97

    def traverse(row, tree, node=0):
        if node >= model.features.shape[1]:
            return model.leaves[tree, node - model.features.shape[1]]
        return traverse(
            row,
            tree,
            2 * node
            + (
                2
                if row[model.features[tree, node]] > model.thresholds[tree, node]
                else 1
            ),
        )

    margins = [
        model.base + sum(traverse(row, tree) for tree in range(len(model.leaves)))
        for row in features[:50]
    ]
    assert model.predict(features[:50]) == pytest.approx(
        [1 / (1 + math.exp(-margin)) for margin in margins]
    )


def test_holdout_accuracy_and_auc_exceed_thresholds(spark, medium_dir):
    scores_df = queries.quality_scores(spark, medium_dir)
    assert scores_df.dtypes == [
        ("doc_id", "bigint"),
        ("held_out", "boolean"),
        ("score", "double"),
        ("predicted", "int"),
    ]
    holdout = frame(
        scores_df.filter("held_out").join(
            queries.read_table(spark, medium_dir, "labels"), "doc_id"
        )
    )
    assert (holdout.predicted == holdout.quality).mean() > 0.95 and auc(
        holdout.score, holdout.quality
    ) > 0.98


def test_holdout_labels_do_not_affect_scores(spark, tmp_path_factory):
    def compute_scores(labels):
        data_dir = write_corpus(
            tmp_path_factory.mktemp("labels"),
            documents=make_document_rows(TEXTS),
            labels=labels,
        )
        return collect_sorted_rows(queries.quality_scores(spark, data_dir))

    baseline = compute_scores(LABELS)
    holdout_ids = {doc_id for doc_id, is_held_out, *_ in baseline if is_held_out}
    assert (
        holdout_ids
        and compute_scores(
            [(doc_id, label ^ (doc_id in holdout_ids)) for doc_id, label in LABELS]
        )
        == baseline
    )


def test_training_sample_size_is_capped(spark):
    with patch.object(BoostedTrees, "fit") as mock_fit:
        quality_classifier.fit(
            documents(spark, make_document_rows(TEXTS) * 2),
            table(spark, "labels", LABELS * 2),
            25,
        )
    assert (
        len(np.unique(mock_fit.call_args.args[0], axis=0))
        == len(mock_fit.call_args.args[1])
        == 25
    )


def test_scores_and_filters_edge_case_rows(spark):
    labels_df = table(
        spark, "labels", [*LABELS, (0, 0), (2, None), (None, 1), (4, 7), (999, 0)]
    )
    model = quality_classifier.fit(
        documents(spark, make_document_rows(TEXTS)), labels_df
    )
    scores = dict(
        quality_classifier.score(
            documents(spark, make_document_rows(EDGE_CASE_TEXTS)), model
        ).collect()
    )
    assert (
        len(scores) == len(EDGE_CASE_TEXTS)
        and scores[0] == scores[1]
        and all(0 < score < 1 for score in scores.values())
    )

    expected_rows = [
        (None, TEXTS[6], None),
        (5, TEXTS[2], "a"),
        (5, TEXTS[2], "a"),
        (6, generate_text(1, 200_000), "a"),
    ]
    docs_df = documents(
        spark, [*expected_rows, (None, TEXTS[1], None), (5, TEXTS[3], "a")]
    )
    assert collect_sorted_rows(
        quality_classifier.drop_low_quality(docs_df, model)
    ) == collect_sorted_rows(documents(spark, expected_rows))


def test_model_fitted_without_labels_keeps_all_documents(spark):
    model = quality_classifier.fit(documents(spark, []), table(spark, "labels", []))
    assert quality_classifier.score(documents(spark, []), model).isEmpty()
    assert quality_classifier.drop_low_quality(
        documents(spark, make_document_rows(EDGE_CASE_TEXTS)), model
    ).count() == len(EDGE_CASE_TEXTS)
