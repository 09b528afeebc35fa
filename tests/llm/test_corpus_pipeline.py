from collections import Counter

import pytest

import corpus_pipeline
from roomtide.operators import partitioning
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    make_document_rows,
    generate_text,
    write_corpus,
)

CLEAN_DOCS = [
    (doc_id, generate_text(doc_id, 100 + 3 * doc_id), ("a", "b", None)[doc_id % 3])
    for doc_id in range(60)
]
# Synthetic spam: all caps with excessive punctuation.
LOW_QUALITY_DOCS = make_document_rows(
    (generate_text(seed, 150).upper().replace(" ", "!! ") for seed in range(100, 120)),
    None,
    100,
)
DUPLICATE_DOCS = [
    (200, CLEAN_DOCS[0][1], "a"),
    (201, replace_random_words(CLEAN_DOCS[50][1], 1, 2), "b"),
    CLEAN_DOCS[7],
]
ROWS = [
    *CLEAN_DOCS,
    *LOW_QUALITY_DOCS,
    *DUPLICATE_DOCS,
    *make_document_rows(EDGE_CASE_TEXTS, None, 300),
    (None, None, None),
]
LABELS = [(doc_id, 1) for doc_id, *_ in CLEAN_DOCS] + [
    (doc_id, 0) for doc_id, *_ in LOW_QUALITY_DOCS
]


@pytest.mark.parametrize("broadcast_rows", [0, partitioning.MAX_BROADCAST_ROWS])
def test_each_stage_processes_previous_stage_output(
    spark, tmp_path, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(partitioning, "MAX_BROADCAST_ROWS", broadcast_rows)
    data_dir, docs_df, ids_by_stage = (
        write_corpus(tmp_path, labels=LABELS),
        documents(spark, ROWS),
        {},
    )
    input_dtypes = docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        stage(spark, docs_df, data_dir).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        ids_by_stage[name] = Counter(
            row.doc_id
            for row in docs_df.collect()
            if name != "packing" or row.start == 0
        )

    assert ids_by_stage["quality_rules"] == Counter(
        row[0] for row in CLEAN_DOCS + LOW_QUALITY_DOCS + DUPLICATE_DOCS
    )
    assert ids_by_stage["quality_classifier"] == Counter(
        row[0] for row in CLEAN_DOCS + DUPLICATE_DOCS
    )
    assert ids_by_stage["near_dedup"] == Counter(row[0] for row in CLEAN_DOCS)
    assert (
        set(ids_by_stage["source_mixing"].values()) == {1, 2}
        and 80 < ids_by_stage["source_mixing"].total() < 100
    )
    assert ids_by_stage["packing"] == ids_by_stage["source_mixing"]


@pytest.mark.parametrize(
    "stage",
    [corpus_pipeline.apply_quality_rules, corpus_pipeline.apply_quality_classifier],
)
def test_quality_stages_avoid_shuffle_when_rejects_exceed_broadcast_limit(
    spark, tmp_path, monkeypatch, capsys, stage
):
    monkeypatch.setattr(partitioning, "MAX_BROADCAST_ROWS", 3)
    stage(
        spark, documents(spark, ROWS), write_corpus(tmp_path, labels=LABELS)
    ).explain()
    plan = capsys.readouterr().out
    assert " Exchange " not in plan and plan.count("measure_batch") == 1


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    pieces_df = corpus_pipeline.run(spark, write_corpus(tmp_path))
    assert pieces_df.isEmpty() and "sequence_id" in pieces_df.columns
