import random
from collections import Counter

import pytest

from roomtide.llm import queries
from roomtide.llm.mixing import (
    MixConfig,
    allocate_targets,
    mix,
    named_weights,
    plan_mix,
)
from roomtide.session import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_document_rows,
    generate_text,
    shuffle_documents,
    split_words,
)
from tests.support import frame, collect_sorted_rows


def allocate_budget_iteratively(sizes, weights, budget, max_epochs):
    """Allocate the budget by weight, repeatedly capping sources at ``max_epochs`` and redistributing the excess."""
    capped = {}
    while True:
        uncapped_weights = {
            name: weight for name, weight in weights.items() if name not in capped
        }
        shares = {
            name: (budget - sum(capped.values()))
            * weight
            / sum(uncapped_weights.values())
            for name, weight in uncapped_weights.items()
        }
        newly_capped = {
            name: max_epochs * sizes[name]
            for name in uncapped_weights
            if shares[name] > max_epochs * sizes[name]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped


@pytest.mark.parametrize("budget_share", [0.1, 1.5, 1.99, 3.0])
def test_targets_match_iterative_allocation(spark, budget_share):
    rng = random.Random(3)
    sizes = {f"s{i}": int(rng.paretovariate(0.8) * 50) * bool(i) for i in range(40)}
    weights = {name: float(rng.randint(1, 5)) for name in sizes}
    rows = [(name, sizes[name], weights[name]) for name in sizes]
    targets_df = allocate_targets(
        create_small_dataframe(
            spark, rows, "source string, source_size long, weight double"
        ),
        budget_share,
        2,
    )
    expected = allocate_budget_iteratively(
        sizes, weights, budget_share * sum(sizes.values()), 2
    )
    assert dict(targets_df.select("source", "target").collect()) == pytest.approx(
        expected
    )


def test_each_source_is_within_tolerance_of_target_on_sample_data(spark, medium_dir):
    plan_pdf = frame(queries.source_mix(spark, medium_dir))
    sources_pdf = plan_pdf.groupby("source").agg(
        size=("size", "sum"), target=("target", "max"), taken=("taken", "sum")
    )
    weights = {
        name: (3, 1, 2)[i % 3] for i, name in enumerate(sorted(sources_pdf.index))
    }
    assert dict(sources_pdf.target) == pytest.approx(
        allocate_budget_iteratively(
            sources_pdf["size"], weights, 1.5 * plan_pdf["size"].sum(), 2
        )
    )
    assert list(sources_pdf.taken) == pytest.approx(list(sources_pdf.target), rel=0.01)
    assert plan_pdf.copies.between(0, 2).all()


def test_large_source_sampling_is_uniform_and_deterministic_per_seed(spark):
    rows = make_document_rows("word " * (1 + doc_id % 100) for doc_id in range(6_000))
    config = MixConfig(named_weights({"web": 1}), budget_share=1.3)
    plan_df = plan_mix(documents(spark, rows), config)
    plan_pdf = frame(plan_df)
    assert (plan_pdf["size"] * plan_pdf.copies).sum() == pytest.approx(
        1.3 * plan_pdf["size"].sum(), rel=1e-4
    )
    assert list(
        plan_pdf.groupby(plan_pdf["size"] // 34).copies.mean()
    ) == pytest.approx([1.3] * 3, abs=0.04)
    assert collect_sorted_rows(
        plan_mix(shuffle_documents(spark, rows), config)
    ) == collect_sorted_rows(plan_df)
    assert collect_sorted_rows(
        plan_mix(documents(spark, rows), MixConfig(config.weigh, 1.3, seed=7))
    ) != collect_sorted_rows(plan_df)


def test_mix_replicates_edge_case_rows_according_to_plan(spark):
    rows = (
        make_document_rows(EDGE_CASE_TEXTS, "b")
        + make_document_rows([generate_text(1, 200_000), "a b c"], None, 20)
        + make_document_rows([None], "silent", 30)
    )
    rows += [
        (None, "no id", "é"),
        (40, "same id", "Z"),
        (40, "same id", "Z"),
        (40, "but other words", "Z"),
    ]
    docs_df = documents(spark, rows)
    plan = plan_mix(docs_df, queries.MIX_CONFIG).collect()
    assert Counter((row.doc_id, row.size) for row in plan) == Counter(
        (row[0], len(split_words(row[1]))) for row in rows
    )
    sizes = {row.source: row.source_size for row in plan}
    weights = {"Z": 3, "b": 1, "silent": 2, "é": 3, None: 1}
    assert {row.source: row.target for row in plan} == pytest.approx(
        allocate_budget_iteratively(sizes, weights, 1.5 * sum(sizes.values()), 2)
    )

    mixed_df = mix(docs_df, queries.MIX_CONFIG)
    assert mixed_df.columns == docs_df.columns
    expected_counts = Counter(
        (row.doc_id, row.size) for row in plan for _ in range(row.copies)
    )
    assert (
        Counter((row.doc_id, len(split_words(row.text))) for row in mixed_df.collect())
        == expected_counts
    )


def test_unweighted_sources_and_empty_input_produce_no_rows(spark):
    docs_df = documents(
        spark, [(1, "a b", "wanted"), (2, "c d", "other"), (3, "e f", None)]
    )
    assert [
        row.doc_id
        for row in mix(docs_df, MixConfig(named_weights({"wanted": 1}))).collect()
    ] == [1, 1, 1]
    assert mix(documents(spark, []), queries.MIX_CONFIG).isEmpty()
