import random
from itertools import combinations
from unittest.mock import patch

import pytest

from roomtide.llm import minhash_dedup, queries
from roomtide.llm.linking import find_connected_components
from roomtide.llm.minhash_dedup import drop_near_duplicates, find_near_duplicates
from roomtide.llm.signatures import MinHashConfig
from roomtide.session import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    make_document_rows,
    generate_text,
    smallest_reached,
    split_words,
)
from tests.support import collect_sorted_rows


def brute_force_dedup(rows):
    shingle_sets = []
    for doc_id, text, *_ in rows:
        words = split_words(text, lower=True)
        shingle_sets.append(
            (
                doc_id,
                {
                    " ".join(words[start : start + 5])
                    for start in range(max(len(words) - 4, bool(words)))
                },
            )
        )
    edges = [
        (left_id, right_id)
        for (left_id, a), (right_id, b) in combinations(shingle_sets, 2)
        if (overlap := len(a & b)) and 100 * overlap >= 75 * (len(a) + len(b) - overlap)
    ]
    roots = smallest_reached(edges)
    return sorted(
        (
            doc_id,
            len(shingles),
            roots.get(doc_id, doc_id),
            roots.get(doc_id, doc_id) == doc_id,
        )
        for doc_id, shingles in shingle_sets
    )


def make_near_duplicate_corpus():
    """Build a loose cluster, a transitive chain, documents sharing a passage, and pairs at the Jaccard threshold."""
    texts = [
        replace_random_words(generate_text(1, 150), seed, 1 + seed % 7)
        for seed in range(150)
    ]
    texts += [
        " ".join(generate_text(2, 600).split()[start : start + 100])
        for start in range(0, 500, 10)
    ]
    texts += [
        f"{generate_text(3, 60)} {generate_text(100 + seed, seed % 40)}"
        for seed in range(80)
    ]
    for seed in range(200, 240):
        words = generate_text(seed, 104).split()
        texts += [" ".join(words), " ".join(words[: 79 - seed % 2])]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "two words",
        "ÄÖ",
        "äö",
        *[generate_text(4, 30).upper()] * 40,
        generate_text(4, 30),
    ]
    return make_document_rows(random.Random(0).sample(texts, len(texts)))


def test_matches_brute_force_on_sample_data(spark, medium_dir):
    expected = brute_force_dedup(
        queries.read_table(spark, medium_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert (
        sorted(
            map(tuple, queries.near_duplicate_documents(spark, medium_dir).collect())
        )
        == expected
    )


@pytest.mark.parametrize("block_documents", [1_500, 12])
def test_clusters_chains_and_threshold_pairs_match_brute_force_for_any_block_size(
    spark, block_documents
):
    rows = make_near_duplicate_corpus()
    result_df = find_near_duplicates(
        documents(spark, rows), MinHashConfig(block_documents=block_documents)
    )
    assert sorted(map(tuple, result_df.collect())) == brute_force_dedup(rows)


def test_dense_cluster_is_connected_without_comparing_blocks(spark):
    rows = make_document_rows(
        replace_random_words(generate_text(1, 300), seed, 1) for seed in range(600)
    )
    with patch.object(
        minhash_dedup, "_confirmed_links", wraps=minhash_dedup._confirmed_links
    ) as confirm_spy:
        result_df = find_near_duplicates(
            documents(spark, rows), MinHashConfig(block_documents=30)
        )
    assert result_df.filter("component_id = 0").count() == len(rows)
    assert confirm_spy.call_count == 2 and confirm_spy.call_args.args[0].isEmpty()


def test_keeps_one_row_per_component_with_all_columns(spark):
    long_text = generate_text(5, 200_000)
    retained_rows = [
        (1, long_text, "a"),
        (3, generate_text(6, 50), "a"),
        (3, generate_text(7, 50), "a"),
        (None, long_text, None),
        (5, None, "a"),
        (6, "", "a"),
    ]
    duplicate_rows = [
        (2, replace_random_words(long_text, 1, 500), "b"),
        (3, generate_text(6, 50), "b"),
        (4, generate_text(7, 50), "a"),
        (5, None, "a"),
    ]
    assert collect_sorted_rows(
        drop_near_duplicates(documents(spark, retained_rows + duplicate_rows))
    ) == collect_sorted_rows(documents(spark, retained_rows))


def test_empty_input_returns_empty_result(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()


def test_min_matches_is_derived_from_false_negative_rate():
    assert (
        MinHashConfig().min_matches == 30
        and MinHashConfig(min_percent=100).min_matches == 64
    )
    with pytest.raises(ValueError, match="too few"):
        MinHashConfig(coordinates=4)


def test_connected_components_are_independent_of_edges_per_task(spark):
    rng = random.Random(8)
    edges = [(rng.randrange(-100, 200), rng.randrange(-100, 200)) for _ in range(220)]
    expected = {
        node: root for node, root in smallest_reached(edges).items() if node != root
    }
    for edges_per_task in (40, 1_000):
        assert (
            dict(
                find_connected_components(
                    create_small_dataframe(spark, edges, "node long, root long"),
                    edges_per_task,
                ).collect()
            )
            == expected
        )
