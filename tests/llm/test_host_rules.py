from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from roomtide.llm.host_rules import (
    BetaPrior,
    extract_domain,
    drop_rejected,
    evaluate_quality_rules,
)
from roomtide.llm.text_statistics import TextStatistics
from roomtide.session import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_document_rows,
    generate_text,
    split_words,
)
from tests.support import collect_sorted_rows

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def measures_of(text):
    words = split_words(text)
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(["a ", "a a a a ", "é#", "\n", "\v", "\x1c", "😀\r"])
        ).map("".join),
        min_size=1,
    )
)
def test_text_metrics_match_reference_implementation(texts):
    statistics = TextStatistics(pa.array(texts))
    assert list(zip(*(getattr(statistics, name) for name in METRIC_COLUMNS))) == list(
        map(measures_of, texts)
    )
    assert all(np.isfinite(values).all() for values in statistics.features().values())


def test_metrics_cover_edge_case_and_long_texts_without_truncation(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 200_000) + " " + generate_text(1, 50),
        *EDGE_CASE_TEXTS,
    ]
    metrics_df = evaluate_quality_rules(
        documents(spark, make_document_rows(texts)).coalesce(1)
    ).documents.select("doc_id", *METRIC_COLUMNS)
    assert sorted(map(tuple, metrics_df.collect())) == [
        (doc_id, *measures_of(text)) for doc_id, text in enumerate(texts)
    ]


def test_smoothed_failure_rate_drops_spam_host_but_keeps_small_host(spark):
    def make_host_pages(name, num_good, num_bad):
        return [(generate_text(seed, 40), name) for seed in range(num_good)] + [
            ("buy now", name)
        ] * num_bad

    pages = [page for i in range(30) for page in make_host_pages(f"usual{i}", 18, 2)]
    pages += (
        make_host_pages("spam", 5, 45)
        + make_host_pages("small", 1, 2)
        + make_host_pages(None, 1, 40)
    )
    docs_df = documents(spark, [(doc_id, *page) for doc_id, page in enumerate(pages)])

    result = evaluate_quality_rules(docs_df)
    hosts = {row.host: row for row in result.hosts.collect()}
    prior = result.prior
    assert [name for name, row in hosts.items() if not row.host_kept] == [
        "spam"
    ] and None not in hosts
    assert hosts["spam"].too_short == 45
    assert hosts["small"].host_rate == pytest.approx(
        (2 + prior.mean * prior.strength) / (3 + prior.strength)
    )
    retained_counts = Counter(row.source for row in drop_rejected(docs_df).collect())
    assert (
        retained_counts["usual0"],
        retained_counts["spam"],
        retained_counts["small"],
        retained_counts[None],
    ) == (18, 0, 1, 1)


def test_beta_prior_fit_recovers_true_parameters(spark):
    rng = np.random.default_rng(3)
    doc_counts = rng.integers(1, 200, 4_000)
    host_rows = zip(
        doc_counts.tolist(),
        rng.binomial(doc_counts, rng.beta(4, 16, len(doc_counts))).tolist(),
    )
    prior = BetaPrior.fit(
        create_small_dataframe(spark, host_rows, "documents long, failed long")
    )
    assert (prior.mean, prior.strength) == pytest.approx((0.2, 20), rel=0.1)


def test_keeps_rows_at_thresholds_with_all_columns_despite_duplicate_or_null_ids(spark):
    def make_text_with_repeats(num_filler_words):
        return " ".join(
            [
                generate_text(1, 15),
                *(f"word{i}" for i in range(num_filler_words)),
                generate_text(1, 15),
            ]
        )

    valid_rows = [
        (1, generate_text(1, 20), "a"),
        (1, generate_text(1, 20), "a"),
        (None, generate_text(2, 30), None),
        (2, make_text_with_repeats(70), "a"),
    ]
    rejected_rows = [
        (1, generate_text(1, 19), "a"),
        (None, None, None),
        (3, make_text_with_repeats(69), "a"),
    ]
    assert collect_sorted_rows(
        drop_rejected(documents(spark, valid_rows + rejected_rows))
    ) == collect_sorted_rows(documents(spark, valid_rows))


def test_empty_input_returns_empty_result(spark):
    assert drop_rejected(documents(spark, [])).isEmpty()


def test_extracts_domain_from_url(spark):
    urls_df = create_small_dataframe(
        spark,
        [("https://WWW.Rooms.example:8080/a?b",), ("not a url",), (None,)],
        "url string",
    )
    assert [row[0] for row in urls_df.select(extract_domain("url")).collect()] == [
        "rooms.example",
        None,
        None,
    ]
