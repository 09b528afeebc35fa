import pytest

from roomtide.llm import queries, queries_sql
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_document_rows,
    generate_text,
    run_sql,
    write_corpus,
)
from tests.support import assert_same_rows

QUERY_SQL_PAIRS = [
    (queries.host_rule_verdicts, queries_sql.TEXT_METRICS),
    (queries.archived_pages, queries_sql.ARCHIVED_PAGES),
    (queries.language_model_scores, queries_sql.UNIGRAM_SCORES),
    (queries.license_notices, queries_sql.EXACT_LICENSE_NOTICES),
]


@pytest.fixture(scope="module")
def odd_dir(spark, tmp_path_factory):
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 9,
        generate_text(1, 9) * 3,
        "CC-BY cc_by MIT\nLicense mit license éapache license",
        "cc by",
    ]
    htmls = [
        None,
        "",
        "x" * 999,
        "x" * 999,
        "é" * 500,
        "é" * 500,
        "é" * 500,
        "a\r\n\r\nb\r\n\r\n",
    ]
    pages = [
        (page_id, None if page_id % 2 else "http://a.example/\r\n\r\n", html)
        for page_id, html in enumerate(htmls)
    ]
    return write_corpus(
        tmp_path_factory.mktemp("odd"), documents=make_document_rows(texts), pages=pages
    )


@pytest.mark.parametrize(
    ("query", "sql"),
    QUERY_SQL_PAIRS,
    ids=[query.__name__ for query, _ in QUERY_SQL_PAIRS],
)
def test_exact_columns_match_reference_sql(spark, small_dir, odd_dir, query, sql):
    for data_dir in (small_dir, odd_dir):
        expected = run_sql(data_dir, sql)
        assert_same_rows(
            query(spark, data_dir).select(*expected.column_names), expected
        )
