"""Check that every query with reference SQL returns the same rows as that SQL does in DuckDB."""

from itertools import batched

import pytest

from roomtide.session import run_concurrently
from tests.support import QUERIES, assert_same_rows, run_sql, get_reference_sql

QUERIES_WITH_SQL = [name for name in QUERIES if get_reference_sql(name)]
STEP_QUERIES = [
    name for name in QUERIES_WITH_SQL if QUERIES[name].__module__.endswith("steps")
]
JOB_QUERIES = [name for name in QUERIES_WITH_SQL if name not in STEP_QUERIES]


def assert_queries_match_sql(spark, cases):
    """Compare each case with its reference SQL, concurrently because planning dominates runtime on small tables."""

    def check_case(case):
        name, data_dir = case
        try:
            assert_same_rows(
                QUERIES[name](spark, data_dir),
                run_sql(data_dir, get_reference_sql(name)),
            )
        except Exception as error:
            error.add_note(f"{name} on {data_dir}")
            raise

    run_concurrently(spark, check_case, cases)


@pytest.mark.parametrize("name", JOB_QUERIES)
def test_query_matches_sql(spark, small_dir, awkward_dir, short_dir, empty_dir, name):
    assert_queries_match_sql(
        spark,
        [
            (name, data_dir)
            for data_dir in (small_dir, awkward_dir, short_dir, empty_dir)
        ],
    )


@pytest.mark.parametrize("names", list(batched(STEP_QUERIES, 4)), ids="-".join)
def test_steps_match_sql(spark, awkward_dir, names):
    assert_queries_match_sql(spark, [(name, awkward_dir) for name in names])
