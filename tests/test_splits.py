import math

import pytest

from roomtide.operators import splits
from roomtide.operators.splits import Split, train_test_split
from roomtide.plans.shared_sql import MODELLING_CTE
from tests.support import (
    QUERIES,
    assert_same_rows,
    frame,
    collect_sorted_rows,
    run_sql,
    run_sql_to_pandas,
)

SPLIT_MEMBERS_SQL = f"""
WITH {MODELLING_CTE}
SELECT split_name, m.* FROM modelling m JOIN split_configs s
  ON hour_slot >= coalesce(start_hour, 0) AND coalesce(hour_slot <= end_hour, true)
 AND (s.devices IS NULL OR list_contains(s.devices, device)) AND coalesce(type = row_type, true)
"""


@pytest.fixture
def grid(spark):
    return spark.range(30_000).selectExpr(
        "concat('device_', id % 30) AS device", "id div 30 AS hour_slot"
    )


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir", "empty_dir"])
def test_splits_have_expected_rows_and_exact_holdout_size(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    result_df = QUERIES["named_splits"](spark, data_dir)
    assert_same_rows(
        result_df.drop("is_test"),
        run_sql(data_dir, SPLIT_MEMBERS_SQL).select(result_df.columns[:-1]),
    )

    test_fractions = (
        run_sql_to_pandas(data_dir, "FROM split_configs")
        .set_index("split_name")
        .test_perc
    )
    for name, group in frame(result_df).groupby("split_name"):
        assert group.is_test.sum() == (
            math.ceil(test_fractions[name] * len(group))
            if 0 <= test_fractions[name] <= 1
            else 0
        )


def test_holdout_is_uniform_and_independent_of_partitioning(grid):
    split_configs = [Split("fifth", 0.2)]
    holdout_rows = collect_sorted_rows(
        train_test_split(grid, split_configs).where("is_test")
    )
    assert holdout_rows == collect_sorted_rows(
        train_test_split(grid.repartition(11), split_configs).where("is_test")
    )
    assert holdout_rows != collect_sorted_rows(
        train_test_split(grid, split_configs, seed=7).where("is_test")
    )
    assert all(
        150 < sum(row[0] == f"device_{k}" for row in holdout_rows) < 250
        for k in range(30)
    )


def test_holdout_is_unchanged_when_threshold_search_takes_multiple_passes(
    grid, monkeypatch
):
    split_configs = [Split("third", 1 / 3), Split("few", 0.5, start_hour=998)]
    expected = collect_sorted_rows(
        train_test_split(grid, split_configs).where("is_test")
    )
    monkeypatch.setattr(splits, "BITS_PER_PASS", 4)
    monkeypatch.setattr(splits, "MAX_CANDIDATES", 3)
    assert (
        collect_sorted_rows(train_test_split(grid, split_configs).where("is_test"))
        == expected
    )
    assert len(expected) == 10_000 + 30
