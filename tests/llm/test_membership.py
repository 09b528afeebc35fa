import pytest
from pyspark.sql.functions import col

from roomtide.llm import membership
from roomtide.operators import partitioning
from roomtide.session import create_small_dataframe
from tests.llm.corpus import with_conflicting_columns
from tests.support import collect_sorted_rows


@pytest.mark.parametrize(
    ("broadcast_rows", "filter_words"), [(1_000, 1), (0, 1_000), (0, 1)]
)
def test_joins_are_exact_with_broadcast_or_any_bloom_filter_size(
    spark, monkeypatch, broadcast_rows, filter_words
):
    monkeypatch.setattr(partitioning, "MAX_BROADCAST_ROWS", broadcast_rows)
    monkeypatch.setattr(membership, "MAX_FILTER_WORDS", filter_words)
    matched_rows = [(i, "a") for i in range(0, 600, 3)] + [
        (0, "a"),
        (None, "a"),
        (1, None),
    ]
    unmatched_rows = [(i, "a") for i in range(1, 600, 3)] + [
        (0, "b"),
        (0, "b"),
        (None, None),
    ]

    def make_wide_df(rows):
        return with_conflicting_columns(
            create_small_dataframe(spark, rows, "word int, bits string")
        )

    df = make_wide_df(matched_rows + unmatched_rows)
    lookup_df = create_small_dataframe(spark, matched_rows, "word long, bits string")
    join_keys = {"word": df["word"], "bits": df["bits"]}
    assert collect_sorted_rows(
        membership.semi_join(df, join_keys, lookup_df)
    ) == collect_sorted_rows(make_wide_df(matched_rows))
    assert collect_sorted_rows(
        membership.anti_join(df, join_keys, lookup_df)
    ) == collect_sorted_rows(make_wide_df(unmatched_rows))


@pytest.mark.parametrize("named", [0, 20_000])
def test_bloom_filter_has_low_false_positive_rate(spark, named):
    df = spark.range(100_000)
    absent_count, candidate_count = (
        split_df.count()
        for split_df in membership.split_by_bloom_filter(
            df, {"id": col("id")}, spark.range(named)
        )
    )
    assert (
        absent_count + candidate_count == 100_000
        and named <= candidate_count <= 1.04 * named
    )
