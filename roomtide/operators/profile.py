"""Data profiling helpers: table shape, column statistics, value counts and row samples."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, asc_nulls_last, col, desc, inline, lit, struct

from roomtide.functions.draws import DEFAULT_SEED, random_long
from roomtide.operators.ranking import top_n_rows, with_row_number


def table_shape(df: DataFrame) -> DataFrame:
    return df.agg(
        F.count("*").alias("total_rows"), lit(len(df.columns)).alias("total_columns")
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's position, data type and non-null count, plus the table shape, in a single scan."""
    column_stats = [
        struct(
            lit(name).alias("column_name"),
            lit(position).alias("column_no"),
            lit(data_type).alias("data_type"),
            F.count(df[name]).alias("non_null"),
            F.count("*").alias("total_rows"),
            lit(len(df.columns)).alias("total_columns"),
        )
        for position, (name, data_type) in enumerate(df.dtypes, start=1)
    ]
    return df.agg(array(*column_stats).alias("columns")).select(inline("columns"))


def value_counts(df: DataFrame, column: str, count_col: str = "readings") -> DataFrame:
    """Count each non-null value of ``column``. ``place`` ranks the values by descending count, then ascending value."""
    counts_df = (
        df.filter(col(column).isNotNull())
        .groupBy(column)
        .agg(F.count("*").alias(count_col))
    )
    ranked_df = with_row_number(counts_df, [], [desc(count_col), column], "place")
    return ranked_df.withColumn("place", col("place").cast("int"))


def preview(df: DataFrame, order_by: Sequence[str], count: int = 5) -> DataFrame:
    """Return the first ``count`` rows sorted by ``order_by`` with nulls last, numbered in ``place``."""
    return top_n_rows(df, [asc_nulls_last(name) for name in order_by], count, "place")


def sample(
    df: DataFrame, keys: Sequence[str], count: int = 10, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample exactly ``count`` rows without replacement, numbered in ``draw_no``. ``keys`` must be a unique key."""
    return top_n_rows(df, [random_long(seed, *keys), *keys], count, "draw_no")
