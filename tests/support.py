"""Helpers for building small input tables and comparing results."""

from __future__ import annotations

import importlib
import math
import random
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_schema
from pyspark.sql.types import StructType

from roomtide import plans
from roomtide.session import build_session, create_small_dataframe
from roomtide.sources.folders import HadoopDirectory
from roomtide.sources.tables import SCHEMAS

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
QUERIES = plans.get_all_queries()
# Limit JIT compilation: the tests run thousands of tiny stages whose generated code is not worth optimising.
FAST_JVM_OPTIONS = (
    "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
)


def start_session(base_dir: Path) -> SparkSession:
    """Start a Spark session in a time zone with DST to expose any time zone dependence."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Europe/Berlin",
            "spark.checkpoint.dir": str(base_dir / "shared"),
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.driver.memory": "8g",
            "spark.driver.extraJavaOptions": FAST_JVM_OPTIONS,
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


def get_reference_sql(query_name: str) -> str | None:
    """Return the reference SQL for a built-in query, or None if it has none."""
    return getattr(
        importlib.import_module(f"{QUERIES[query_name].__module__}_sql"),
        query_name.upper(),
        None,
    )


def at(text: str) -> datetime:
    return datetime.fromisoformat(text)


def make_reading(
    time: datetime | str | None,
    device: str | None,
    value: int | None = 1,
    received=None,
) -> tuple:
    """A row of ``device_activations``, by default received the moment it happened."""
    time, received = (
        at(timestamp) if isinstance(timestamp, str) else timestamp
        for timestamp in (time, received)
    )
    return time, device, value, received or time or at("2016-07-01")


def table(spark: SparkSession, table_name: str, rows: Iterable[tuple]) -> DataFrame:
    return create_small_dataframe(spark, rows, SCHEMAS[table_name])


def readings(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return table(spark, "device_activations", [make_reading(*row) for row in rows])


def shuffle_readings(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Return the same readings with a different row order and partitioning."""
    return readings(spark, random.Random(5).sample(rows, len(rows))).repartition(7)


def write_parquet(path: Path, table_name: str, rows: Iterable[tuple]) -> None:
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )


def write_tables(data_dir: Path, **tables: Iterable[tuple]) -> str:
    """Write all input tables to ``data_dir`` and return its path. Omitted tables are written empty."""
    for name in SCHEMAS:
        write_parquet(data_dir / f"{name}.parquet", name, tables.get(name, ()))
    return str(data_dir)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(sql))


def run_sql_to_pandas(data_dir: str, sql: str) -> pd.DataFrame:
    return run_sql(data_dir, sql).to_pandas()


def frame(rows: DataFrame) -> pd.DataFrame:
    return rows.toArrow().to_pandas()


def collect_sorted_rows(rows: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as tuples, in a sort order that is robust to floating-point error."""
    arrow_table = rows.toArrow() if isinstance(rows, DataFrame) else rows
    return sorted(
        zip(*(column.to_pylist() for column in arrow_table.columns)), key=_sort_key
    )


def assert_same_rows(actual: DataFrame, expected: DataFrame | pa.Table) -> None:
    """Assert that column names, types and rows match, comparing floats to nine significant digits."""
    if isinstance(expected, DataFrame):
        assert actual.dtypes == expected.dtypes
    else:
        assert actual.dtypes == [
            (f.name, from_arrow_type(f.type, True).simpleString())
            for f in expected.schema
        ]
    actual_rows = collect_sorted_rows(actual)
    expected_rows = collect_sorted_rows(expected)
    mismatches = [
        (row, other)
        for row, other in zip(actual_rows, expected_rows)
        if row != other and not _is_close(row, other)
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} of {len(actual_rows)} and {len(expected_rows)} rows differ, first {mismatches[0]}"
    assert len(actual_rows) == len(expected_rows)


def read_lines(directory: str) -> list[str]:
    """Read the lines of all part files in a directory, in file name order."""
    return [
        line
        for file in sorted(Path(directory).glob("part-*"))
        for line in file.read_text("utf-8").splitlines()
    ]


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


@contextmanager
def stopping_before_commit(number: int) -> Iterator[None]:
    """Inject and expect a failure at the enclosed job's n-th commit, when files are written but not yet committed."""
    commit_counter = count(1)
    original_create_text = HadoopDirectory.create_text

    def create_text_or_fail(directory: HadoopDirectory, name: str, text: str) -> None:
        if next(commit_counter) == number:
            raise RuntimeError("stopped by the test")
        original_create_text(directory, name, text)

    with patch.object(
        HadoopDirectory, "create_text", create_text_or_fail
    ), pytest.raises(Exception, match="stopped by the test"):
        yield


def auc(scores: pd.Series, labels: pd.Series) -> float:
    """Compute ROC AUC using the rank-sum formula."""
    positives = labels.sum()
    negatives = (1 - labels).sum()
    return (scores.rank()[labels == 1].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def squared_error(predictions: pd.Series, targets: pd.Series) -> float:
    return ((predictions - targets) ** 2).mean()


def _sort_key(row: tuple) -> tuple:
    exact_keys = [
        (value is None, str(value))
        for value in row
        if not isinstance(value, float | list)
    ]
    return exact_keys, [round(value, 7) for value in row if isinstance(value, float)]


def _is_close(value, other) -> bool:
    if isinstance(value, tuple | list) and isinstance(other, tuple | list):
        return len(value) == len(other) and all(map(_is_close, value, other))
    if isinstance(value, float) and isinstance(other, float):
        return math.isclose(value, other, rel_tol=1e-9, abs_tol=1e-12)
    return value == other
