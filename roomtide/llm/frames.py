"""Helpers for passing documents between Spark and Arrow/NumPy code in batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, octet_length, pmod
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from roomtide.functions.draws import DEFAULT_SEED, random_long
from roomtide.operators.partitioning import broadcast_if_small, repartition_by_keys

SLICE_BYTES = 1 << 20
# Added to each row's text size so that a slice or bucket of empty texts is still bounded.
ROW_OVERHEAD_BYTES = 256

TextMetricsFn = Callable[[pa.StringArray], Mapping[str, Sequence]]


def arrow_schema(schema_ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema_ddl))


def as_matrix(lists: pa.ChunkedArray) -> np.ndarray:
    """Convert one or more equal-length lists to a matrix with one row per list."""
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), -1)


def select_text_columns(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select ``doc_id``, ``text`` and ``extra_cols``, dropping the rest to avoid collisions with internal column names."""
    return docs.select(
        col("doc_id").cast("long"), col("text").cast("string"), *extra_cols
    )


def map_texts(df: DataFrame, metrics_fn: TextMetricsFn, schema_ddl: str) -> DataFrame:
    """Replace ``text`` with the ``schema_ddl`` columns computed by ``metrics_fn`` on about 1 MB of whole texts at a time.

    Null texts are passed as empty strings. This does not trigger a shuffle.
    """
    metrics_schema = arrow_schema(schema_ddl)
    passthrough_schema = df.drop("text").schema

    def compute_metrics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in _slice_batch(batch):
                metrics = metrics_fn(batch_slice["text"].fill_null(""))
                result = batch_slice.drop_columns("text")
                for field in metrics_schema:
                    result = result.append_column(
                        field, pa.array(metrics[field.name], field.type)
                    )
                yield result

    return df.mapInArrow(
        compute_metrics,
        StructType([*passthrough_schema, *StructType.fromDDL(schema_ddl)]),
    )


def text_metrics_struct(
    text: Column, metrics_fn: TextMetricsFn, schema_ddl: str
) -> Column:
    """Return the :func:`map_texts` metrics as one struct column. Filtering on it keeps all other columns in the JVM."""
    schema = arrow_schema(schema_ddl)

    def compute_metrics(texts: pa.Array) -> pa.Array:
        slice_metrics = (
            metrics_fn(batch_slice["text"])
            for batch_slice in _slice_batch(
                pa.record_batch({"text": texts.fill_null("")})
            )
        )
        return pa.concat_arrays(
            [
                pa.record_batch(dict(metrics), schema=schema).to_struct_array()
                for metrics in slice_metrics
            ]
        )

    return arrow_udf(compute_metrics, StructType.fromDDL(schema_ddl))(
        text.cast("string")
    )


def _slice_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    cumulative_bytes = np.cumsum(
        pc.binary_length(batch["text"]).fill_null(0).to_numpy() + ROW_OVERHEAD_BYTES
    )
    starts = np.flatnonzero(np.diff(cumulative_bytes // SLICE_BYTES, prepend=-1))
    for start, stop in pairwise([*starts, len(batch)]):
        yield batch.slice(start, stop - start)


def estimate_row_bytes() -> Column:
    """Estimate a row's size for bucketing as the byte length of ``text`` plus a fixed overhead."""
    return coalesce(octet_length("text"), lit(0)) + ROW_OVERHEAD_BYTES


def assign_buckets(
    df: DataFrame, weight: Column, bucket_weight: int, seed: int = DEFAULT_SEED
) -> tuple[DataFrame, int]:
    """Shuffle rows into hash buckets with a total weight of about ``bucket_weight`` each.

    Return the rows with ``pool`` (bucket id) and ``draw`` (row hash) columns added, and the number of buckets. A row's
    bucket is derived from its content, so it is stable across input partitionings and task retries.
    """
    num_buckets = (df.agg(F.sum(weight)).first()[0] or 0) // bucket_weight + 1
    hashed_df = df.withColumn("draw", random_long(seed, *df.columns))
    return (
        repartition_by_keys(
            hashed_df.withColumn("pool", pmod("draw", lit(num_buckets))), "pool"
        ),
        num_buckets,
    )


def join_to_documents(
    docs: DataFrame, join_keys: Mapping[str, Column], lookup_df: DataFrame, how: str
) -> DataFrame:
    """Null-safe join documents to a narrow, materialized lookup table.

    ``join_keys`` maps lookup column names to expressions on ``docs``. The lookup table is broadcast if it is small
    enough, which avoids shuffling the texts. Otherwise they are shuffled once.
    """
    lookup_df = broadcast_if_small(
        lookup_df.select(*(col(name).alias(name) for name in lookup_df.columns)),
        lookup_df.count(),
    )
    return docs.join(
        lookup_df,
        [key.eqNullSafe(lookup_df[name]) for name, key in join_keys.items()],
        how,
    )
