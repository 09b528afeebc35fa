"""Distributed corpus-wide counts of 64-bit keys, joined back to the document pools that contain them.

Each pool pre-aggregates its keys and sends them, compressed, to range-partitioned shards. A shard sums the counts and
responds to each pool in request order, so responses can omit the keys. Even a hot key costs only one entry per pool,
and there are as many shards as pools, so task size does not grow with the corpus and nothing is broadcast.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from roomtide.llm.frames import arrow_schema
from roomtide.operators.partitioning import repartition_by_keys

COUNT_REQUEST_SCHEMA = "shard long, asker long, keys binary, counts binary"
COUNT_RESPONSE_SCHEMA = "shard long, asker long, totals binary"


def with_corpus_counts(
    pooled_df: DataFrame,
    num_pools: int,
    count_keys: Callable[[pa.Table], tuple[np.ndarray, np.ndarray]],
    finalize: Callable[[pa.Table, np.ndarray], pa.Table],
    output_schema: str,
) -> DataFrame:
    """Call ``finalize`` with each pool and the corpus-wide totals of its keys.

    ``count_keys`` must return a pool's distinct keys, sorted ascending and uniformly distributed over 64 bits, and
    their counts within the pool. The totals are passed in the same order as those keys.
    """
    request_schema = arrow_schema(COUNT_REQUEST_SCHEMA)
    response_schema = arrow_schema(COUNT_RESPONSE_SCHEMA)

    def build_requests(pool: pa.Table) -> pa.Table:
        keys, counts = count_keys(pool)
        shards, starts = np.unique(
            (keys >> 32) * np.uint64(num_pools) >> 32, return_index=True
        )
        shard_slices = list(map(slice, starts, [*starts[1:], None]))
        requests = {
            "shard": shards.astype(np.int64),
            "asker": [pool["pool"][0].as_py()] * len(shards),
            "keys": [
                _compress_ints(np.diff(keys[shard_slice], prepend=np.uint64(0)))
                for shard_slice in shard_slices
            ],
            "counts": [
                _compress_ints(counts[shard_slice]) for shard_slice in shard_slices
            ],
        }
        return pa.table(requests, request_schema)

    def aggregate_counts(requests: pa.Table) -> pa.Table:
        keys = [
            np.cumsum(_decompress_ints(deltas))
            for deltas in requests["keys"].to_pylist()
        ]
        counts = np.concatenate(
            [
                _decompress_ints(compressed)
                for compressed in requests["counts"].to_pylist()
            ]
        )
        key_ids = np.unique(np.concatenate(keys), return_inverse=True)[1]
        totals = np.split(
            np.bincount(key_ids, counts)[key_ids],
            np.cumsum([len(pool_keys) for pool_keys in keys])[:-1],
        )
        return pa.table(
            [
                requests["shard"],
                requests["asker"],
                [_compress_ints(part) for part in totals],
            ],
            schema=response_schema,
        )

    def finalize_pool(pool: pa.Table, responses: pa.Table) -> pa.Table:
        totals = [
            _decompress_ints(compressed)
            for compressed in responses.sort_by("shard")["totals"].to_pylist()
        ]
        return finalize(pool, np.concatenate(totals).astype(np.int64))

    requests_df = pooled_df.groupBy("pool").applyInArrow(
        build_requests, COUNT_REQUEST_SCHEMA
    )
    responses_df = (
        repartition_by_keys(requests_df, "shard")
        .groupBy("shard")
        .applyInArrow(aggregate_counts, COUNT_RESPONSE_SCHEMA)
    )
    return (
        pooled_df.groupBy("pool")
        .cogroup(repartition_by_keys(responses_df, "asker").groupBy("asker"))
        .applyInArrow(finalize_pool, output_schema)
    )


def _compress_ints(values: np.ndarray) -> bytes:
    """Byte-shuffle and compress integers. Grouping by byte position makes their leading zeros nearly free."""
    return zstandard.compress(
        values.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes(), 1
    )


def _decompress_ints(compressed: bytes) -> np.ndarray:
    return (
        np.frombuffer(zstandard.decompress(compressed), np.uint8)
        .reshape(8, -1)
        .T.copy()
        .view("<u8")
        .ravel()
    )
