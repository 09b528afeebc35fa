"""Pack tokenized documents into sequences of nearly equal length using multiway differencing.

The method is from Karmarkar and Karp, "The Differencing Method of Set Partitioning" (1982). Every piece starts as a
set partition with one non-empty window. The two most imbalanced partitions are merged, pairing the fullest windows of
one with the emptiest of the other, until one partition is left. If its fullest window exceeds the capacity, more
windows are needed.

Texts are shuffled once into seeded buckets (pools) of a few hundred windows, which also mixes the sources.
Tokenization runs after that shuffle, so token ids are never shuffled during packing.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    rpad,
    sort_array,
    struct,
)

from roomtide.functions.draws import DEFAULT_SEED
from roomtide.llm.frames import (
    ROW_OVERHEAD_BYTES,
    arrow_schema,
    assign_buckets,
    estimate_row_bytes,
    select_text_columns,
)
from roomtide.llm.tokenizer import ID_BYTES, Encoder, Vocabulary, pack_ids

PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
GOLDEN_RATIO = (1 + math.sqrt(5)) / 2


@dataclass(frozen=True)
class PackingConfig:
    """Packing settings. ``end_id`` ends every document. Documents that fit are split only to meet ``max_padding``."""

    end_id: int
    capacity: int = 2048
    max_padding: float = 0.03
    pool_bytes: int = 2 << 20
    seed: int = DEFAULT_SEED


class DocumentPiece(NamedTuple):
    """A span of ``length`` tokens from offset ``start`` of the document at index ``document`` in its bucket."""

    document: int
    start: int
    length: int


def pack_documents(
    docs: DataFrame, vocabulary: Vocabulary, config: PackingConfig
) -> DataFrame:
    """Return one row per piece, with its offsets in its document and sequence and its ``ids`` as little-endian uint32.

    Each token belongs to exactly one piece, and sequences are filled contiguously from offset 0. Sequence ids are
    unique but not consecutive. A null or empty text yields only the end token, and a long text fills whole sequences
    first. Duplicate rows and rows with a null id are each packed in full, other columns are ignored, and empty input
    gives no pieces. The result depends only on the rows and the seed; the seeded order breaks ties in length.
    """
    schema = arrow_schema(PIECES_SCHEMA)
    bucketed, _ = assign_buckets(
        select_text_columns(docs), estimate_row_bytes(), config.pool_bytes, config.seed
    )

    def pack_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary)
        end_token = pack_ids([config.end_id])
        sequence_id = 0
        for bucket, doc_ids, texts in _iter_buckets(batches, 2 * config.pool_bytes):
            sequence_id = max(sequence_id, bucket << 32)
            encoded = [encoder.encode(text) + end_token for text in texts]
            lengths = [len(ids) // ID_BYTES for ids in encoded]
            rows = []
            for window in pack_windows(lengths, config.capacity, config.max_padding):
                offset = 0
                for doc_index, start, length in window:
                    ids = encoded[doc_index][
                        start * ID_BYTES : (start + length) * ID_BYTES
                    ]
                    rows.append(
                        (
                            doc_ids[doc_index],
                            start,
                            length,
                            lengths[doc_index],
                            sequence_id,
                            offset,
                            ids,
                        )
                    )
                    offset += length
                sequence_id += 1
            yield pa.record_batch(list(map(list, zip(*rows))), schema=schema)

    return bucketed.sortWithinPartitions("pool", "draw", "doc_id").mapInArrow(
        pack_buckets, PIECES_SCHEMA
    )


def build_sequences(pieces: DataFrame, capacity: int, pad_id: int) -> DataFrame:
    """Return one row per sequence, with its ``ids`` padded to ``capacity`` and the ``lengths`` of its pieces."""
    grouped = pieces.groupBy("sequence_id").agg(
        sort_array(collect_list(struct("offset", "length", "ids"))).alias("parts")
    )
    ids = aggregate("parts.ids", lit(b""), lambda acc, part: concat(acc, part))
    padded = rpad(ids, capacity * ID_BYTES, lit(pack_ids([pad_id])))
    return grouped.select(
        "sequence_id", padded.alias("ids"), col("parts.length").alias("lengths")
    )


def pack_windows(
    lengths: Sequence[int], capacity: int, max_padding: float
) -> list[list[DocumentPiece]]:
    """Pack documents of the given lengths into windows of at most ``capacity`` tokens."""
    pieces = [
        DocumentPiece(doc_index, start, min(capacity, length - start))
        for doc_index, length in enumerate(lengths)
        for start in range(0, length, capacity)
    ]
    full_windows = [[piece] for piece in pieces if piece.length == capacity]
    short_pieces = [piece for piece in pieces if piece.length < capacity]
    min_windows = math.ceil(sum(lengths) / capacity) - len(full_windows)
    max_windows = max(
        min_windows + 1,
        math.floor(sum(lengths) / capacity / (1 - max_padding)) - len(full_windows),
    )
    num_windows = min_windows
    while short_pieces:
        windows = partition_by_differencing(short_pieces, num_windows)
        overflow = windows[-1][0] - capacity
        if overflow <= 0:
            return full_windows + [sorted(window) for _, window in windows]
        if num_windows < max_windows:
            num_windows = min(
                max_windows,
                num_windows + math.ceil(num_windows * overflow / capacity / 2),
            )
        else:
            short_pieces = _split_filler_pieces(short_pieces)
            num_windows = min_windows
    return full_windows


def partition_by_differencing(
    pieces: Sequence[DocumentPiece], num_windows: int
) -> list[tuple[int, list[DocumentPiece]]]:
    """Partition the pieces into at most ``num_windows`` windows, returned as ``(load, pieces)`` by ascending load.

    A partial partition stores only its non-empty windows. A merge implicitly pairs the empty windows of each side with
    the fullest of the other, so only the least loaded windows, for which no empty one is left, are paired explicitly.
    """
    heap = [
        (-piece.length, index, [(piece.length, [piece])])
        for index, piece in enumerate(pieces)
    ]
    heapq.heapify(heap)
    while len(heap) > 1:
        (_, index, left), (_, _, right) = heapq.heappop(heap), heapq.heappop(heap)
        num_pairs = max(len(left) + len(right) - num_windows, 0)
        windows = [
            (a[0] + b[0], a[1] + b[1])
            for a, b in zip(left[:num_pairs], reversed(right[:num_pairs]))
        ]
        windows = sorted(windows + left[num_pairs:] + right[num_pairs:])
        min_load = windows[0][0] if len(windows) == num_windows else 0
        heapq.heappush(heap, (min_load - windows[-1][0], index, windows))
    return heap[0][2]


def _split_filler_pieces(pieces: Sequence[DocumentPiece]) -> list[DocumentPiece]:
    """Split every fourth piece in two at evenly distributed offsets, giving varied lengths that can fill any gap."""
    result = []
    for index, piece in enumerate(sorted(pieces, key=lambda piece: -piece.length)):
        if index % 4 or piece.length == 1:
            result.append(piece)
        else:
            split_at = 1 + int(
                (piece.length - 1) * ((len(pieces) + index // 4) * GOLDEN_RATIO % 1)
            )
            result += [
                piece._replace(length=split_at),
                DocumentPiece(
                    piece.document, piece.start + split_at, piece.length - split_at
                ),
            ]
    return result


def _iter_buckets(
    batches: Iterator[pa.RecordBatch], max_bytes: int
) -> Iterator[tuple[int, list[int | None], list[str]]]:
    """Yield ``(bucket, doc_ids, texts)`` per bucket. A bucket skewed by duplicate rows is yielded in several chunks."""
    current_bucket = None
    doc_ids = []
    texts = []
    chunk_bytes = 0
    for batch in batches:
        columns = batch["pool"], batch["doc_id"], batch["text"].fill_null("")
        for bucket, doc_id, text in zip(*(column.to_pylist() for column in columns)):
            if texts and (bucket != current_bucket or chunk_bytes > max_bytes):
                yield current_bucket, doc_ids, texts
                doc_ids, texts, chunk_bytes = [], [], 0
            current_bucket = bucket
            chunk_bytes = chunk_bytes + len(text) + ROW_OVERHEAD_BYTES
            doc_ids.append(doc_id)
            texts.append(text)
    if texts:
        yield current_bucket, doc_ids, texts
