"""Mix sources to target weights, with a cap on how often any source is repeated.

The word budget is allocated to sources in proportion to their weights. Each source is capped at ``max_epochs`` times
its size, and any excess is redistributed to the others. Every document then appears once per whole epoch of its
source, and a seeded sample of whole documents covers the remaining fractional epoch.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    create_map,
    explode,
    floor,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    regexp_count,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from roomtide.functions.draws import DEFAULT_SEED, random_long, random_uniform
from roomtide.llm.frames import join_to_documents, select_text_columns
from roomtide.llm.membership import semi_join
from roomtide.llm.words import WORD_PATTERN
from roomtide.operators.ranking import with_row_number
from roomtide.sources.workspace import unique_name, materialize

# Each source is sampled in buckets of about this many documents, so that a large source is spread over many tasks.
DOCUMENTS_PER_BUCKET = 1_000
GOLDEN_RATIO = (1 + 5**0.5) / 2

WeightFn = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class MixConfig:
    """Mix settings. ``weigh`` adds a ``weight`` column to the sources; ``budget_share`` scales the corpus word count."""

    weigh: WeightFn
    budget_share: float = 1.0
    max_epochs: float = 4.0
    seed: int = DEFAULT_SEED


def named_weights(weights: Mapping[str, float], default: float = 0.0) -> WeightFn:
    """Return a function that looks up weights by source name. Null and unlisted sources get ``default``."""

    def add_weights(sources: DataFrame) -> DataFrame:
        weight_map = create_map(*map(lit, chain.from_iterable(weights.items()))).cast(
            "map<string, double>"
        )
        return sources.withColumn(
            "weight", coalesce(weight_map[col("source")], lit(default))
        )

    return add_weights


def cyclic_weights(*weights: float) -> WeightFn:
    """Return a function that assigns ``weights`` round-robin to sources sorted by code point, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        numbered = with_row_number(
            sources, [], [col("source").asc_nulls_last()], "place"
        )
        weight_index = (col("place") - 1) % len(weights)
        return numbered.withColumn(
            "weight", lit(list(map(float, weights)))[weight_index]
        ).drop("place")

    return add_weights


def allocate_targets(
    sources: DataFrame, budget_share: float, max_epochs: float
) -> DataFrame:
    """Add a ``target`` word count to each source, based on its ``source_size`` and ``weight``.

    Each iteration runs one aggregation and caps every source that exceeds its limit. Sources with a non-positive weight
    get a target of 0. If all sources reach their cap, the rest of the budget is left unallocated.
    """
    weight = greatest("weight", lit(0.0))
    cap = col("source_size") * float(max_epochs)
    scale, prev_num_capped = 0.0, -1
    while True:
        is_capped = cap <= scale * weight
        num_capped, total_size, capped_size, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum("source_size"),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            return sources.withColumn("target", least(cap, scale * weight))
        scale = (budget_share * total_size - (capped_size or 0)) / uncapped_weight
        prev_num_capped = num_capped


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return each row's ``size`` in words, its source's ``source_size`` and ``target``, and its number of ``copies``.

    A null or empty text has size 0 and appears once per whole epoch; a source with no words gets no copies. A null
    source is treated like any other. Duplicate rows are all counted and get the same number of copies. Other columns
    are ignored, and empty input gives an empty plan. The plan depends on the rows and the seed, not on row order or
    partitioning.
    """
    return _repeat_rows(_plan_distinct_rows(docs, config), col("repeats")).drop(
        "repeats", "row_key"
    )


def mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return the rows of ``docs`` with all their columns, each repeated as specified by :func:`plan_mix`.

    Whole epochs depend only on a row's source, so only texts sampled for the fractional epoch are joined to the plan.
    """
    plan = materialize(_plan_distinct_rows(docs, config))
    whole_epochs = floor(col("target") / greatest("source_size", lit(1)))
    source_col = unique_name("source")
    epochs_col = unique_name("epochs")
    sources = materialize(
        plan.filter(whole_epochs > 0)
        .select("source", whole_epochs)
        .distinct()
        .toDF(source_col, epochs_col)
    )
    whole_epoch_docs = _repeat_rows(
        join_to_documents(
            docs, {source_col: docs["source"].cast("string")}, sources, "inner"
        ),
        col(epochs_col),
    )
    sampled_keys = materialize(
        plan.filter(col("copies") > whole_epochs).select("doc_id", "row_key")
    )
    sampled_docs = semi_join(
        docs, {"doc_id": docs["doc_id"], "row_key": _row_key(docs)}, sampled_keys
    )
    return whole_epoch_docs.drop(source_col, epochs_col).union(sampled_docs)


def _plan_distinct_rows(docs: DataFrame, config: MixConfig) -> DataFrame:
    word_count = coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0)).cast("long")
    rows = select_text_columns(
        docs, col("source").cast("string"), _row_key(docs).alias("row_key")
    ).withColumn("size", word_count)
    rows = materialize(
        rows.groupBy("doc_id", "row_key", "source", "size").agg(
            count("*").alias("repeats")
        )
    )

    sources = rows.groupBy("source").agg(
        F.sum(col("size") * col("repeats")).alias("source_size"),
        ceil(count("*") / DOCUMENTS_PER_BUCKET).alias("lots"),
    )
    sources = allocate_targets(
        materialize(config.weigh(sources)), config.budget_share, config.max_epochs
    )
    bucketed = join_to_documents(
        rows,
        {"name": rows["source"]},
        sources.withColumnRenamed("source", "name"),
        "inner",
    ).select(
        *rows.columns,
        "source_size",
        "target",
        pmod(random_long(config.seed, "row_key", "doc_id"), col("lots")).alias("lot"),
        random_uniform(config.seed, "doc_id", "row_key").alias("draw"),
    )
    output_schema = StructType([*bucketed.schema, *StructType.fromDDL("copies long")])
    return (
        bucketed.groupBy("source", "lot")
        .applyInArrow(_sample_copies, output_schema)
        .drop("lot", "draw")
    )


def _sample_copies(lot: pa.Table) -> pa.Table:
    """Add ``copies`` to one bucket, using selection sampling by word count for the fractional epoch.

    Each document is selected with probability (words still needed) / (words remaining). Documents are processed longest
    first, so that short ones can correct the remaining error. The draws are a low-discrepancy sequence with a seeded
    start, so all lengths are sampled evenly. A draw is overridden only if it would make the target unreachable.
    """
    lot = lot.sort_by([("size", "descending"), ("draw", "ascending")])
    draws = (lot["draw"].to_numpy().sum() + np.arange(len(lot)) * GOLDEN_RATIO) % 1
    whole_epochs, fraction = divmod(
        lot["target"][0].as_py() / max(lot["source_size"][0].as_py(), 1), 1
    )
    sizes = (lot["size"].to_numpy() * lot["repeats"].to_numpy()).tolist()
    words_remaining = sum(sizes)
    words_needed = fraction * words_remaining
    copies = np.full(len(lot), int(whole_epochs))
    for index, (size, draw) in enumerate(zip(sizes, draws.tolist())):
        excess_if_selected = max(size - words_needed, 0)
        shortfall_if_skipped = max(words_needed - (words_remaining - size), 0)
        is_tie = excess_if_selected == shortfall_if_skipped
        if size and (
            draw * words_remaining < words_needed
            if is_tie
            else excess_if_selected < shortfall_if_skipped
        ):
            copies[index] += 1
            words_needed -= size
        words_remaining -= size
    return lot.append_column("copies", pa.array(copies))


def _row_key(docs: DataFrame) -> Column:
    return xxhash64(docs["source"], isnull(docs["source"]), docs["text"])


def _repeat_rows(df: DataFrame, num_copies: Column) -> DataFrame:
    copy_index_col = unique_name("copy")
    return df.withColumn(copy_index_col, explode(sequence(lit(1), num_copies))).drop(
        copy_index_col
    )
