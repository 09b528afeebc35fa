"""Corpus pipeline from raw documents to packed training sequences: quality filtering, deduplication, mixing, packing.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
preserve the schema of ``docs``. See the operators' docstrings for how null, empty and duplicate rows are handled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roomtide.llm import host_rules, minhash_dedup, mixing, quality_classifier, queries
from roomtide.sources.workspace import unique_path


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, too short or repetitive documents, and all documents from mostly low-quality sources."""
    return host_rules.drop_rejected(docs)


def apply_quality_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents scored below 0.5 by a model trained on the ``labels`` table. Keep all if there are no labels."""
    return quality_classifier.drop_low_quality(
        docs, queries.fit_quality_model(docs, sf_dir)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping one row with the smallest id from each near-duplicate cluster."""
    return minhash_dedup.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample whole documents so that each source meets its target. Upsampled copies keep their id."""
    return mixing.mix(docs, queries.MIX_CONFIG)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokens of every row, including upsampled copies, into sequences. Return one row per document piece."""
    return queries.packed_piece_digests(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("quality_classifier", apply_quality_classifier),
    ("near_dedup", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet in the shared workspace."""
    work_dir = unique_path(spark, "corpus")
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(
            f"{work_dir}/{name}", compression="zstd"
        )
        docs = spark.read.parquet(f"{work_dir}/{name}")
    return docs
