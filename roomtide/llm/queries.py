"""Predefined queries that apply each corpus operator, with production settings, to a full table in a data directory.

The tables are ``documents`` (doc_id, text, source), ``labels`` (doc_id, quality), ``pages`` (page_id, url, html) and
``embeddings`` (vec_id, embedding, label). :mod:`roomtide.llm.queries_sql` provides SQL equivalents where possible.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_min,
    col,
    concat,
    crc32,
    length,
    lit,
    sha2,
    size,
    to_json,
    transform,
)

from roomtide.llm import (
    chat_template,
    host_rules,
    licenses,
    mixing,
    packing,
    quality_classifier,
    reply_trees,
    warc,
)
from roomtide.llm.boosted_trees import BoostedTrees
from roomtide.llm.embedding_dedup import find_near_duplicate_vectors
from roomtide.llm.lm_scoring import score_texts
from roomtide.llm.minhash_dedup import find_near_duplicates
from roomtide.llm.payload_archive import PayloadArchive
from roomtide.llm.tokenizer import Vocabulary
from roomtide.sources.tables import table_path
from roomtide.sources.workspace import unique_path

MIX_CONFIG = mixing.MixConfig(
    mixing.cyclic_weights(3, 1, 2), budget_share=1.5, max_epochs=2
)
PACKING_CONFIG = packing.PackingConfig(end_id=1, capacity=2048)
TOKENIZER_FILE = "byte_bpe_50k.json"
# Phrases whose exact matches are counted separately in the license report.
BASE_PHRASES = ("gnu general public license", "apache license", "cc by", "mit license")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def is_in_fold(fold: int, num_folds: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, is ``fold``. False for a null id."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % num_folds).eqNullSafe(
        fold
    )


def host_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics, whether it fails a base rule, and whether it and its source pass."""
    results = host_rules.evaluate_quality_rules(
        read_table(spark, data_dir, "documents")
    ).documents
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return results.select(
        "doc_id", *metric_cols, "base_failed", "kept", "host_rate", "host_kept"
    )


def fit_quality_model(docs: DataFrame, data_dir: str) -> BoostedTrees:
    """Train the quality classifier on ``docs`` with the labels in ``data_dir``, excluding the held-out third."""
    return quality_classifier.fit(
        docs,
        read_table(docs.sparkSession, data_dir, "labels").filter(~is_in_fold(1, 3)),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of good quality and whether its label was held out from training."""
    docs = read_table(spark, data_dir, "documents")
    scores = quality_classifier.score(
        docs, fit_quality_model(docs, data_dir), is_in_fold(1, 3).alias("held_out")
    )
    return scores.withColumn(
        "predicted", (col("score") >= quality_classifier.MIN_SCORE).cast("int")
    )


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format each conversation, parse it back, and return digests of its turns and the text under its loss mask."""
    formatted = reply_trees.format_conversations(conversations)
    parsed = formatted.select(
        col("tree_id").alias("conv_id"),
        chat_template.parse_turns(col("text")).alias("turns"),
        chat_template.extract_loss_text(col("text"), col("loss_spans")).alias("masked"),
        length("text").cast("long").alias("formatted_chars"),
    )
    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    return parsed.select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length("masked").cast("long").alias("loss_chars"),
        sha2("masked", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as WARC records to a new content-addressed archive, then read back and describe the records."""
    archive = PayloadArchive(spark, unique_path(spark, "web-archive"))
    archive.write_pages(read_table(spark, data_dir, "pages"))
    return warc.describe_records(archive.records())


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, linking texts that share 75% of their five-word shingles."""
    return find_near_duplicates(read_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a mix 1.5 times the size of the corpus."""
    plan = mixing.plan_mix(read_table(spark, data_dir, "documents"), MIX_CONFIG)
    sampled_words = col("size") * col("copies")
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "source",
        "copies",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under backoff and unigram models trained on 90% of the documents."""
    scores = score_texts(read_table(spark, data_dir, "documents"), ~is_in_fold(0, 10))
    held_out = (~col("is_training")).alias("held_out")
    base_score = col("unigram_score").alias("base_score")
    return scores.select(
        "doc_id", held_out, "n_tokens", "n_known", "train_tokens", base_score, "score"
    )


def packed_piece_digests(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack ``docs`` and replace each piece's ids with a checksum. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    vocabulary = Vocabulary.read(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    pieces = packing.pack_documents(docs, vocabulary, PACKING_CONFIG).withColumn(
        "ids_crc32", crc32("ids")
    )
    return pieces.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens and return one row per piece."""
    return packed_piece_digests(read_table(spark, data_dir, "documents"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact base-phrase matches, plus the labels and positions of all its license notices."""
    scanned = licenses.scan_licenses(read_table(spark, data_dir, "documents"))
    base_matches = F.filter(
        "matches",
        lambda match: (match["edits"] == 0) & match["phrase"].isin(*BASE_PHRASES),
    )
    return scanned.withColumn("base", base_matches).select(
        "doc_id",
        "n_words",
        size("base").cast("long").alias("n_base"),
        array_min("base.word").alias("first_word"),
        array_max("base.word").alias("last_word"),
        array_join(licenses.distinct_labels(col("base")), ",").alias("base_labels"),
        array_join("labels", ",").alias("labels"),
        "score",
        to_json("matches").alias("matches"),
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's cluster and its number of same-label neighbors at a cosine similarity threshold of 0.98."""
    return find_near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))
