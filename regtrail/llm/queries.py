"""Queries that run each corpus operator with production settings on a directory of tables."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regtrail.llm.additive_model import AdditiveModel
from regtrail.llm.decontamination import scan_contamination
from regtrail.llm.documents import text_or_empty
from regtrail.llm.licenses import scan_licenses
from regtrail.llm.mixing import plan_mixture
from regtrail.llm.quality import score_quality, train_quality_model
from regtrail.llm.repeats import remove_repeated_spans
from regtrail.llm.sharding import assign_shards, even_layout, shard_of
from regtrail.llm.simhash import find_near_duplicate_groups
from regtrail.llm.tables import read_corpus_table, read_labels
from regtrail.llm.token_files import read_token_files, write_token_files
from regtrail.llm.top_k import quantize, top_inner_products
from regtrail.llm.toxicity import (
    DEFAULT_THRESHOLD,
    flag_toxic,
    calibrate_language_thresholds,
    score_toxicity,
    train_toxicity_model,
)
from regtrail.llm.training import in_fold
from regtrail.storage.scratch import materialize, new_output_folder

MIN_QUALITY = 0.3
# (fold index, fold count) of the fold held out from each classifier's training data.
QUALITY_HOLDOUT = (0, 5)
TOXICITY_HOLDOUT = (1, 3)
SOURCE_WEIGHTS = (1, 2, 3)
SHARD_COUNT = 24
# Storage overhead per document in bytes, excluding the text.
RECORD_OVERHEAD = 8
TOKENIZER_FILE = "byte_bpe_50k.json"
QUERY_EVERY = 100
NEIGHBOURS = 10


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licences, licence class and matching licence sentences."""
    return scan_licenses(_read_documents(spark, data_dir)).select(
        "doc_id",
        F.array_join("licenses", ",").alias("licenses"),
        "license_class",
        F.array_join("license_sentences", ",").alias("license_sentences"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score toxicity. ``predicted`` uses a fixed threshold and ``flagged`` a per-language one."""
    docs = _read_documents(spark, data_dir)
    is_held_out = in_fold(*TOXICITY_HOLDOUT)
    labels = read_labels(spark, data_dir, "toxic").filter(~is_held_out)
    model = train_toxicity_model(docs, labels)
    scored_df = materialize(
        score_toxicity(docs, model).select("doc_id", "lang", "score")
    )
    flagged_df = flag_toxic(scored_df, calibrate_language_thresholds(scored_df, labels))
    return flagged_df.select(
        *_prediction_columns(is_held_out, DEFAULT_THRESHOLD), "threshold", "flagged"
    )


def stored_token_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token files, then read back each document's offset, token count and checksum."""
    tokenizer_path = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / TOKENIZER_FILE
    output_dir = new_output_folder(spark, "tokens")
    write_token_files(_read_documents(spark, data_dir), output_dir, tokenizer_path)
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", checksum
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the smallest id in its near-duplicate group."""
    fingerprint_hex = F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias(
        "fingerprint"
    )
    groups = find_near_duplicate_groups(_read_documents(spark, data_dir))
    return groups.select("doc_id", fingerprint_hex, "component_id")


def shard_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, and its shard if the layout grew by one shard."""
    text_bytes = text_or_empty().cast("binary")
    records = _read_documents(spark, data_dir).select(
        "doc_id",
        (F.length(text_bytes).cast("long") + RECORD_OVERHEAD).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    sharded_df = assign_shards(records, even_layout(SHARD_COUNT))
    return sharded_df.withColumn(
        "grown_shard", shard_of("doc_id", even_layout(SHARD_COUNT + 1))
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words removed from each document as repeats, and hash the remaining text."""
    digest = F.sha2("kept_text", 256).alias("kept_sha256")
    deduplicated_df = remove_repeated_spans(_read_documents(spark, data_dir))
    return deduplicated_df.select("doc_id", "n_words", "n_removed", digest)


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the mixture, across all copies."""
    plan = plan_mixture(_read_documents(spark, data_dir), SOURCE_WEIGHTS)
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies"
    )


def best_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 neighbours of every 100th vector by fixed-point inner product."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantize("embedding").alias("vector"))
    return top_inner_products(
        vectors.filter(F.col("vec_id") % QUERY_EVERY == 0), vectors, NEIGHBOURS
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality. ``predicted`` marks scores of at least ``MIN_QUALITY``."""
    scored_df = score_quality(
        _read_documents(spark, data_dir), train_corpus_quality_model(spark, data_dir)
    )
    return scored_df.select(_prediction_columns(in_fold(*QUALITY_HOLDOUT), MIN_QUALITY))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark items, and hash the matched item ids."""
    benchmark_items = read_corpus_table(spark, data_dir, "benchmark")
    return scan_contamination(_read_documents(spark, data_dir), benchmark_items).select(
        "doc_id",
        "n_words",
        F.size("hit_positions").cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def train_corpus_quality_model(spark: SparkSession, data_dir: str) -> AdditiveModel:
    """Train the quality model on the labelled documents, excluding the held-out fold."""
    labels = read_labels(spark, data_dir, "quality").filter(~in_fold(*QUALITY_HOLDOUT))
    return train_quality_model(_read_documents(spark, data_dir), labels)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def _prediction_columns(is_held_out: Column, threshold: float) -> list[Column | str]:
    predicted = (F.col("score") >= threshold).cast("int")
    return [
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
    ]
