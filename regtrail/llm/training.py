"""Training data helpers for the classifiers: fold assignment and size-limited sampling."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether ``crc32(str(doc_id)) % n_folds`` equals ``fold``; false for a null id."""
    assigned_fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    return assigned_fold.eqNullSafe(fold)


def clean_labels(labels: DataFrame) -> DataFrame:
    """Return one ``doc_id, label`` row per document. Only 0 and 1 are valid; conflicts become 1."""
    valid_df = labels.filter(
        F.col("doc_id").isNotNull() & F.col("label").cast("int").isin(0, 1)
    )
    return valid_df.groupBy("doc_id").agg(
        F.max(F.col("label").cast("int")).alias("label")
    )


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, value: Column, max_rows: int
) -> DataFrame:
    """Return ``draw, label, value`` for at most ``max_rows`` labelled documents.

    ``draw`` is a hash of the id. Taking the lowest hashes makes the sample deterministic and
    independent of partitioning. Only the sampled ids are broadcast; selecting them shuffles no text.
    """
    sampled_labels = (
        clean_labels(labels)
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .withColumn("draw", F.xxhash64("doc_id"))
        .orderBy("draw")
        .limit(max_rows)
    )
    return (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .select("draw", "label", value.alias("value"))
        .groupBy("draw", "label")
        .agg(F.min("value").alias("value"))
    )
