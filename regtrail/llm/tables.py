"""Readers for corpus tables stored at ``<data_dir>/<name>.parquet`` (a file or a directory)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regtrail.sources.tables import table_location


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the following tables, preserving any extra columns:

    - ``documents``: doc_id, text, lang, source
    - ``labels``: doc_id, quality (0 or 1), toxic (0 or 1), for a subset of documents
    - ``benchmark``: item_id, text
    - ``embeddings``: vec_id, embedding
    """
    return spark.read.parquet(table_location(data_dir, name))


def read_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    """Read ``doc_id, label`` rows from the labels table, using ``label_col`` as the label."""
    labels = read_corpus_table(spark, data_dir, "labels")
    return labels.select("doc_id", F.col(label_col).alias("label"))
