"""From raw documents to a sharded training mixture.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the corpus tables, and
processes the full output of the previous stage. All but the last preserve the input columns.
Stages never truncate text, and all accept an empty DataFrame. Extra columns pass through unchanged
regardless of their names, except that the last stage overwrites ``shard`` and ``slot``.

    spark-submit corpus_pipeline.py --tables /data/corpus --output /data/mixture
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regtrail.llm.decontamination import drop_contaminated
from regtrail.llm.mixing import plan_mixture, repeat_rows
from regtrail.llm.quality import score_quality
from regtrail.llm.queries import (
    MIN_QUALITY,
    SHARD_COUNT,
    SOURCE_WEIGHTS,
    train_corpus_quality_model,
)
from regtrail.llm.sharding import assign_shards, even_layout, write_shards
from regtrail.llm.simhash import drop_near_duplicates
from regtrail.llm.tables import read_corpus_table
from regtrail.session import start_session
from regtrail.storage.paths import StoragePath
from regtrail.storage.scratch import scratch_scope, scratch_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labels in ``sf_dir``.

    Only the text is scored (null as empty), so duplicate rows are all kept or all dropped.
    """
    scored = score_quality(
        _pack_input_row(docs), train_corpus_quality_model(spark, sf_dir)
    )
    return scored.filter(F.col("score") >= MIN_QUALITY).select("row.*")


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the row with the smallest id in each near-duplicate group.

    Exact duplicates form a group, as do all null and empty texts. Null ids sort last.
    """
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an n-gram from a benchmark item.

    Null and empty texts are kept, ids may be null, and duplicate rows are all kept or all dropped.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample by source weight, emitting each document zero to three times.

    Null is a separate source, null text has zero words, and duplicate rows get equal repeat counts.
    """
    return repeat_rows(
        plan_mixture(_pack_input_row(docs, "source"), SOURCE_WEIGHTS)
    ).select("row.*")


def place_on_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``shard`` and ``slot`` columns. Copies of a document share a shard, as do null ids."""
    return assign_shards(docs, even_layout(SHARD_COUNT))


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_per_group),
    ("decontamination", keep_uncontaminated),
    ("mixing", mix_sources),
    ("sharding", place_on_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    previous = None
    for _, stage in STAGES:
        with scratch_scope() as scope:
            result = scope.keep(scratch_table(stage(spark, docs, sf_dir)))
        if previous:
            previous.discard()
        docs, previous = result.rows, result
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline and write the shards to the output directory, which must not exist yet."""
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "--tables", required=True, help="holds documents, labels and benchmark"
    )
    parser.add_argument("--output", required=True, help="the new folder for the shards")
    args = parser.parse_args(argv)
    spark = start_session()
    if StoragePath(spark, args.output).exists():
        parser.error(f"{args.output} exists already")
    with scratch_scope():
        write_shards(run(spark, args.tables), args.output)


def _pack_input_row(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Select operator inputs, plus a ``row`` struct that protects all columns from overwrites."""
    return docs.select("doc_id", "text", *extra_cols, F.struct("*").alias("row"))


if __name__ == "__main__":
    main()
