"""Shared streaming helpers for checkpointed micro-batches and idempotent appends."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import DataStreamWriter

from regtrail.operators.skew import find_new_rows
from regtrail.storage.scratch import scratch_scope
from regtrail.storage.versions import Version

# Each batch adds a folder to a partition. Compact it at this threshold to limit small files.
FOLDERS_PER_PART = 100


def for_each_batch(
    stream: DataFrame, root: str, handler: Callable[[DataFrame, int], object]
) -> DataStreamWriter:
    """Build a writer that passes each batch and its id to ``handler``, checkpointed in ``root``."""

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            handler(batch, batch_id)

    return stream.writeStream.option(
        "checkpointLocation", f"{root}/_progress"
    ).foreachBatch(process_batch)


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all available data and stop. The next run resumes from the checkpoint."""
    writer.trigger(availableNow=True).start().awaitTermination()


def get_affected_partitions(df: DataFrame, partition_col: Column) -> list[str]:
    """Collect the distinct partition values in ``df``. Partitions are months, so there are few."""
    return sorted(name for (name,) in df.select(partition_col).distinct().collect())


def filter_new_rows(
    version: Version, table: str, df: DataFrame, keys: list[str], partitions: list[str]
) -> DataFrame:
    """Return the rows of ``df`` whose key is not yet in their target ``partitions``."""
    return find_new_rows(
        df, version.read(table, df.select(keys).schema.toDDL(), partitions), keys
    )


def append_rows(
    version: Version,
    table: str,
    df: DataFrame,
    keys: list[str],
    partition_col: Column,
    partitions: list[str],
) -> Version:
    """Append ``df``, sorted by ``keys``, to its target ``partitions``, compacting as needed."""
    to_compact = [
        p for p in partitions if len(version.folders(table, [p])) >= FOLDERS_PER_PART
    ]
    output_df = df.unionByName(version.read(table, df.schema.toDDL(), to_compact))
    return version.without(table, to_compact).with_rows(
        table, output_df, partition_col, order=keys
    )
