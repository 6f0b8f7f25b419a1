"""Skew-resistant joins and rankings for data in which one key may account for most rows."""

import math
from collections.abc import Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from regtrail.schemas import get_unique_column_name

# Capacity of the frequent-items sketch. Keeps the count error below 0.03% of all rows.
MAX_TRACKED_VALUES = 10_000
NUM_MERGE_GROUPS = 256
# Limits salting to at most 1,000 keys. Milder skew is left to adaptive query execution.
MIN_HOT_KEY_SHARE = 0.001
# Salts are allocated to hot keys by row share. Many are needed to balance even a few partitions.
MIN_SALTS = 2048
# Positions per window partition in ``rank_by_position``.
RANK_BUCKET_SIZE = 1 << 16


def fits_broadcast(table: DataFrame) -> bool:
    """Whether Spark's size estimate is within ``spark.sql.autoBroadcastJoinThreshold``.

    The estimate is the true size for a materialized table, and generous for a join.
    """
    threshold = table.sparkSession._jconf.autoBroadcastJoinThreshold()
    return (
        table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold
    )


def group_for_partial_merge(rows: DataFrame, *keys: str) -> GroupedData:
    """Group rows for a partial merge, so that no task receives a sketch from every scan task."""
    merge_group = F.spark_partition_id() % NUM_MERGE_GROUPS
    return rows.withColumn("merge_group", merge_group).groupBy(*keys, "merge_group")


def estimate_frequent_values(
    rows: DataFrame, value: Column, min_share: float
) -> DataFrame:
    """Estimate ``value, row_count, share`` in one pass for values with at least ``min_share``."""
    max_tracked = F.lit(MAX_TRACKED_VALUES)
    k = F.lit(int(1 / min_share) + 1)
    sketch = F.call_function("approx_top_k_accumulate", value, max_tracked)
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), max_tracked
    )
    top_k = F.call_function("approx_top_k_estimate", merged_sketch, k)
    return (
        group_for_partial_merge(rows)
        .agg(sketch.alias("sketch"), F.count("*").alias("total"))
        .groupBy(F.lit("all"))
        .agg(top_k.alias("top"), F.sum("total").alias("total"))
        .select("total", F.inline("top").alias("value", "row_count"))
        .select(
            "value", "row_count", (F.col("row_count") / F.col("total")).alias("share")
        )
        .filter(F.col("share") >= min_share)
    )


def spread_join(
    rows: DataFrame,
    table: DataFrame,
    on: list[str],
    spread_by: str | Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join potentially skewed ``rows`` to a ``table`` with few rows per join key.

    A small table is broadcast. Otherwise, an initial pass over ``rows`` detects hot keys. Their
    rows are salted by the ``spread_by`` columns, and the matching ``table`` rows are replicated
    for each salt. Hot key detection affects only performance, never the result.
    The join key columns must have the same types on both sides.

    ``rows`` is never broadcast. Spark estimates the size of exploded rows from their source table,
    so an inner join could mistake millions of them for the smaller side and collect them all.
    """
    if fits_broadcast(table):
        return rows.join(F.broadcast(table), on, how)
    if how == "inner":
        table = table.hint("merge")
    return salted_join(rows, table, on, spread_by, find_hot_keys(rows, on), how)


def find_hot_keys(rows: DataFrame, on: list[str]) -> dict[int, int]:
    """Map the hash of each join key that would skew a partition to the number of salts it needs."""
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    min_share = max(0.25 / partitions, MIN_HOT_KEY_SHARE)
    return {
        row.value: min(
            math.ceil(row.share * max(MIN_SALTS, 4 * partitions)), row.row_count
        )
        for row in estimate_frequent_values(rows, F.xxhash64(*on), min_share).collect()
    }


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    on: list[str],
    spread_by: str | Sequence[str],
    hot_keys: dict[int, int],
    how: str = "inner",
) -> DataFrame:
    """Salt and join as in :func:`spread_join`, using precomputed :func:`find_hot_keys` output."""
    if not hot_keys:
        return rows.join(table, on, how)
    key_hash = F.xxhash64(*on)
    salt_col = get_unique_column_name("salt", rows, table)
    salts_by_key = F.create_map(*map(F.lit, chain.from_iterable(hot_keys.items())))
    num_salts = F.when(key_hash.isin(*hot_keys), salts_by_key[key_hash]).otherwise(1)
    salt_hash = F.xxhash64(*([spread_by] if isinstance(spread_by, str) else spread_by))
    salted = rows.withColumn(salt_col, F.pmod(salt_hash, num_salts).cast("int"))
    replicated = table.withColumn(
        salt_col, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted.join(replicated, [*on, salt_col], how).drop(salt_col)


def find_new_rows(
    rows: DataFrame, existing: DataFrame, key_cols: list[str]
) -> DataFrame:
    """Return the ``rows`` with no match on ``key_cols`` in ``existing``, which may be far larger.

    An anti join cannot broadcast its left side, so even a few rows would force a full shuffle of
    ``existing``. To avoid this, a small batch is first broadcast to filter it with a semi join.
    """
    if fits_broadcast(rows) and not fits_broadcast(existing):
        existing = existing.join(rows, key_cols, "left_semi")
    return rows.join(existing, key_cols, "left_anti")


def rank_by_position(
    rows: DataFrame,
    group_col: str,
    position_col: str,
    rank_col: str,
    bucket_size: int = RANK_BUCKET_SIZE,
) -> DataFrame:
    """Number each group's rows from 1 by an integer ``position_col`` that is unique in the group.

    A plain window would sort a large group in a single task. Instead, rows are ranked within
    position buckets, then offset by the row count of the group's preceding buckets.
    """
    bucketed = rows.withColumn("bucket", F.floor(F.col(position_col) / bucket_size))
    preceding = (
        Window.partitionBy(group_col)
        .orderBy("bucket")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        bucketed.groupBy(group_col, "bucket")
        .count()
        .select(group_col, "bucket", F.sum("count").over(preceding).alias("offset"))
        .filter(F.col("offset").isNotNull())
    )
    local_rank = F.row_number().over(
        Window.partitionBy(group_col, "bucket").orderBy(position_col)
    )
    return (
        bucketed.withColumn(rank_col, local_rank)
        .join(offsets, [group_col, "bucket"], "left")
        .withColumn(rank_col, (F.col(rank_col) + F.zeroifnull("offset")).cast("int"))
        .drop("bucket", "offset")
    )
