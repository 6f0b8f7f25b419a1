"""Tests for physical plan properties that determine job scalability."""

import re
import subprocess
import sys

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regtrail import build_history
from regtrail.analytics import segments
from regtrail.operators.lookups import lookup_request_items
from regtrail.operators.skew import (
    fits_broadcast,
    rank_by_position,
    find_new_rows,
    spread_join,
)
from regtrail.operators.snapshots import build_intervals
from regtrail.queries import steps
from regtrail.sources.tables import read_intervals, read_snapshots, read_table
from regtrail.storage.scratch import materialize, scratch_table, get_shared_folder
from regtrail.storage.serving import serving_copy
from regtrail.streaming.requests import flag_known_keys
from tests.support import A, to_multiset, make_df

# The JVM does not JIT-compile methods above this size, making a stage several times slower.
JIT_LIMIT_BYTES = 8000


@pytest.fixture
def explain(capsys):
    def capture_plan(df: DataFrame, mode: str = "formatted") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


def max_partition_fraction(df: DataFrame) -> float:
    partition_sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_cleaning_reads_six_columns_without_shuffles_or_python_udfs(
    spark, data_dir, explain
):
    plan = explain(steps.filter_valid_pairs(spark, data_dir))
    assert re.search("ReadSchema: (.*)", plan)[1].count(":string") == 6
    assert count_shuffles(plan) == 0 and "Python" not in plan and "lambda" not in plan


def test_cleaning_codegen_stays_below_jit_limit(spark, data_dir, explain, configure):
    configure("spark.sql.adaptive.enabled", False)
    for query in (steps.distinct_pairs, steps.records_to_pairs):
        method_sizes = re.findall(
            r"maxMethodCodeSize:(\d+)", explain(query(spark, data_dir), "codegen")
        )
        assert max(map(int, method_sizes)) < JIT_LIMIT_BYTES


def test_build_intervals_uses_one_shuffle(spark, data_dir, explain):
    plan = explain(build_intervals(read_snapshots(spark, data_dir)))
    assert count_shuffles(plan) == 1 and "partial_bit_or" in plan and "Sort" not in plan


def count_scans_shuffled_before_join(plan: str, table: str) -> int:
    """Count scans of ``table`` separated by an Exchange from the nearest join above them."""
    lines = plan.splitlines()
    scan_indices = [
        i for i, line in enumerate(lines) if "FileScan" in line and table in line
    ]
    assert scan_indices
    preceding_nodes = (
        [line for line in lines[:i] if re.search("Join|Exchange", line)][-1]
        for i in scan_indices
    )
    return sum("Exchange" in line for line in preceding_nodes)


def test_request_batches_do_not_shuffle_serving_tables(
    spark, data_dir, explain, no_broadcast
):
    schema = "request_id bigint, item_no int, cnpj string, as_of_month string"
    items_df = make_df(spark, schema, [(1, 1, A, "2024-11")])
    source_history = read_intervals(spark, data_dir)
    assert count_scans_shuffled_before_join(
        explain(lookup_request_items(source_history, items_df), "simple"), "parquet"
    )
    with serving_copy(source_history) as load_history:
        for df in (
            lookup_request_items(load_history(spark), items_df),
            flag_known_keys(items_df, load_history(spark).open),
        ):
            assert (
                count_scans_shuffled_before_join(explain(df, "simple"), "serving_") == 0
            )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_spread_join_reduces_skew_and_matches_regular_join(
    spark, no_broadcast, configure, how
):
    configure("spark.sql.adaptive.enabled", False)
    join_key = F.when(F.col("id") % 3 == 0, 0).when(F.col("id") > 1, F.col("id"))
    skewed_df = spark.range(30_000).withColumn("key", join_key)
    lookup_df = spark.range(0, 30_000, 2).select(
        F.col("id").alias("key"), F.hash("id").alias("value")
    )
    baseline_df = skewed_df.join(lookup_df, "key", how)
    result_df = spread_join(skewed_df, lookup_df, ["key"], "id", how)
    assert to_multiset(result_df) == to_multiset(baseline_df)
    assert (
        max_partition_fraction(result_df)
        < 0.15
        < 0.33
        < max_partition_fraction(baseline_df)
    )


def test_fits_broadcast_respects_size_threshold(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "64k")
    assert fits_broadcast(materialize(spark.range(10)))
    assert not fits_broadcast(
        materialize(spark.range(100_000).select(F.xxhash64("id").alias("h")))
    )


@pytest.mark.parametrize(
    "limit, join",
    [("1m", "BroadcastHashJoin Inner BuildRight"), ("16k", "SortMergeJoin Inner")],
)
def test_rows_exploded_from_a_small_table_are_not_broadcast(
    spark, explain, configure, limit, join
):
    configure("spark.sql.autoBroadcastJoinThreshold", limit)
    keys = F.sequence(F.col("id"), F.col("id") + 999)
    exploded_df = spark.range(20).withColumn("key", F.explode(keys))
    joined_df = spread_join(exploded_df, spark.range(10_000).toDF("key"), ["key"], "id")
    assert join in explain(joined_df)
    assert to_multiset(joined_df) == to_multiset(
        (n + offset, n) for n in range(20) for offset in range(1000)
    )


def test_segment_refinement_broadcasts_only_centroids(
    spark, explain, configure, monkeypatch
):
    # The stored code sets fit this threshold, but the centroid size estimated from them does not.
    configure("spark.sql.autoBroadcastJoinThreshold", "64k")
    plans = []

    def scratch_table_spy(df, **metrics):
        plans.append(explain(df))
        return scratch_table(df, **metrics)

    monkeypatch.setattr(segments, "scratch_table", scratch_table_spy)
    # Synthetic establishments from two industries with disjoint code sets.
    codes = [F.lit(99), *(F.pmod(F.hash("id", F.lit(n)), 60) for n in range(4))]
    cnaes = F.array(
        *(F.format_string("%d%06d", F.col("id") % 2 + 1, code) for code in codes)
    )
    cnpj = F.format_string("%014d", "id")
    pairs_df = spark.range(10_000).select(
        cnpj.alias("cnpj"), F.explode(cnaes).alias("cnae")
    )
    scratch_dir = get_shared_folder(spark) / "scratch"
    initial_table_count = len(scratch_dir.child_names())

    assert segments.segment(pairs_df, segments=2).count() == 10_000
    joins = set(re.findall(r"\w+Join Inner(?: Build\w+)?", "".join(plans)))
    assert joins == {"BroadcastHashJoin Inner BuildRight"}
    assert len(scratch_dir.child_names()) == initial_table_count + 2


def test_small_batch_does_not_shuffle_stored_table(spark, explain):
    stored_df = spark.range(20_000_000)
    batch_df = spark.range(19_999_998, 20_000_001)
    new_df = find_new_rows(batch_df, stored_df, ["id"])
    assert "BroadcastHashJoin LeftSemi" in explain(new_df)
    assert to_multiset(new_df) == to_multiset([(20_000_000,)])


def test_skewed_group_is_ranked_across_partitions(spark, configure):
    configure("spark.sql.adaptive.enabled", False)
    df = spark.range(20_000).withColumns(
        {"group": F.lit(1), "at": F.col("id") * 3 - 500}
    )
    ranked_df = rank_by_position(df, "group", "at", "rank", bucket_size=100)
    assert to_multiset(ranked_df.select("id", "rank")) == to_multiset(
        (n, n + 1) for n in range(20_000)
    )
    assert max_partition_fraction(ranked_df) < 0.2
