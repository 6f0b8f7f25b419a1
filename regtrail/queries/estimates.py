"""Queries based on approximate algorithms or machine learning models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regtrail.analytics import sketches
from regtrail.analytics.closure_risk import backtest_closure_risk
from regtrail.analytics.known_keys import probe_bloom_filter, write_bloom_filter
from regtrail.analytics.peers import find_peers
from regtrail.analytics.segments import segment
from regtrail.analytics.successors import link_successors
from regtrail.analytics.suggestions import suggest_codes
from regtrail.analytics.trade_names import predict_divisions
from regtrail.operators.snapshots import filter_latest_dump
from regtrail.queries.common import read_requested_keys
from regtrail.sources.tables import (
    read_intervals,
    read_open_intervals,
    read_snapshots,
    read_table,
)
from regtrail.storage.scratch import new_output_folder
from regtrail.storage.versions import Version


def approx_holders_per_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate establishment and company counts per code and quarter from stored monthly sketches."""
    monthly_sketches = sketches.build_holder_sketches(
        read_table(spark, data_dir, "monthly_pairs")
    )
    version = Version.latest(spark, new_output_folder(spark, "sketches"))
    version = version.with_rows(
        "holders", monthly_sketches, F.col("snapshot_month")
    ).publish()
    quarter = sketches.quarter_of("snapshot_month").alias("year_quarter")
    return sketches.estimate_holders_by_period(
        version.read("holders", sketches.HOLDER_SKETCH_SCHEMA), quarter
    )


def approx_dump_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every field in each dump to detect shifted columns and format changes."""
    return sketches.profile_fields(read_table(spark, data_dir, "establishments"))


def approx_snapshot_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate pairwise snapshot overlap to show how fast a copy of the registry goes stale."""
    return sketches.estimate_snapshot_overlap(read_snapshots(spark, data_dir))


def approx_interval_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of closed interval durations per division."""
    return sketches.compute_duration_percentiles(
        read_table(spark, data_dir, "closed_intervals")
    )


def approx_hot_request_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the hot keys that dominate lookup traffic."""
    return sketches.find_hot_keys(read_table(spark, data_dir, "request_keys"))


def prefilter_request_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a Bloom filter of all known keys and probe it with the requested keys."""
    filter_dir = new_output_folder(spark, "known-keys")
    write_bloom_filter(read_intervals(spark, data_dir).intervals(), filter_dir)
    return probe_bloom_filter(read_requested_keys(spark, data_dir), filter_dir)


def similar_code_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each establishment to one from another company with nearly identical current codes."""
    return find_peers(read_open_intervals(spark, data_dir))


def segment_establishments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster establishments into 20 segments by their current codes."""
    return segment(read_open_intervals(spark, data_dir))


def predict_pair_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pair's closure risk as predicted two snapshots ago, with the actual outcome."""
    return backtest_closure_risk(read_snapshots(spark, data_dir))


def suggest_next_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five codes that each establishment in the earliest snapshot is likely to add."""
    snapshots = read_snapshots(spark, data_dir)
    return suggest_codes(snapshots.only(snapshots.months[:1]).rows)


def predict_division_from_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the division from each trade name in the latest dump."""
    return predict_divisions(
        filter_latest_dump(read_table(spark, data_dir, "establishments"))
    )


def link_reregistered_establishments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link removed establishments to the new keys they likely re-registered under."""
    return link_successors(read_table(spark, data_dir, "establishments"))
