"""Exact reports on registry changes and code usage."""

from pyspark.sql import DataFrame, SparkSession

from regtrail.analytics import bundles, changes, holders
from regtrail.analytics.related import find_company_groups
from regtrail.operators.snapshots import build_change_feed, filter_latest_dump
from regtrail.queries.common import stringify_array_columns
from regtrail.sources.tables import (
    read_intervals,
    read_open_intervals,
    read_snapshots,
    read_table,
)


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs added and removed between consecutive snapshots."""
    return build_change_feed(read_snapshots(spark, data_dir))


def monthly_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pairs and establishments added, removed or changed each month."""
    return changes.compute_monthly_churn(read_snapshots(spark, data_dir))


def reconcile_open_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the open table with each snapshot to identify which month it reflects."""
    open_table = read_open_intervals(spark, data_dir)
    return changes.compare_with_open_table(read_snapshots(spark, data_dir), open_table)


def detect_incomplete_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag snapshots that are likely missing a shard and would close intervals incorrectly."""
    return changes.incomplete_snapshots(read_snapshots(spark, data_dir))


def returning_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs that were removed from the registry and later reappeared."""
    return changes.find_presence_gaps(read_snapshots(spark, data_dir))


def code_set_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the version history of each establishment's full code set."""
    return stringify_array_columns(
        changes.build_code_set_history(read_snapshots(spark, data_dir))
    )


def attribute_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of each establishment's status, state and primary code."""
    return changes.build_attribute_intervals(
        read_table(spark, data_dir, "establishments")
    )


def pair_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute survival curves for newly added codes, per division."""
    return changes.estimate_survival_by_division(read_snapshots(spark, data_dir))


def code_switches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions from one code to another."""
    return changes.count_code_transitions(read_snapshots(spark, data_dir))


def code_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each code's PageRank in the code transition graph."""
    return changes.compute_transition_pagerank(read_snapshots(spark, data_dir))


def code_stock_and_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each code's holders, entrants and leavers per calendar month."""
    return holders.compute_stock_and_flow(read_intervals(spark, data_dir))


def code_hierarchy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pairs, establishments and companies at each code hierarchy level, per snapshot."""
    return holders.roll_up_code_hierarchy(read_table(spark, data_dir, "monthly_pairs"))


def top_codes_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's top ten codes by active establishment count in the latest dump."""
    return holders.top_codes_by_state(
        filter_latest_dump(read_table(spark, data_dir, "establishments"))
    )


def code_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise co-occurrence metrics for current codes."""
    return bundles.compute_cooccurrence_metrics(read_open_intervals(spark, data_dir))


def frequent_code_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of three to five codes among establishments' current codes."""
    return stringify_array_columns(
        bundles.find_frequent_itemsets(read_open_intervals(spark, data_dir))
    )


def code_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group codes into families using connected components of the co-occurrence graph."""
    return bundles.find_code_families(read_open_intervals(spark, data_dir))


def company_groups_by_contact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group companies that share email addresses or phone numbers in the latest dump."""
    return find_company_groups(
        filter_latest_dump(read_table(spark, data_dir, "establishments"))
    )
