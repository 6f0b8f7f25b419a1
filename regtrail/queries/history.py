"""Queries that build, update and repair a history store and return the persisted result."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regtrail.errors import MissingDataError
from regtrail.functions.months import month_of, select_months
from regtrail.operators.intervals import find_overlaps
from regtrail.operators.snapshots import Snapshots, collect_distinct_months
from regtrail.plans import build, repair, update, upkeep
from regtrail.queries.common import create_store_from_intervals, create_empty_store
from regtrail.sources.tables import (
    read_intervals,
    read_snapshots,
    read_table,
    table_location,
)
from regtrail.storage.store import HistoryStore


def bootstrap_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize a store from the earliest dump and return its open table."""
    records = read_table(spark, data_dir, "establishments")
    first_month, *_ = select_months(collect_distinct_months(records, "dump_month"))
    return build.bootstrap(create_empty_store(spark), records, first_month).open_table()


def backfill_history(
    spark: SparkSession, data_dir: str, start: str | None = None, end: str | None = None
) -> DataFrame:
    """Backfill the history from the loaded dumps."""
    records = read_table(spark, data_dir, "establishments")
    return build.backfill(create_empty_store(spark), records, start, end).intervals()


def build_history_from_archives(
    spark: SparkSession, data_dir: str, start: str = "2026-01", end: str | None = None
) -> DataFrame:
    """Build the history from the landed ZIP shards, stopping at the first damaged month."""
    archives = read_table(spark, data_dir, "shard_archives")
    return build.history_from_archives(
        create_empty_store(spark), archives, start, end
    ).version.intervals()


def build_history_from_catalog(
    spark: SparkSession,
    data_dir: str,
    start: str = "2026-03",
    end: str | None = "2026-07",
) -> DataFrame:
    """Build the history from the landed shards for the months in the publisher's catalog."""
    pages, archives = (
        read_table(spark, data_dir, t) for t in ("index_pages", "shard_archives")
    )
    result = build.history_from_catalog(
        create_empty_store(spark), pages, archives, start, end
    )
    return result.version.intervals()


def update_from_archives(
    spark: SparkSession,
    data_dir: str,
    last_applied_month: str = "2025-01",
    first_run_at: str = "2025-05-01",
) -> DataFrame:
    """Run two scheduled updates and return the intervals after each, tagged with ``run_no``.

    The first run sees only shards that landed before ``first_run_at``; the second sees all shards.
    """
    archives, listed_shards = (
        read_table(spark, data_dir, t) for t in ("incoming_shards", "listed_shards")
    )
    first_run_archives = archives.filter(
        F.col("landed_at") < F.to_timestamp_ntz(F.lit(first_run_at))
    )
    store = create_store_from_intervals(spark, data_dir, [last_applied_month])
    first_run_df, second_run_df = (
        update.update_from_archives(
            store, run_archives, listed_shards
        ).version.intervals()
        for run_archives in (first_run_archives, archives)
    )
    return first_run_df.select(F.lit(1).alias("run_no"), "*").union(
        second_run_df.select(F.lit(2), "*")
    )


def advance_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the next snapshot to interval tables that are current as of the earliest snapshot."""
    snapshots = read_snapshots(spark, data_dir)
    last_applied_month, month = get_first_two_months(snapshots)
    return upkeep.advance(
        create_store_from_intervals(spark, data_dir, [last_applied_month]),
        month,
        snapshots,
    ).intervals()


def advance_after_lost_open_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the monthly update on a store that has only its closed intervals left."""
    snapshots = read_snapshots(spark, data_dir)
    last_applied_month, month = get_first_two_months(snapshots)
    store = create_empty_store(spark)
    store.adopt(
        None, table_location(data_dir, "closed_intervals"), [last_applied_month]
    )
    return upkeep.advance(store, month, snapshots).intervals()


def catch_up_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all pending snapshots to interval tables that are current as of the earliest snapshot."""
    snapshots = read_snapshots(spark, data_dir)
    store = create_store_from_intervals(spark, data_dir, snapshots.months[:1])
    return upkeep.catch_up(store, snapshots).intervals()


def resume_interrupted_advance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a restart and return what readers see in the ``stopped`` and ``resumed`` phases.

    The last update writes its closed intervals but stops before replacing the open table. The
    retry relies only on the store's location.
    """
    snapshots = read_snapshots(spark, data_dir)
    store = create_empty_store(spark)
    version = store.current().with_snapshots(snapshots).publish()
    if prior_months := snapshots.months[:-1]:
        upkeep.build_history(store, version.snapshots(prior_months))
    upkeep.stage_catch_up(store.current(), version.snapshots())
    stopped_df = (
        store.current().open_table() if prior_months else store.current().intervals()
    )
    resumed_df = upkeep.catch_up(store).intervals()
    return stopped_df.select(F.lit("stopped").alias("phase"), "*").union(
        resumed_df.select(F.lit("resumed"), "*")
    )


def rebuild_open_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild a lost open table from all retained snapshots."""
    snapshots = read_snapshots(spark, data_dir)
    return upkeep.recover_open_table(create_empty_store(spark), snapshots).open_table()


def rerun_history_for_range(
    spark: SparkSession,
    data_dir: str,
    start: str = "2025-03",
    end: str | None = "2025-10",
) -> DataFrame:
    """Overwrite an existing history using only the snapshots from ``start`` to ``end``."""
    snapshots = read_snapshots(spark, data_dir)
    snapshots_in_range = snapshots.between(start, end)
    store = create_store_from_intervals(spark, data_dir, snapshots.months[:1])
    return upkeep.build_history(store, snapshots_in_range).intervals()


def audit_interval_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find overlapping intervals for the same pair, left behind by reruns or failed updates."""
    return find_overlaps(read_intervals(spark, data_dir))


def compact_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the interval tables with overlapping intervals merged."""
    return repair.compact(_create_store_for_repair(spark, data_dir))


def rollback_history(
    spark: SparkSession, data_dir: str, month: str = "2024-07"
) -> DataFrame:
    """Roll back the interval tables to ``month``."""
    return repair.roll_back(
        _create_store_for_repair(spark, data_dir, month), month
    ).intervals()


def withdraw_faulty_month(
    spark: SparkSession,
    data_dir: str,
    month: str = "2024-08",
    adjacent_months: tuple[str, str] = ("2024-07", "2024-09"),
) -> DataFrame:
    """Repair the interval tables as if ``month`` had never been published."""
    return repair.withdraw(
        _create_store_for_repair(spark, data_dir, month, *adjacent_months), month
    ).intervals()


def merge_late_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the history from on-time records, merge late arrivals and return the corrections."""
    records = read_table(spark, data_dir, "establishments")
    is_late = month_of("landed_at") > F.col("dump_month")
    store = create_empty_store(spark)
    months = collect_distinct_months(records, "dump_month")
    on_time_version = build.snapshots_from_records(
        store, records.filter(~is_late), months
    )
    upkeep.build_history(store, on_time_version.snapshots())
    return repair.merge_late_records(store, records.filter(is_late))


def get_first_two_months(snapshots: Snapshots) -> tuple[str, str]:
    """Return the earliest month, which the interval tables reflect, and the next published month."""
    if len(snapshots.months) < 2:
        raise MissingDataError("a step needs the snapshots of two months")
    return snapshots.months[0], snapshots.months[1]


def _create_store_for_repair(
    spark: SparkSession, data_dir: str, *published_months: str
) -> HistoryStore:
    """Create a store from the interval tables, marking their months and ``published_months`` as applied."""
    interval_months = read_intervals(spark, data_dir).named_months()
    return create_store_from_intervals(
        spark, data_dir, [*interval_months, *published_months]
    )
