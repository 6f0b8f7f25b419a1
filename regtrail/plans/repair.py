"""Repair a stored history. Readers see the previous version until the repaired one is published."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regtrail.errors import JobError
from regtrail.functions.months import require_month
from regtrail.operators.intervals import (
    apply_corrections,
    dedupe_open,
    interval_end,
    compute_late_corrections,
    merge_intervals,
    withdraw_month,
)
from regtrail.operators.records import monthly_pairs
from regtrail.operators.skew import find_new_rows
from regtrail.operators.snapshots import Snapshots, build_intervals
from regtrail.plans.upkeep import validate_open_table
from regtrail.schemas import INTERVAL_SCHEMA, PAIR, SNAPSHOT_COLUMNS
from regtrail.storage.health import probe_tables
from regtrail.storage.scratch import materialize
from regtrail.storage.store import (
    INTERVALS,
    OPEN,
    SNAPSHOTS,
    HistoryStore,
    StoreVersion,
    interval_partition,
)
from regtrail.storage.versions import COMPRESSION

log = logging.getLogger(__name__)


def compact(store: HistoryStore) -> DataFrame:
    """Merge overlapping intervals without changing lookup results.

    Returns the written intervals, each with the number of ``source_rows`` merged into it.
    """
    version = store.current()
    version = version.with_all_intervals(
        merge_intervals(version.history().intervals())
    ).publish()
    return version.read(INTERVALS, f"{INTERVAL_SCHEMA}, source_rows bigint")


def roll_back(store: HistoryStore, month: str) -> StoreVersion:
    """Roll the store back to ``month`` so that later months can be reapplied.

    Intervals covering the month are reopened. Partitions that closed earlier are unchanged; only an
    adopted table, which mixes earlier and later rows, has to be rewritten as partitions.
    """
    version = store.current()
    _require_applied(version, month)
    reopened = dedupe_open(version.history(since=month).as_of(month).intervals())
    version = version.without_closures_from(month)
    intervals = reopened.unionByName(version.adopted_closed())
    return (
        version.without_adopted_tables()
        .with_interval_parts(intervals, replacing=[OPEN])
        .with_applied_months(m for m in version.applied_months if m <= month)
        .publish()
    )


def withdraw(store: HistoryStore, month: str) -> StoreVersion:
    """Repair the history as if ``month`` were never published, merging the intervals it split."""
    version = store.current()
    _require_applied(version, month)
    earlier_months = [m for m in version.applied_months if m < month]
    later_months = [m for m in version.applied_months if m > month]
    if not (earlier_months and later_months):
        raise JobError(
            f"{month} is not between two applied months; roll back or rebuild instead"
        )
    intervals = withdraw_month(
        version.history().intervals(), month, earlier_months[-1], later_months[0]
    )
    return (
        version.with_all_intervals(intervals)
        .without(SNAPSHOTS, [month])
        .with_applied_months(earlier_months + later_months)
        .publish()
    )


def merge_late_records(store: HistoryStore, records: DataFrame) -> DataFrame:
    """Merge late-arriving records into stored snapshots and correct the history to match.

    The merge is incremental: late pairs are appended to their snapshots as new files, and only
    history partitions with corrections are rewritten. Snapshots and history are published in a
    single version. Returns the corrections.
    """
    late_pairs = Snapshots.of(materialize(monthly_pairs(records)))
    version, corrections = stage_late_pairs(store.current(), late_pairs)
    version.publish()
    return corrections


def stage_late_pairs(
    version: StoreVersion, late_pairs: Snapshots, compression: str = COMPRESSION
) -> tuple[StoreVersion, DataFrame]:
    """Merge already deduplicated ``late_pairs``; return the unpublished version and corrections."""
    applied_months = version.applied_months
    new_rows = find_new_rows(
        late_pairs.rows, version.snapshots(late_pairs.months).rows, SNAPSHOT_COLUMNS
    )
    # Intervals that ended before the month preceding the earliest late month cannot be affected.
    since = max(
        (m for m in applied_months if m < min(late_pairs.months, default="")),
        default=applied_months[0],
    )
    candidates = version.history(since).intervals().filter(interval_end() >= since)
    corrections = materialize(
        compute_late_corrections(candidates, late_pairs.only(applied_months))
    )

    version = version.with_rows(
        SNAPSHOTS, new_rows, F.col("snapshot_month"), PAIR, compression
    )
    if version.adopted_tables_reach(since):
        version = version.with_all_intervals(
            apply_corrections(version.intervals(), corrections)
        )
    else:
        affected_partitions = [
            part
            for (part,) in corrections.select(interval_partition()).distinct().collect()
        ]
        stale_intervals = version.read(INTERVALS, INTERVAL_SCHEMA, affected_partitions)
        version = version.with_interval_parts(
            apply_corrections(stale_intervals, corrections), affected_partitions
        )
    return (
        validate_open_table(version, version.snapshots(applied_months[-1:]).rows),
        corrections,
    )


def find_corrupt_history_months(version: StoreVersion) -> list[str]:
    """Return closing months whose partitions have missing, empty, truncated or unreadable files."""
    months = version.closing_months()
    size_mismatches = version.damaged_parts(INTERVALS, months)
    month_by_path = {
        path: m
        for m in months
        if m not in size_mismatches
        for path in version.folders(INTERVALS, [m])
    }
    unreadable = probe_tables(
        version.spark, {path: path for path in month_by_path}
    ).filter("NOT readable")
    return sorted(
        {
            *size_mismatches,
            *(month_by_path[row.table_name] for row in unreadable.collect()),
        }
    )


def restore_history(store: HistoryStore) -> list[str]:
    """Rebuild corrupt closed-interval partitions from the snapshots and return their months.

    Each partition needs the snapshots from the first applied month through the month after its own;
    the job fails if any is missing or unreadable. Healthy partitions, snapshots and the open table
    are unchanged.
    """
    version = store.current()
    if not (corrupt_months := find_corrupt_history_months(version)):
        return []
    log.warning(
        "rebuilding the history parts of %s in %s",
        ", ".join(corrupt_months),
        store.root,
    )
    applied_months = version.applied_months
    if version.has_adopted_starts:
        raise JobError(
            f"{store.root} began with adopted intervals, whose starts no snapshot holds"
        )
    snapshots = version.snapshots(
        applied_months[: applied_months.index(corrupt_months[-1]) + 2]
    )
    rebuilt = build_intervals(snapshots).filter(
        F.col("valid_to_month").isin(corrupt_months)
    )
    version.with_interval_parts(rebuilt, replacing=corrupt_months).publish()
    return corrupt_months


def _require_applied(version: StoreVersion, month: str) -> None:
    if require_month(month) not in version.applied_months:
        raise JobError(f"{month} is not among the months applied to {version.root.uri}")
