"""Build and store snapshots and history from monthly dumps."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import takewhile

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regtrail.errors import MissingDataError
from regtrail.functions.months import require_month, select_months
from regtrail.operators.catalog import get_latest_releases
from regtrail.operators.records import extract_monthly_pairs
from regtrail.operators.snapshots import (
    Snapshots,
    collect_distinct_months,
    intervals_from_presence,
    presence,
    snapshots_from_presence,
    deduplicate_snapshots,
)
from regtrail.plans.upkeep import build_history, stage_intervals
from regtrail.schemas import PAIR_FIELDS
from regtrail.sources.archives import (
    DOWNLOAD,
    Unpacked,
    damaged_shards,
    is_damaged,
    is_shard,
    unpack_shards,
)
from regtrail.storage.scratch import scratch_scope, scratch_table, write_report
from regtrail.storage.store import (
    DOWNLOADS,
    SNAPSHOTS,
    PENDING_PAIRS,
    HistoryStore,
    StoreVersion,
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ShardCheck:
    """Shard validation results for the requested months."""

    ready_months: list[str]
    # Months with a corrupt shard or no shards.
    failed_months: list[str]
    # Location of the corrupt shard report, if one was written.
    report: str | None


@dataclass(frozen=True)
class BuildResult:
    version: StoreVersion
    check: ShardCheck
    # The first month that failed validation; the history build stopped before it.
    stopped_at: str | None = None


def snapshots_from_records(
    store: HistoryStore, records: DataFrame, months: Sequence[str] | None = None
) -> StoreVersion:
    """Write a snapshot for each given ``dump_month`` (default: all). Other months are unchanged."""
    if months is None:
        months = collect_distinct_months(records, "dump_month")
    raw_snapshots = _extract_raw_snapshots(records, sorted(map(require_month, months)))
    # Pairs repeat across months, so range-partition them once for all months.
    ranged = len(raw_snapshots.months) > 1
    with scratch_scope():
        snapshots = deduplicate_snapshots(raw_snapshots, ranged=ranged)
        return store.current().with_snapshots(snapshots, ranged=ranged).publish()


def bootstrap(store: HistoryStore, records: DataFrame, month: str) -> StoreVersion:
    """Initialize the history at ``month`` with one open interval per pair and no closed intervals.

    The month's snapshot is built from ``records`` unless it already exists in the store.
    """
    if require_month(month) not in store.current().parts(SNAPSHOTS):
        if records.filter(F.col("dump_month") == month).isEmpty():
            raise MissingDataError(f"there are no records of {month}")
        snapshots_from_records(store, records, [month])
    return build_history(store, store.current().snapshots([month]))


def backfill(
    store: HistoryStore,
    records: DataFrame,
    start: str | None = None,
    end: str | None = None,
) -> StoreVersion:
    """Write the snapshots and full history for the dumps from ``start`` to ``end``."""
    months = select_months(collect_distinct_months(records, "dump_month"), start, end)
    return stage_snapshots_and_history(
        store.current(), _extract_raw_snapshots(records, months)
    ).publish()


def stage_snapshots_and_history(
    version: StoreVersion, raw_snapshots: Snapshots
) -> StoreVersion:
    """Stage snapshots and history from one aggregation. The input may contain duplicate pairs."""
    presence_table = scratch_table(presence(raw_snapshots))
    version = version.with_snapshots(
        snapshots_from_presence(presence_table.rows, raw_snapshots)
    )
    intervals = intervals_from_presence(presence_table.rows, raw_snapshots)
    # Validation only needs the latest month, so read back the snapshot that was just written.
    staged_snapshots = Snapshots(
        version.snapshots(raw_snapshots.months[-1:]).rows, raw_snapshots.months
    )
    version = stage_intervals(version, intervals, staged_snapshots)
    presence_table.discard()
    return version


def list_landed_months(archives: DataFrame) -> list[str]:
    """List the month folders that contain at least one shard."""
    return collect_distinct_months(archives.filter(is_shard()), "folder_name")


def check_shards(
    store: HistoryStore, shard_statuses: DataFrame, months: Sequence[str]
) -> ShardCheck:
    """Validate ``months`` by shard ``status`` and write a report of corrupt shards to the store."""
    corrupt_counts = dict(
        shard_statuses.groupBy("folder_name").agg(F.count_if(is_damaged())).collect()
    )
    ready_months = [month for month in months if corrupt_counts.get(month) == 0]
    failed_months = [month for month in months if month not in ready_months]
    for month in failed_months:
        reason = (
            f"{corrupt_counts[month]} damaged shards"
            if month in corrupt_counts
            else "no shards"
        )
        log.warning("%s cannot be built: it has %s", month, reason)
    report_uri = None
    if any(corrupt_counts.values()):
        version = store.current()
        report_uri = (version.root / version.new_folder("damaged_shards")).uri
        write_report(damaged_shards(shard_statuses), "damaged-shards", report_uri)
    return ShardCheck(ready_months, failed_months, report_uri)


def snapshots_from_archives(
    store: HistoryStore, archives: DataFrame, months: Sequence[str] | None = None
) -> BuildResult:
    """Write a snapshot from the ZIP shards of each given month (default: all landed months).

    A month with a corrupt shard is reported and left unchanged: a partial snapshot would close
    the intervals of every establishment in the missing shard.
    """
    landed_months = list_landed_months(archives)
    months = landed_months if months is None else sorted(map(require_month, months))
    if missing_months := [month for month in months if month not in landed_months]:
        raise MissingDataError(f"there are no shards of {', '.join(missing_months)}")
    with scratch_scope():
        unpacked = _unpack_months(archives, months)
        check = check_shards(store, unpacked.statuses(), months)
        ready_months = check.ready_months
        version = snapshots_from_records(
            store, unpacked.records_of_months(ready_months), ready_months
        )
    return BuildResult(version, check)


def history_from_archives(
    store: HistoryStore, archives: DataFrame, start: str, end: str | None = None
) -> BuildResult:
    """Build snapshots and history for the landed months from ``start`` to ``end``."""
    return _build_months(
        store, archives, select_months(list_landed_months(archives), start, end)
    )


def history_from_catalog(
    store: HistoryStore,
    pages: DataFrame,
    archives: DataFrame,
    start: str,
    end: str | None = None,
) -> BuildResult:
    """Build snapshots and history for the published months from ``start`` to ``end``."""
    published_months = collect_distinct_months(
        get_latest_releases(pages), "release_month"
    )
    if not published_months:
        raise MissingDataError("no crawl found a usable mirror")
    return _build_months(store, archives, select_months(published_months, start, end))


def _build_months(
    store: HistoryStore, archives: DataFrame, months: Sequence[str]
) -> BuildResult:
    """Apply ``months`` until one fails validation; skipping it would produce wrong intervals."""
    with scratch_scope():
        unpacked = _unpack_months(archives, months)
        check = check_shards(store, unpacked.statuses(), months)
        version, stopped_at = store.current(), next(iter(check.failed_months), None)
        if stopped_at:
            log.warning("the history of %s stops before %s", store.root, stopped_at)
        if months_to_apply := list(
            takewhile(lambda month: month in check.ready_months, months)
        ):
            shard_statuses = unpacked.statuses().filter(
                F.col("folder_name").isin(months_to_apply)
            )
            version = version.without(PENDING_PAIRS).without(DOWNLOADS)
            version = version.with_rows(
                DOWNLOADS, shard_statuses.select(*DOWNLOAD, "status")
            )
            raw_snapshots = _extract_raw_snapshots(
                unpacked.records_of_months(months_to_apply), months_to_apply
            )
            version = stage_snapshots_and_history(version, raw_snapshots).publish()
    return BuildResult(version, check, stopped_at)


def _extract_raw_snapshots(records: DataFrame, months: list[str]) -> Snapshots:
    return Snapshots(
        extract_monthly_pairs(records.filter(F.col("dump_month").isin(months))), months
    )


def _unpack_months(archives: DataFrame, months: Sequence[str]) -> Unpacked:
    return unpack_shards(
        archives.filter(F.col("folder_name").isin(*months)), PAIR_FIELDS
    )
