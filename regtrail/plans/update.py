"""Scheduled incremental update: load new downloads, apply complete months and merge late shards.

The store tracks every unpacked download and buffers the pairs of months that are still missing a
shard. A run therefore needs no other state from the previous run, unpacks each download once, and
produces the same history whether it runs after every download or only after the last.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regtrail.functions.months import OPEN_END_MONTH, min_month
from regtrail.operators.records import monthly_pairs
from regtrail.operators.snapshots import (
    Snapshots,
    collect_distinct_months,
    deduplicate_snapshots,
)
from regtrail.plans.repair import stage_late_pairs
from regtrail.plans.upkeep import stage_catch_up
from regtrail.schemas import PAIR_FIELDS, SNAPSHOT_SCHEMA, build_string_schema
from regtrail.sources.archives import (
    DOWNLOAD,
    FILE,
    SOUND,
    only_downloads,
    shard_downloads,
    unpack_shards,
)
from regtrail.storage.scratch import scratch_scope, scratch_table
from regtrail.storage.store import (
    DOWNLOADS,
    SNAPSHOTS,
    PENDING_PAIRS,
    HistoryStore,
    StoreVersion,
)
from regtrail.storage.versions import COMPRESSION, scan_parquet

log = logging.getLogger(__name__)

DOWNLOADS_SCHEMA = build_string_schema(*DOWNLOAD, "status")


@dataclass(frozen=True)
class UpdateResult:
    version: StoreVersion
    # The first published month that is incomplete.
    stopped_at: str | None
    # Status of that month's pending shards: ``missing``, or the latest download's error status.
    awaited: dict[str, str]

    def describe_wait(self) -> str:
        return ", ".join(
            f"{name} is {status}" for name, status in sorted(self.awaited.items())
        )


def update_from_archives(
    store: HistoryStore,
    archives: DataFrame,
    listed_shards: DataFrame | None = None,
    compression: str = COMPRESSION,
) -> UpdateResult:
    """Apply published months after the last applied one, stopping before the first incomplete one.

    ``listed_shards`` is the publisher's ``release_month, file_name`` listing and defaults to the
    landed files. A month is complete once each listed file has a valid download. Its snapshot
    combines all valid shards, listed or not. A shard that arrives after its month was applied
    corrects the history, provided that the store has that month's snapshot.

    All changes are published as a single version. Nothing is published if there are no changes.
    """
    base_version = store.current()
    shards = shard_downloads(archives)
    expected_shards = (
        shards.select(FILE)
        if listed_shards is None
        else listed_shards.select("release_month", "file_name")
    )
    last_applied_month = max(base_version.applied_months, default="")
    expected_shards = expected_shards.toDF(*FILE).filter(
        F.col("folder_name") > last_applied_month
    )
    pending_months = collect_distinct_months(expected_shards, "folder_name")
    correctable_months = [
        month
        for month in base_version.applied_months
        if month in base_version.parts(SNAPSHOTS)
    ]

    with scratch_scope():
        version, new_pairs = _load_new_downloads(
            base_version, shards, correctable_months, pending_months
        )
        is_loaded = _in_months([*version.parts(PENDING_PAIRS), *new_pairs.months])
        stopped_at, pending_shards = _find_first_incomplete_month(
            read_downloads(version).filter(is_loaded), expected_shards
        )
        ready_months = [
            month for month in pending_months if month < (stopped_at or OPEN_END_MONTH)
        ]
        if last_applied_month:
            version = version.without_closures_from(last_applied_month)
            if not version.open_table_is_readable():
                version = stage_catch_up(version, version.snapshots(correctable_months))
        if late_months := [
            month for month in new_pairs.months if month <= last_applied_month
        ]:
            version, _ = stage_late_pairs(
                version, new_pairs.only(late_months), compression
            )
        if ready_months:
            rows = version.read(
                PENDING_PAIRS, SNAPSHOT_SCHEMA, ready_months
            ).unionByName(new_pairs.rows)
            snapshots = deduplicate_snapshots(
                Snapshots(rows, ready_months).only(ready_months)
            )
            version = version.with_snapshots(snapshots, compression).without(
                PENDING_PAIRS, ready_months
            )
            version = stage_catch_up(version, version.snapshots(ready_months))
        if deferred_months := [
            month
            for month in new_pairs.months
            if month not in late_months + ready_months
        ]:
            version = version.with_folders(
                PENDING_PAIRS, {month: [] for month in deferred_months}
            )
            version = version.with_rows(
                PENDING_PAIRS,
                new_pairs.only(deferred_months).rows,
                F.col("snapshot_month"),
            )

    result = UpdateResult(
        base_version if version == base_version else version.publish(),
        stopped_at,
        pending_shards,
    )
    if stopped_at:
        log.warning(
            "%s waits for %s: %s", store.root, stopped_at, result.describe_wait()
        )
    return result


def read_downloads(version: StoreVersion) -> DataFrame:
    """Return each unpacked download with its ``status`` and an ``applied`` flag."""
    is_applied = (F.col("status") == SOUND) & _in_months(version.applied_months)
    return version.read(DOWNLOADS, DOWNLOADS_SCHEMA).withColumn("applied", is_applied)


def _load_new_downloads(
    version: StoreVersion,
    shards: DataFrame,
    correctable_months: list[str],
    pending_months: list[str],
) -> tuple[StoreVersion, Snapshots]:
    """Record new downloads and return their months with the distinct pairs from valid shards."""
    # A rolled-back month is neither applied nor buffered, so it is reloaded.
    tracked_months = [*correctable_months, *version.parts(PENDING_PAIRS)]
    known_downloads = version.read(DOWNLOADS, DOWNLOADS_SCHEMA).filter(
        _in_months(tracked_months)
    )
    download_keys = shards.filter(
        _in_months(correctable_months + pending_months)
    ).select(DOWNLOAD)
    new_downloads = scratch_table(
        download_keys.join(known_downloads, DOWNLOAD, "left_anti")
    )
    if not new_downloads.count:
        return version, Snapshots(scan_parquet(version.spark, SNAPSHOT_SCHEMA, []), [])

    months = collect_distinct_months(new_downloads.rows, "folder_name")
    unpacked = unpack_shards(
        only_downloads(shards.filter(_in_months(months)), new_downloads), PAIR_FIELDS
    )
    download_log = known_downloads.unionByName(
        unpacked.statuses().drop("unpack_id")
    ).distinct()
    pairs = scratch_table(monthly_pairs(unpacked.records())).rows
    return version.without(DOWNLOADS).with_rows(DOWNLOADS, download_log), Snapshots(
        pairs, months
    )


def _find_first_incomplete_month(
    downloads: DataFrame, expected_shards: DataFrame
) -> tuple[str | None, dict[str, str]]:
    """Return the first month with expected shards lacking a valid download, and their statuses."""
    is_valid = F.col("status") == SOUND
    best_status = F.max_by("status", F.struct(is_valid, "download")).alias("status")
    shard_statuses = downloads.groupBy(FILE).agg(best_status)
    pending_shards = (
        expected_shards.join(shard_statuses, FILE, "left")
        .fillna("missing", "status")
        .filter(~is_valid)
    )
    if not (month := pending_shards.agg(min_month("folder_name")).first()[0]):
        return None, {}
    return month, dict(
        pending_shards.filter(_in_months([month]))
        .select("file_name", "status")
        .collect()
    )


def _in_months(months: list[str]) -> Column:
    return F.col("folder_name").isin(months)
