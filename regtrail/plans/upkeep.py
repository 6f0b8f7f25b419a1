"""Initialize a history and update it incrementally.

Every job follows write-audit-publish: it writes the closed intervals and the new open table,
validates the open table against the corresponding snapshot, and only then publishes. A job that
fails before publishing is safe to rerun.
"""

import logging
from functools import reduce
from itertools import takewhile

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regtrail.errors import JobError, MissingDataError, ReconciliationError
from regtrail.functions.months import require_month
from regtrail.operators.intervals import is_open
from regtrail.operators.snapshots import (
    Snapshots,
    build_intervals,
    extend_intervals,
    create_open_intervals,
)
from regtrail.schemas import PAIR
from regtrail.storage.store import OPEN, HistoryStore, StoreVersion

log = logging.getLogger(__name__)


def compute_pair_checksums(**tables: DataFrame) -> DataFrame:
    """Return one row with each table's ``<name>_rows`` and a ``<name>_checksum`` of its pairs.

    The checksum is order-independent, so two tables can be compared without shuffling either.
    """
    hashed_dfs, agg_exprs = [], []
    for name, df in tables.items():
        hashed_dfs.append(
            df.select(F.xxhash64(*PAIR).alias("digest"), F.lit(name).alias("source"))
        )
        digest = F.when(F.col("source") == name, F.col("digest"))
        agg_exprs.append(F.count(digest).alias(f"{name}_rows"))
        agg_exprs.append(F.bit_xor(digest).alias(f"{name}_checksum"))
    return reduce(DataFrame.union, hashed_dfs).agg(*agg_exprs)


def validate_open_table(version: StoreVersion, snapshot: DataFrame) -> StoreVersion:
    """Return ``version`` if its written open table has exactly one row per ``snapshot`` pair."""
    # The distinct() shuffle only runs if the snapshot has duplicates or there is a real mismatch.
    for pairs in (snapshot, snapshot.select(PAIR).distinct()):
        (stats,) = compute_pair_checksums(
            open=version.open_table(), snapshot=pairs
        ).collect()
        if (stats.open_rows, stats.open_checksum) == (
            stats.snapshot_rows,
            stats.snapshot_checksum,
        ):
            return version
    raise ReconciliationError(
        f"the open table ({stats.open_rows} rows) differs from the snapshot of"
        f" {version.applied_months[-1]} ({stats.snapshot_rows} pairs); nothing was published"
    )


def stage_history(version: StoreVersion, snapshots: Snapshots) -> StoreVersion:
    """Overwrite the history with one built from ``snapshots``, without publishing it."""
    if not snapshots.months:
        raise MissingDataError("there is no snapshot to build a history from")
    if len(snapshots.months) == 1:
        intervals = create_open_intervals(snapshots.rows, snapshots.months[0])
    else:
        intervals = build_intervals(snapshots)
    return stage_intervals(version, intervals, snapshots)


def stage_intervals(
    version: StoreVersion, intervals: DataFrame, snapshots: Snapshots
) -> StoreVersion:
    """Stage precomputed ``intervals`` as the full history; see ``stage_history``."""
    version = version.with_all_intervals(intervals).with_notes(adopted_starts=False)
    return validate_open_table(
        version.with_applied_months(snapshots.months), snapshots.latest()
    )


def build_history(store: HistoryStore, snapshots: Snapshots) -> StoreVersion:
    """Replace the store's history with one built from any number of monthly ``snapshots``."""
    return stage_history(store.current(), snapshots).publish()


def stage_open_table(version: StoreVersion, snapshots: Snapshots) -> StoreVersion:
    """Write the open table derived from ``snapshots``, without publishing it.

    Start months are exact within the snapshot range; earlier starts are clamped to its first month.
    """
    version = version.with_open_table(build_intervals(snapshots).filter(is_open()))
    version = version.with_applied_months([*version.applied_months, *snapshots.months])
    return validate_open_table(version, snapshots.latest())


def recover_open_table(
    store: HistoryStore, snapshots: Snapshots | None = None
) -> StoreVersion:
    """Rebuild a lost open table from the retained snapshots, leaving closed intervals unchanged."""
    version = store.current()
    return stage_open_table(
        version, _get_contiguous_snapshots(version, snapshots or version.snapshots())
    ).publish()


def stage_catch_up(version: StoreVersion, snapshots: Snapshots) -> StoreVersion:
    """Apply all snapshots after the last applied month, without publishing the result.

    An open table that is missing, zero bytes or corrupt is first rebuilt from the snapshots.
    """
    if not version.applied_months:
        return stage_history(version, snapshots)
    last_applied_month = version.applied_months[-1]
    if not version.open_table_is_readable():
        log.warning("rebuilding the unreadable open table of %s", version.root.uri)
        version = stage_open_table(
            version, _get_contiguous_snapshots(version, snapshots)
        )
    # Intervals closed in or after the last applied month can only come from a failed update.
    version = version.without_closures_from(last_applied_month)
    pending = snapshots.only(
        [month for month in snapshots.months if month > last_applied_month]
    )
    if not pending.months:
        return version
    ranged = len(pending.months) == 1
    intervals = extend_intervals(
        version.open_table(), last_applied_month, pending, PAIR, ranged
    )
    version = version.with_interval_parts(intervals, [OPEN], ranged)
    version = version.with_applied_months([*version.applied_months, *pending.months])
    return validate_open_table(version, pending.latest())


def catch_up(store: HistoryStore, snapshots: Snapshots | None = None) -> StoreVersion:
    """Apply all pending snapshots in a single pass, using the store's snapshots by default.

    Earlier history partitions are unchanged, and already applied months are skipped.
    Closed intervals left by a failed update are dropped, even if no month is pending.
    """
    version = store.current()
    staged = stage_catch_up(version, snapshots or version.snapshots())
    return version if staged == version else staged.publish()


def advance(
    store: HistoryStore, month: str, snapshots: Snapshots | None = None
) -> StoreVersion:
    """Apply ``month``, which must be the next published month. This update is idempotent."""
    version = store.current()
    snapshots = snapshots or version.snapshots()
    if not version.applied_months:
        raise MissingDataError(f"{store.root} has no history to advance")
    last_applied_month = version.applied_months[-1]
    if missing_months := sorted(
        {last_applied_month, require_month(month)} - set(snapshots.months)
    ):
        raise MissingDataError(
            f"the step needs the snapshot of {' and '.join(missing_months)}"
        )
    if month < last_applied_month or any(
        last_applied_month < m < month for m in snapshots.months
    ):
        raise JobError(
            f"{month} is not the next published month after {last_applied_month}"
        )
    return catch_up(store, snapshots.between(None, month))


def _get_contiguous_snapshots(version: StoreVersion, snapshots: Snapshots) -> Snapshots:
    """Return the contiguous sequence of snapshots ending at the last applied month."""
    applied_months = version.applied_months or snapshots.months
    months = sorted(
        takewhile(lambda month: month in snapshots.months, reversed(applied_months))
    )
    if not months:
        raise MissingDataError(
            "the open table cannot be rebuilt without its month's snapshot"
        )
    return snapshots.only(months)
