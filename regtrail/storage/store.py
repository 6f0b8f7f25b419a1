"""The history store: monthly snapshots, the open table and one partition per closing month."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regtrail.errors import JobError, MissingDataError
from regtrail.functions.months import OPEN_END_MONTH, require_month
from regtrail.operators.intervals import History
from regtrail.operators.snapshots import Snapshots
from regtrail.schemas import INTERVAL_SCHEMA, PAIR, SNAPSHOT_COLUMNS, SNAPSHOT_SCHEMA
from regtrail.storage.health import count_if_readable, require_files
from regtrail.storage.paths import StoragePath
from regtrail.storage.versions import COMPRESSION, Version, scan_parquet

SNAPSHOTS = "snapshots"
INTERVALS = "intervals"
# Tables for the status of every unpacked download and for the pairs of incomplete months.
DOWNLOADS = "downloads"
PENDING_PAIRS = "waiting_pairs"
# Partitions of the intervals table are named by closing month, except for the open table and the
# empty closed history of a new store.
OPEN = "open"
NONE_CLOSED = "none_closed"


def interval_partition() -> Column:
    """Return the partition expression for an interval: its closing month, or ``OPEN``."""
    return F.coalesce("valid_to_month", F.lit(OPEN))


def read_open_table(spark: SparkSession, location: str) -> DataFrame:
    """Read an open table. Fail on missing data, which would look like a registry with no codes."""
    return scan_parquet(spark, INTERVAL_SCHEMA, [require_files(spark, location)])


def read_closed_partitions(
    spark: SparkSession, location: str, min_bytes: int = 0
) -> DataFrame:
    """Read closed intervals from a file, folder or glob. No files means no closed intervals.

    Raises ``MissingDataError`` if any file is zero bytes or the total size is below ``min_bytes``.
    """
    sizes = [size for _, size in StoragePath(spark, location).data_files()]
    if 0 in sizes or sum(sizes) < min_bytes:
        raise MissingDataError(f"{location} has missing, cut or zero-byte files")
    return scan_parquet(spark, INTERVAL_SCHEMA, [location] if sizes else [])


def read_history(spark: SparkSession, open_path: str, closed_path: str) -> History:
    """Read a history from plain Parquet files outside a store."""
    return History(
        read_open_table(spark, open_path), read_closed_partitions(spark, closed_path)
    )


class StoreVersion(Version):
    """One consistent state of a history store."""

    @property
    def applied_months(self) -> list[str]:
        """The published months applied to the intervals. The open table is as of the last one."""
        return self.notes.get("applied_months", [])

    @property
    def has_adopted_starts(self) -> bool:
        """Whether intervals may start before the store's earliest snapshot."""
        return self.notes.get("adopted_starts", False)

    def adopted_tables_reach(self, month: str) -> bool:
        """Return whether an adopted table may contain intervals valid in ``month`` or later."""
        adopted = self.notes.get("adopted_closed")
        return bool(adopted) and (
            adopted["before"] > month or OPEN not in self.parts(INTERVALS)
        )

    @property
    def open_location(self) -> str | None:
        return next(
            iter(self.folders(INTERVALS, [OPEN])), self.notes.get("adopted_open")
        )

    def snapshots(self, months: Sequence[str] | None = None) -> Snapshots:
        """Read the stored snapshots for the given months (default: all).

        A corrupt snapshot fails here, before its missing rows can wrongly close intervals.
        """
        stored_months = self.parts(SNAPSHOTS)
        months = stored_months if months is None else list(months)
        if missing := sorted(set(months) - set(stored_months)):
            raise MissingDataError(
                f"{self.root.uri} has no snapshot of {', '.join(missing)}"
            )
        return Snapshots(self.read(SNAPSHOTS, SNAPSHOT_SCHEMA, months), months)

    def open_table_is_readable(self) -> bool:
        if self.open_location is None or self.damaged_parts(INTERVALS, [OPEN]):
            return False
        return count_if_readable(self.spark, self.open_location) is not None

    def open_table(self) -> DataFrame:
        if self.open_location is None:
            raise MissingDataError(f"{self.root.uri} has no open table")
        if OPEN in self.parts(INTERVALS):
            return self.read(INTERVALS, INTERVAL_SCHEMA, [OPEN])
        return read_open_table(self.spark, self.open_location)

    def closing_months(self) -> list[str]:
        return [
            name for name in self.parts(INTERVALS) if name not in (OPEN, NONE_CLOSED)
        ]

    def adopted_closed(self) -> DataFrame:
        """Return the closed intervals that are still read from an adopted (external) table."""
        if not (adopted := self.notes.get("adopted_closed")):
            return scan_parquet(self.spark, INTERVAL_SCHEMA, [])
        closed = read_closed_partitions(
            self.spark, adopted["location"], adopted.get("bytes", 0)
        )
        return closed.filter(F.col("valid_to_month") < adopted["before"])

    def history(self, since: str = "") -> History:
        """Read open and closed intervals, pruning partitions that closed before ``since``."""
        partitions = [month for month in self.closing_months() if month >= since] or [
            NONE_CLOSED
        ]
        closed = self.read(INTERVALS, INTERVAL_SCHEMA, partitions).unionByName(
            self.adopted_closed()
        )
        return History(self.open_table(), closed)

    def intervals(self) -> DataFrame:
        """Return all intervals as one DataFrame, empty if no month has been applied yet."""
        if not self.applied_months:
            return scan_parquet(self.spark, INTERVAL_SCHEMA, [])
        return self.history().intervals()

    def with_snapshots(
        self, snapshots: Snapshots, compression: str = COMPRESSION, ranged: bool = False
    ) -> Self:
        """Write the snapshots, replacing each month's partition. Empty months are recorded too."""
        months = snapshots.months
        df = snapshots.rows.select(SNAPSHOT_COLUMNS)
        # Sorting is a third faster when the leading sort key is not a constant column.
        partition = months[0] if len(months) == 1 else F.col("snapshot_month")
        return (
            self.without(SNAPSHOTS, months)
            .with_folders(SNAPSHOTS, {month: [] for month in months})
            .with_rows(SNAPSHOTS, df, partition, PAIR, compression, ranged)
        )

    def with_open_table(self, open_table: DataFrame) -> Self:
        return self.without(INTERVALS, [OPEN]).with_rows(
            INTERVALS, open_table, OPEN, order=PAIR
        )

    def with_interval_parts(
        self, intervals: DataFrame, replacing: Sequence[str], ranged: bool = False
    ) -> Self:
        """Write open and closed intervals in one pass, superseding the ``replacing`` partitions."""
        version = self.without(INTERVALS, replacing)
        version = version.with_rows(
            INTERVALS, intervals, interval_partition(), PAIR, ranged=ranged
        )
        if OPEN in replacing and OPEN not in version.parts(INTERVALS):
            version = version._with_empty_part(OPEN)
        return version

    def with_all_intervals(self, intervals: DataFrame) -> Self:
        """Replace the entire history with ``intervals``."""
        version = self.without_adopted_tables()
        version = version.with_interval_parts(intervals, [OPEN, *self.parts(INTERVALS)])
        return (
            version
            if version.closing_months()
            else version._with_empty_part(NONE_CLOSED)
        )

    def _with_empty_part(self, partition: str) -> Self:
        """Write a schema-only file to distinguish an empty partition from missing data."""
        return self.with_rows(
            INTERVALS, scan_parquet(self.spark, INTERVAL_SCHEMA, []), partition
        )

    def without_closures_from(self, month: str) -> Self:
        """Drop the closed intervals that end in ``month`` or later."""
        version = self.without(
            INTERVALS, [m for m in self.closing_months() if m >= month]
        )
        if adopted := self.notes.get("adopted_closed"):
            adopted = adopted | {"before": min(adopted["before"], month)}
            return version.with_notes(adopted_closed=adopted)
        return version

    def without_adopted_tables(self) -> Self:
        return self.with_notes(adopted_open=None, adopted_closed=None)

    def with_applied_months(self, months: Iterable[str]) -> Self:
        return self.with_notes(applied_months=sorted(set(months)))


@dataclass(frozen=True)
class HistoryStore:
    """The history store at ``root``. Supports one writer at a time and any number of readers."""

    spark: SparkSession
    root: str

    def current(self) -> StoreVersion:
        return StoreVersion.latest(self.spark, self.root)

    def adopt(
        self, open_path: str | None, closed_path: str, applied_months: Sequence[str]
    ) -> StoreVersion:
        """Initialize the store from external interval tables, without copying or modifying them.

        The tables are as of the last of ``applied_months``. Earlier months are only needed for
        repairs that go back that far.
        """
        version = self.current()
        if version.applied_months:
            raise JobError(f"{self.root} already holds a history")
        open_path = open_path and StoragePath(self.spark, open_path).absolute()
        location = StoragePath(self.spark, closed_path)
        total_bytes = sum(size for _, size in location.data_files())
        metadata = {
            "location": location.absolute(),
            "before": OPEN_END_MONTH,
            "bytes": total_bytes,
        }
        version = version.with_notes(
            adopted_open=open_path, adopted_closed=metadata, adopted_starts=True
        )
        return version.with_applied_months(map(require_month, applied_months)).publish()
