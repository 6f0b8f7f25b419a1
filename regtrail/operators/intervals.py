"""Query and repair validity intervals. Both bounds are inclusive; a null end means still open."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regtrail.functions.months import (
    OPEN_END_MONTH,
    max_month,
    min_month,
    months_spanned,
    require_month,
)
from regtrail.operators.snapshots import Snapshots, collect_distinct_months
from regtrail.schemas import INTERVAL_COLUMNS, PAIR


def is_open() -> Column:
    return F.col("valid_to_month").isNull()


def interval_end() -> Column:
    """Return ``valid_to_month``, replacing null with a sentinel that sorts after every month."""
    return F.coalesce("valid_to_month", F.lit(OPEN_END_MONTH))


def covers_month(month: Column | str) -> Column:
    return (F.col("valid_from_month") <= month) & (
        is_open() | (F.col("valid_to_month") >= month)
    )


@dataclass(frozen=True)
class History:
    """Open and closed intervals, held separately so that current lookups scan only open ones."""

    open: DataFrame
    closed: DataFrame

    def intervals(self) -> DataFrame:
        return self.open.select(INTERVAL_COLUMNS).unionByName(
            self.closed.select(INTERVAL_COLUMNS)
        )

    def during(self, start_month: str, end_month: str) -> "History":
        """Filter both tables to the intervals overlapping ``start_month`` to ``end_month``."""
        started = F.col("valid_from_month") <= require_month(end_month)
        not_ended = F.col("valid_to_month") >= require_month(start_month)
        return History(
            self.open.filter(started), self.closed.filter(started & not_ended)
        )

    def as_of(self, month: str) -> "History":
        """Return the intervals that cover ``month``."""
        return self.during(month, month)

    def named_months(self) -> list[str]:
        """Return every month in which an interval starts or ends."""
        bounds = F.array(
            "valid_from_month", F.coalesce("valid_to_month", "valid_from_month")
        )
        return collect_distinct_months(self.intervals(), F.explode(bounds))


def dedupe_open(intervals: DataFrame) -> DataFrame:
    """Deduplicate to one open interval per pair, keeping the earliest start month."""
    return intervals.groupBy(PAIR).agg(
        min_month("valid_from_month").alias("valid_from_month"),
        F.lit(None).cast("string").alias("valid_to_month"),
    )


def merge_intervals(
    intervals: DataFrame, reach: Callable[[Column], Column] = lambda end: end
) -> DataFrame:
    """Merge each pair's connected intervals (gaps and islands), counting them in ``source_rows``.

    ``reach`` maps an end month to the latest start month that can merge with it. By default, only
    overlapping intervals merge. A pair has at most one interval per closing month, so the number
    of months bounds the size of each window partition.
    """
    by_start = Window.partitionBy(PAIR).orderBy("valid_from_month", "valid_to_month")
    preceding = by_start.rowsBetween(Window.unboundedPreceding, -1)
    is_connected = F.col("valid_from_month") <= reach(
        F.max(interval_end()).over(preceding)
    )
    return (
        intervals.withColumn("starts", ~F.coalesce(is_connected, F.lit(False)))
        .withColumn("island", F.count_if("starts").over(by_start))
        .groupBy(*PAIR, "island")
        .agg(
            min_month("valid_from_month").alias("valid_from_month"),
            F.when(~F.bool_or(is_open()), max_month("valid_to_month")).alias(
                "valid_to_month"
            ),
            F.count("*").alias("source_rows"),
        )
        .drop("island")
    )


def withdraw_month(
    intervals: DataFrame, month: str, prev_month: str, next_month: str
) -> DataFrame:
    """Rewrite the intervals as if ``month`` had never been published.

    ``prev_month`` and ``next_month`` are the published months immediately before and after it.
    """
    start = F.col("valid_from_month")
    end = F.col("valid_to_month")
    adjusted = intervals.filter(
        ~((start == month) & end.eqNullSafe(month))
    ).withColumns(
        {
            "valid_from_month": F.when(start == month, next_month).otherwise(start),
            "valid_to_month": F.when(end == month, prev_month).otherwise(end),
        }
    )
    merged = merge_intervals(
        adjusted, lambda m: F.when(m == prev_month, next_month).otherwise(m)
    )
    return merged.select(INTERVAL_COLUMNS)


def compute_late_corrections(
    intervals: DataFrame, late_snapshots: Snapshots
) -> DataFrame:
    """Return the intervals to ``delete`` and ``insert`` to add late-arriving pairs to the history.

    ``late_snapshots.months`` must list all applied months. Each late pair becomes a one-month
    interval that merges with those of adjacent published months, so no snapshot is reread.
    """
    affected = intervals.join(late_snapshots.rows, PAIR, "left_semi")
    late_intervals = late_snapshots.rows.select(
        *PAIR,
        F.col("snapshot_month").alias("valid_from_month"),
        late_snapshots.closing_month_at(late_snapshots.ordinal()).alias(
            "valid_to_month"
        ),
    )
    published_months = F.lit([*late_snapshots.months, OPEN_END_MONTH])

    def next_published_month(end: Column) -> Column:
        return F.coalesce(
            F.array_min(F.filter(published_months, lambda month: month > end)), end
        )

    corrected = merge_intervals(
        affected.unionByName(late_intervals), next_published_month
    )
    return (
        corrected.select(*INTERVAL_COLUMNS, F.lit(1).alias("balance"))
        .unionByName(affected.withColumn("balance", F.lit(-1)))
        .groupBy(INTERVAL_COLUMNS)
        .agg(F.sum("balance").alias("balance"))
        .filter(F.col("balance") != 0)
        .withColumn(
            "correction", F.when(F.col("balance") > 0, "insert").otherwise("delete")
        )
        .drop("balance")
    )


def apply_corrections(intervals: DataFrame, corrections: DataFrame) -> DataFrame:
    """Apply the ``delete`` and ``insert`` rows of ``corrections`` to ``intervals``."""
    deletes = corrections.filter(F.col("correction") == "delete").withColumn(
        "end", interval_end()
    )
    inserts = corrections.filter(F.col("correction") == "insert")
    retained = intervals.withColumn("end", interval_end()).join(
        deletes, [*PAIR, "valid_from_month", "end"], "left_anti"
    )
    return retained.select(INTERVAL_COLUMNS).unionByName(
        inserts.select(INTERVAL_COLUMNS)
    )


def find_overlaps(history: History) -> DataFrame:
    """Return one row per overlap between two intervals of a pair, the earlier-ending one first."""

    def prefix_bounds(intervals: DataFrame, prefix: str) -> DataFrame:
        renames = {
            "valid_from_month": f"{prefix}_from",
            "valid_to_month": f"{prefix}_to",
        }
        return intervals.withColumnsRenamed(renames)

    ends_inside_second = (F.col("second_from") <= F.col("first_to")) & (
        F.col("first_to") < F.coalesce("second_to", F.lit(OPEN_END_MONTH))
    )
    overlap_months = months_spanned(F.greatest("first_from", "second_from"), "first_to")
    return (
        prefix_bounds(history.closed, "first")
        .join(prefix_bounds(history.intervals(), "second"), PAIR)
        .filter(ends_inside_second)
        .withColumn("overlap_months", overlap_months)
    )


def restore_snapshot(history: History, month: str) -> DataFrame:
    """Return each pair valid in ``month``, with its start month and whether it is valid now."""
    intervals = History(history.open, history.as_of(month).closed).intervals()
    return (
        intervals.groupBy(PAIR)
        .agg(
            min_month(F.when(covers_month(month), F.col("valid_from_month"))).alias(
                "held_since"
            ),
            F.bool_or(is_open()).alias("held_now"),
        )
        .filter(F.col("held_since").isNotNull())
    )
