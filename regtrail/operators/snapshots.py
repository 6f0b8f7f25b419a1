"""Operators that derive intervals and change events from monthly snapshots.

Most operators start with a single aggregation that reduces all snapshots to one *presence* bitmap
per pair, a string with one character per published month: ``1101`` means present, present, absent,
present. Consecutive runs, changes and gaps are derived from that string, so the number of shuffles
does not grow with the number of months, and duplicate rows are combined before the shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import batched

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regtrail.functions.months import min_month, require_month, select_months
from regtrail.functions.text import count_occurrences
from regtrail.schemas import PAIR
from regtrail.storage.scratch import scratch_table

# Number of months packed into each 64-bit mask in the presence aggregation.
MONTHS_PER_MASK = 60
# Each range partition writes one file per month, so small tables should use few partitions. This
# many snapshot rows is about 1 MB of shuffle data, the minimum partition size after AQE coalescing.
MIN_RANGE_ROWS = 1 << 16


def collect_distinct_months(rows: DataFrame, column: Column | str) -> list[str]:
    """Collect a column's distinct months in ascending order. Low cardinality makes this safe."""
    return sorted(
        require_month(month) for (month,) in rows.select(column).distinct().collect()
    )


def filter_latest_dump(records: DataFrame) -> DataFrame:
    """Return the records for the latest ``dump_month``."""
    return records.filter(
        F.col("dump_month").isin(collect_distinct_months(records, "dump_month")[-1:])
    )


@dataclass(frozen=True)
class Snapshots:
    """Rows with a ``snapshot_month``, and the published months in ascending order.

    Months are tracked separately from the rows because a published month can be empty. An empty
    month closes every interval, whereas an unpublished month closes none.
    """

    rows: DataFrame
    months: Sequence[str]

    @classmethod
    def of(cls, rows: DataFrame) -> Snapshots:
        """Create snapshots, inferring the published months from ``rows``."""
        return cls(rows, collect_distinct_months(rows, "snapshot_month"))

    def only(self, months: Sequence[str]) -> Snapshots:
        return Snapshots(
            self.rows.filter(F.col("snapshot_month").isin(*months)), months
        )

    def between(self, start: str | None, end: str | None = None) -> Snapshots:
        """Return the snapshots from ``start`` to ``end``, inclusive. At least one must exist."""
        return self.only(select_months(self.months, start, end))

    def latest(self) -> DataFrame:
        return self.only(self.months[-1:]).rows

    def ordinal(self) -> Column:
        """Return the zero-based index of each row's month among the published months."""
        return (
            F.array_position(
                _string_array_literal(self.months), F.col("snapshot_month")
            )
            - 1
        ).cast("int")

    def month_at(self, ordinal: Column | str) -> Column:
        """Return the published month at ``ordinal``, or null if out of bounds."""
        return F.get(_string_array_literal(self.months), ordinal)

    def months_from(self, first: Column, last: Column | int) -> Column:
        """Return an array of the published months from ordinal ``first`` to ``last``, inclusive."""
        return F.slice(_string_array_literal(self.months), first + 1, last - first + 1)

    def closing_month_at(self, ordinal: Column | str) -> Column:
        """Return the end month of an interval last seen at ``ordinal``, or null if still open."""
        return F.get(_string_array_literal(self.months[:-1]), ordinal)

    def sequence(self) -> DataFrame:
        """Return ``ordinal, snapshot_month, prev_month`` for the sequence of published months."""
        ordinal = F.col("id").cast("int")
        return self.rows.sparkSession.range(len(self.months), numPartitions=1).select(
            ordinal.alias("ordinal"),
            self.month_at(ordinal).alias("snapshot_month"),
            self.month_at(ordinal - 1).alias("prev_month"),
        )


def presence(
    snapshots: Snapshots, keys: Sequence[str] = PAIR, *extra_aggs: Column
) -> DataFrame:
    """Group by ``keys`` and compute the ``presence`` bitmap and any ``extra_aggs``."""
    masks = [
        _presence_bitmap(months)
        for months in batched(snapshots.months, MONTHS_PER_MASK)
    ]
    return snapshots.rows.groupBy(*keys).agg(
        F.concat(*masks).alias("presence"), *extra_aggs
    )


def _presence_bitmap(months: Sequence[str]) -> Column:
    # The earliest month gets the highest bit. Months outside this batch get bit 0, which is
    # shifted out.
    bit = F.array_position(
        _string_array_literal(months[::-1]), F.col("snapshot_month")
    ).cast("int")
    mask = F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit))
    return F.lpad(F.bin(F.shiftright(F.zeroifnull(mask), 1)), len(months), "0")


def explode_runs(presence_df: DataFrame) -> DataFrame:
    """Explode to one row per run of 1s in ``presence``, with ``first`` and ``last`` ordinals."""
    padded = F.concat(F.lit("0"), "presence", F.lit("0"))
    placeholders = F.array_repeat(F.lit(0), count_occurrences(padded, "01"))

    def find_boundary(pattern: str) -> Column:
        prefix = F.call_function(
            "substring_index", padded, F.lit(pattern), F.col("run_no") + 1
        )
        return F.octet_length(prefix)

    return (
        presence_df.select("*", F.posexplode(placeholders).alias("run_no", "slot"))
        .withColumns({"first": find_boundary("01"), "last": find_boundary("10") - 1})
        .drop("slot")
    )


def deduplicate_snapshots(
    snapshots: Snapshots, keys: Sequence[str] = PAIR, ranged: bool = False
) -> Snapshots:
    """Deduplicate each month on ``keys``, avoiding the per-month state that ``distinct`` keeps.

    If ``ranged``, the result is range-partitioned by ``keys``. Repartitioning goes through a
    scratch table and happens before each key's row is exploded into months.
    """
    presence_df = presence(snapshots, keys)
    if ranged:
        presence_df = _repartition_by_key_range(
            presence_df, keys, len(snapshots.months)
        )
    return snapshots_from_presence(presence_df, snapshots, keys)


def _repartition_by_key_range(
    presence_df: DataFrame, keys: Sequence[str], month_count: int
) -> DataFrame:
    """Range-partition by ``keys``, sizing partitions by their row count after the explode.

    Each stays within one shuffle partition's share of the rows, even if its keys appear in every
    month. AQE would size partitions before the explode and make them far too large.
    """
    exploded_count = F.zeroifnull(F.sum(count_occurrences(F.col("presence"), "1")))
    materialized = scratch_table(presence_df, held=exploded_count)
    shuffle_partitions = int(
        presence_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    rows_per_partition = max(
        materialized.totals["held"] / shuffle_partitions, MIN_RANGE_ROWS
    )
    num_partitions = math.ceil(materialized.count * month_count / rows_per_partition)
    return materialized.rows.repartitionByRange(max(num_partitions, 1), *keys)


def build_intervals(snapshots: Snapshots, keys: Sequence[str] = PAIR) -> DataFrame:
    """Build one inclusive interval per maximal run of published months containing the ``keys``."""
    return intervals_from_presence(presence(snapshots, keys), snapshots, keys)


def snapshots_from_presence(
    presence_df: DataFrame, snapshots: Snapshots, keys: Sequence[str] = PAIR
) -> Snapshots:
    months = F.explode(snapshots.months_from(F.col("first"), F.col("last")))
    rows = explode_runs(presence_df).select(months.alias("snapshot_month"), *keys)
    return Snapshots(rows, snapshots.months)


def intervals_from_presence(
    presence_df: DataFrame, snapshots: Snapshots, keys: Sequence[str] = PAIR
) -> DataFrame:
    return explode_runs(presence_df).select(
        *keys,
        snapshots.month_at("first").alias("valid_from_month"),
        snapshots.closing_month_at("last").alias("valid_to_month"),
    )


def extend_intervals(
    open_table: DataFrame,
    as_of_month: str,
    new_snapshots: Snapshots,
    keys: Sequence[str] = PAIR,
    ranged: bool = False,
) -> DataFrame:
    """Apply any number of ``new_snapshots`` to an open table that reflects ``as_of_month``.

    Returns the newly closed intervals and the new open table. The existing open table is treated
    as an additional snapshot whose intervals keep their original start months.

    If ``ranged``, the single shuffle range-partitions by the keys, so a sorted write needs no second
    shuffle. This skips map-side aggregation, which only helps with multiple months anyway.
    """
    open_rows = open_table.select(
        *keys, "valid_from_month", F.lit(as_of_month).alias("snapshot_month")
    )
    rows = open_rows.unionByName(
        new_snapshots.rows.select(*keys, "snapshot_month"), allowMissingColumns=True
    )
    combined = Snapshots(
        rows.repartitionByRange(*keys) if ranged else rows,
        [as_of_month, *new_snapshots.months],
    )
    runs = explode_runs(
        presence(combined, keys, min_month("valid_from_month").alias("open_since"))
    )
    start = F.when(F.col("first") == 0, F.col("open_since")).otherwise(
        combined.month_at("first")
    )
    end = combined.closing_month_at("last")
    return runs.select(
        *keys, start.alias("valid_from_month"), end.alias("valid_to_month")
    )


def create_open_intervals(
    rows: DataFrame, month: str, keys: Sequence[str] = PAIR
) -> DataFrame:
    """Create an open interval starting in ``month`` for each distinct ``keys`` in a snapshot."""
    return rows.dropDuplicates(keys).select(
        *keys,
        F.lit(require_month(month)).alias("valid_from_month"),
        F.lit(None).cast("string").alias("valid_to_month"),
    )


def build_change_events(snapshots: Snapshots, keys: Sequence[str] = PAIR) -> DataFrame:
    """Return ``keys, ordinal, step`` events: +1 when a run starts, -1 the month after it ends."""
    events = F.array(
        F.struct(F.col("first").alias("ordinal"), F.lit(1).alias("step")),
        F.struct((F.col("last") + 1).alias("ordinal"), F.lit(-1).alias("step")),
    )
    runs = explode_runs(presence(snapshots, keys))
    return runs.select(*keys, F.inline(events)).filter(
        F.col("ordinal") < len(snapshots.months)
    )


def build_change_feed(snapshots: Snapshots, keys: Sequence[str] = PAIR) -> DataFrame:
    """Return keys added or removed since the previous published month, skipping the first month."""
    return (
        build_change_events(snapshots, keys)
        .filter(F.col("ordinal") > 0)
        .select(
            snapshots.month_at("ordinal").alias("snapshot_month"),
            *keys,
            snapshots.month_at(F.col("ordinal") - 1).alias("prev_month"),
            F.when(F.col("step") > 0, "added")
            .otherwise("removed")
            .alias("change_type"),
        )
    )


def build_scd2_versions(
    snapshots: Snapshots, key: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Build numbered SCD Type 2 versions, starting one after a gap or a change in ``tracked_cols``.

    Comparison is null-safe. The input must have one row per key and month, which also limits each
    window partition to the number of months.
    """
    window = Window.partitionBy(key).orderBy("ordinal")
    attributes = F.struct(*tracked_cols)
    is_same_version = F.lag("ordinal").over(window).eqNullSafe(F.col("ordinal") - 1) & (
        F.lag(attributes).over(window).eqNullSafe(attributes)
    )
    return (
        snapshots.rows.select(key, *tracked_cols, snapshots.ordinal().alias("ordinal"))
        .withColumn("starts", ~is_same_version)
        .withColumn("version_no", F.count_if("starts").over(window).cast("int"))
        .groupBy(key, "version_no", *tracked_cols)
        .agg(
            snapshots.month_at(F.min("ordinal")).alias("valid_from_month"),
            snapshots.closing_month_at(F.max("ordinal")).alias("valid_to_month"),
        )
        .select(key, "version_no", "valid_from_month", "valid_to_month", *tracked_cols)
    )


def _string_array_literal(values: Sequence[str]) -> Column:
    return F.array_remove(F.split(F.lit(",".join(values)), ","), "")
