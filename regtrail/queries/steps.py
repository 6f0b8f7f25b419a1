"""Individual steps of cleaning, the monthly update and lookups, for debugging results."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regtrail.functions import codes, keys, text
from regtrail.functions.months import select_months
from regtrail.operators import intervals, lookups, records, snapshots
from regtrail.plans.upkeep import compute_pair_checksums
from regtrail.queries.common import (
    DEFAULT_MONTH,
    read_requested_keys,
    create_empty_store,
    stringify_array_columns,
)
from regtrail.queries.history import get_first_two_months
from regtrail.schemas import CODE_FIELDS, INTERVAL_SCHEMA, KEY_FIELDS
from regtrail.sources.tables import (
    read_intervals,
    read_open_intervals,
    read_snapshots,
    read_table,
    table_location,
)
from regtrail.storage.health import probe_tables
from regtrail.storage.store import INTERVALS


def project_key_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the five key and code fields used to build pairs."""
    return records.select_key_and_code_fields(
        read_table(spark, data_dir, "establishments"), "dump_month"
    )


def digits_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip non-digit characters from each record's key fields."""
    cleaned = {f"{field}_digits": text.digits_only(field) for field in KEY_FIELDS}
    return _select_raw_and_cleaned(spark, data_dir, KEY_FIELDS, **cleaned)


def zero_pad(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left-pad each record's key fields with zeros, without truncating overlong values."""
    widths = zip(KEY_FIELDS, keys.PART_WIDTHS)
    padded = {
        f"{field}_padded": text.zero_pad(text.digits_only(field), width)
        for field, width in widths
    }
    return _select_raw_and_cleaned(spark, data_dir, KEY_FIELDS, **padded)


def compose_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's CNPJ key, or null if it is invalid."""
    return _select_raw_and_cleaned(
        spark, data_dir, KEY_FIELDS, cnpj=records.record_key()
    )


def clean_primary_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's cleaned primary code, or null if it is invalid."""
    return _select_raw_and_cleaned(
        spark, data_dir, CODE_FIELDS[:1], cnae=codes.clean_primary_code(CODE_FIELDS[0])
    )


def clean_secondary_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each record's secondary code field to digits and commas."""
    secondary_codes = codes.clean_secondary_codes(CODE_FIELDS[1])
    return _select_raw_and_cleaned(
        spark, data_dir, CODE_FIELDS[1:], listed=secondary_codes
    )


def merge_code_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each record's primary and secondary codes into one list."""
    return _select_raw_and_cleaned(
        spark, data_dir, CODE_FIELDS, listed=codes.merge_code_fields(*CODE_FIELDS)
    )


def parse_code_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's distinct valid codes in ascending order."""
    sorted_codes = F.sort_array(records.record_codes())
    return stringify_array_columns(
        _select_raw_and_cleaned(spark, data_dir, CODE_FIELDS, cnaes=sorted_codes)
    )


def explode_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode records with a valid key into one row per code, including invalid codes."""
    return records.explode_codes(project_key_fields(spark, data_dir), "dump_month")


def filter_valid_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per valid code of each record with a valid key, including duplicates."""
    return records.normalize_pairs(explode_codes(spark, data_dir))


def records_to_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid pairs, deduplicated within each record."""
    valid_df = records.filter_records_with_valid_key(
        project_key_fields(spark, data_dir)
    )
    return valid_df.select(
        "dump_month", "cnpj", F.explode(records.record_codes()).alias("cnae")
    )


def distinct_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct valid pairs of each dump without storing them."""
    return records.monthly_pairs(project_key_fields(spark, data_dir))


def snapshot_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each published month with the previous published month."""
    return read_snapshots(spark, data_dir).sequence()


def filter_month_range(
    spark: SparkSession,
    data_dir: str,
    start: str = "2025-03",
    end: str | None = "2025-10",
) -> DataFrame:
    """Return the snapshots read by a build from ``start`` to ``end``."""
    return read_snapshots(spark, data_dir).between(start, end).rows


def stamp_open_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the initial open intervals from the earliest snapshot."""
    pending_snapshots = read_snapshots(spark, data_dir)
    first_month, *_ = select_months(pending_snapshots.months)
    return snapshots.create_open_intervals(
        pending_snapshots.only([first_month]).rows, first_month
    )


def pairs_added(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs added in each snapshot relative to the previous one."""
    return _get_changes_by_type(spark, data_dir, "added")


def pairs_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs removed in each snapshot relative to the previous one."""
    return _get_changes_by_type(spark, data_dir, "removed")


def close_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intervals that the next monthly update would close."""
    return _compute_next_month_intervals(spark, data_dir)[0].filter(
        ~intervals.is_open()
    )


def retain_open(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the existing intervals that would stay open after the next monthly update."""
    updated_df, month = _compute_next_month_intervals(spark, data_dir)
    return updated_df.filter(intervals.is_open() & (F.col("valid_from_month") != month))


def union_open_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retained and newly opened intervals after the next monthly update."""
    return _compute_next_month_intervals(spark, data_dir)[0].filter(intervals.is_open())


def dedupe_open(
    spark: SparkSession, data_dir: str, month: str = DEFAULT_MONTH
) -> DataFrame:
    """Return the open intervals as of ``month``, deduplicated to one row per pair."""
    return intervals.dedupe_open(union_open_closed(spark, data_dir, month))


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows of the open intervals, closed intervals and pending snapshots."""
    history = read_intervals(spark, data_dir)
    snapshots_df = read_table(spark, data_dir, "monthly_pairs")
    checksums_df = compute_pair_checksums(
        open=history.open, closed=history.closed, snapshot=snapshots_df
    )
    return checksums_df.select("open_rows", "closed_rows", "snapshot_rows")


def check_table_readable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each table required by the monthly update exists and is readable."""
    names = ("open_intervals", "closed_intervals", "monthly_pairs")
    return probe_tables(spark, {name: table_location(data_dir, name) for name in names})


def write_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pending snapshots to a store, sorted and compressed, and read them back."""
    version = (
        create_empty_store(spark)
        .current()
        .with_snapshots(read_snapshots(spark, data_dir))
    )
    return version.publish().snapshots().rows


def write_history_part(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the closed intervals to a store, partitioned by closing month, and read them back."""
    version = create_empty_store(spark).current()
    version = version.with_interval_parts(
        scan_history_parts(spark, data_dir), replacing=[]
    )
    return version.publish().read(INTERVALS, INTERVAL_SCHEMA)


def scan_stored_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the open intervals, raising if the table is missing or has a zero-byte file."""
    return read_open_intervals(spark, data_dir)


def scan_history_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all closed intervals, returning an empty DataFrame if there are no files."""
    return read_intervals(spark, data_dir).closed


def filter_requested_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all intervals for the requested keys."""
    intervals_df = read_intervals(spark, data_dir).intervals()
    return lookups.filter_by_keys(intervals_df, read_requested_keys(spark, data_dir))


def filter_open_as_of(
    spark: SparkSession, data_dir: str, month: str = DEFAULT_MONTH
) -> DataFrame:
    """Return the open intervals that started in or before ``month``."""
    return read_intervals(spark, data_dir).as_of(month).open


def filter_closed_as_of(
    spark: SparkSession, data_dir: str, month: str = DEFAULT_MONTH
) -> DataFrame:
    """Return the closed intervals that cover ``month``."""
    return read_intervals(spark, data_dir).as_of(month).closed


def union_open_closed(
    spark: SparkSession, data_dir: str, month: str = DEFAULT_MONTH
) -> DataFrame:
    """Return all open and closed intervals that cover ``month``."""
    return read_intervals(spark, data_dir).as_of(month).intervals()


def codes_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current codes for each establishment."""
    return stringify_array_columns(
        lookups.collect_codes_per_key(read_open_intervals(spark, data_dir))
    )


def _select_raw_and_cleaned(
    spark: SparkSession,
    data_dir: str,
    raw_columns: tuple[str, ...],
    **cleaned_columns: Column,
) -> DataFrame:
    return (
        project_key_fields(spark, data_dir)
        .select("dump_month", *raw_columns)
        .withColumns(cleaned_columns)
    )


def _get_changes_by_type(
    spark: SparkSession, data_dir: str, change_type: str
) -> DataFrame:
    changes_df = snapshots.build_change_feed(read_snapshots(spark, data_dir))
    return changes_df.filter(F.col("change_type") == change_type).drop("change_type")


def _compute_next_month_intervals(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, str]:
    pending_snapshots = read_snapshots(spark, data_dir)
    current_month, next_month = get_first_two_months(pending_snapshots)
    open_df = read_open_intervals(spark, data_dir)
    return (
        snapshots.extend_intervals(
            open_df, current_month, pending_snapshots.only([next_month])
        ),
        next_month,
    )
