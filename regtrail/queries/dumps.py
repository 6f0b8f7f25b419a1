"""Queries that read dump files, build snapshots and report on data quality."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from regtrail.operators import quality
from regtrail.operators.records import extract_pairs
from regtrail.plans import build
from regtrail.queries.common import create_empty_store, stringify_array_columns
from regtrail.schemas import PAIR_FIELDS, REGISTRY_FIELDS
from regtrail.sources import archives
from regtrail.sources.dumps import read_dump_files
from regtrail.sources.tables import read_table
from regtrail.storage.scratch import materialize, write_report


def read_registry_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all 30 fields of each record in the extracted dump files."""
    return read_dump_files(read_table(spark, data_dir, "shard_extracts"))


def list_month_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the monthly shard files in the download folder."""
    return (
        _read_archives(spark, data_dir)
        .filter(archives.is_shard())
        .select("folder_name", "file_name")
    )


def read_zipped_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all 30 fields of each record in the valid ZIP shards and report damaged shards."""
    return _read_valid_shard_records(spark, data_dir, REGISTRY_FIELDS)


def union_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the pairs from all valid shards without deduplicating across shards."""
    return extract_pairs(
        _read_valid_shard_records(spark, data_dir, PAIR_FIELDS), *quality.SHARD_KEY
    )


def audit_shard_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each downloaded file's status and whether its month is ready to build."""
    inspected = materialize(archives.inspect_archives(_read_archives(spark, data_dir)))
    return archives.with_month_ready(inspected)


def build_month_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a snapshot for each month whose shards are all valid."""
    result = build.snapshots_from_archives(
        create_empty_store(spark), _read_archives(spark, data_dir)
    )
    return result.version.snapshots().rows


def snapshots_from_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a snapshot for each month in the loaded records."""
    version = build.snapshots_from_records(
        create_empty_store(spark), _read_establishments(spark, data_dir)
    )
    return version.snapshots().rows


def quarantine_rejected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write records that produce no pairs to a quarantine table, with the rejection reason."""
    return write_report(
        quality.find_rejected_records(_read_establishments(spark, data_dir)),
        "quarantined-records",
    )


def irregular_code_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count code values dropped or padded during cleaning; a spike indicates a format change."""
    return quality.count_irregular_codes(_read_establishments(spark, data_dir))


def shard_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute load statistics for each shard."""
    return quality.compute_shard_stats(_read_establishments(spark, data_dir))


def shard_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify shards as on time, late or missing, to check whether a month is safe to apply."""
    return quality.classify_shard_arrivals(_read_establishments(spark, data_dir))


def conflicting_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys with conflicting code sets within a dump. Snapshots simply union these sets."""
    return stringify_array_columns(
        quality.find_conflicting_keys(_read_establishments(spark, data_dir))
    )


def _read_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "shard_archives")


def _read_valid_shard_records(
    spark: SparkSession, data_dir: str, fields: Sequence[str]
) -> DataFrame:
    unpacked = archives.unpack_shards(_read_archives(spark, data_dir), fields)
    write_report(archives.damaged_shards(unpacked.statuses()), "damaged-shards")
    return unpacked.records()


def _read_establishments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "establishments")
