"""Health checks for stored Parquet tables, given only their locations."""

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from regtrail.errors import MissingDataError
from regtrail.storage.paths import StoragePath

CONCURRENT_PROBES = 8


def files_are_present(spark: SparkSession, location: str) -> bool:
    """Return whether data files exist and none of them is zero bytes."""
    sizes = (size for _, size in StoragePath(spark, location).data_files())
    return min(sizes, default=0) > 0


def require_files(spark: SparkSession, location: str) -> str:
    """Return ``location``; raise on missing or zero-byte files, which Spark reads as no rows."""
    if not files_are_present(spark, location):
        raise MissingDataError(f"{location} is missing or has a zero-byte file")
    return location


def count_if_readable(spark: SparkSession, location: str) -> int | None:
    """Return the row count, or ``None`` if the table is missing, corrupt or has a zero-byte file.

    Only file read failures count as corruption. Cluster errors are re-raised so that they
    cannot trigger a rebuild of a healthy table.
    """
    if not files_are_present(spark, location):
        return None
    reader = spark.read.schema(StructType()).option("ignoreCorruptFiles", False)
    try:
        return reader.parquet(location).count()
    except (Py4JJavaError, PySparkException) as error:
        if "FAILED_READ_FILE" not in str(error):
            raise
        return None


def probe_tables(spark: SparkSession, locations: Mapping[str, str]) -> DataFrame:
    """Return ``table_name, readable, row_count`` per table, running one Spark job for each."""
    with ThreadPoolExecutor(CONCURRENT_PROBES) as pool:
        counts = list(
            pool.map(
                lambda location: count_if_readable(spark, location), locations.values()
            )
        )
    results = {
        "table_name": pa.array(list(locations), pa.string()),
        "readable": pa.array([count is not None for count in counts], pa.bool_()),
        "row_count": pa.array(counts, pa.int64()),
    }
    return spark.createDataFrame(pa.table(results))
