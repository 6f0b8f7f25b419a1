"""Shared helpers for the named queries."""

from pyspark.sql import DataFrame, SparkSession

from regtrail.functions.codes import format_codes
from regtrail.operators.requests import get_requested_keys
from regtrail.sources.tables import read_table, table_location
from regtrail.storage.scratch import new_output_folder
from regtrail.storage.store import HistoryStore

# Default month for as-of queries.
DEFAULT_MONTH = "2024-11"


def stringify_array_columns(df: DataFrame) -> DataFrame:
    """Convert every array column to a comma-separated string."""
    array_cols = [name for name, dtype in df.dtypes if dtype.startswith("array")]
    return df.withColumns({name: format_codes(name) for name in array_cols})


def read_requested_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the keys from all list requests as a single batch."""
    return get_requested_keys(read_table(spark, data_dir, "request_keys"))


def create_empty_store(spark: SparkSession) -> HistoryStore:
    return HistoryStore(spark, new_output_folder(spark, "store"))


def create_store_from_intervals(
    spark: SparkSession, data_dir: str, applied_months: list[str]
) -> HistoryStore:
    """Create a store initialized from the interval tables in ``data_dir``."""
    store = create_empty_store(spark)
    table_paths = (
        table_location(data_dir, name)
        for name in ("open_intervals", "closed_intervals")
    )
    store.adopt(*table_paths, applied_months)
    return store
