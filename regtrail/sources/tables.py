"""Read the named queries' input tables from ``<data_dir>/<name>.parquet`` (file or directory)."""

from pyspark.sql import DataFrame, SparkSession

from regtrail.operators.intervals import History
from regtrail.operators.snapshots import Snapshots
from regtrail.schemas import INTERVAL_SCHEMA, REGISTRY_SCHEMA, SNAPSHOT_SCHEMA
from regtrail.storage.store import read_history, read_open_table

_REQUEST = "request_id bigint, as_of string, submitted_at timestamp_ntz"
_DOWNLOAD = (
    "folder_name string, file_name string, landed_at timestamp_ntz, file_bytes binary"
)

TABLE_SCHEMAS = {
    "establishments": (
        f"dump_month string, shard_name string, landed_at timestamp_ntz, {REGISTRY_SCHEMA}"
    ),
    "shard_archives": _DOWNLOAD,
    "incoming_shards": _DOWNLOAD,
    "listed_shards": "release_month string, file_name string",
    "shard_extracts": "file_path string, file_bytes binary",
    "index_pages": (
        "crawl_id bigint, mirror_rank int, base_url string, url string,"
        " fetched_at timestamp_ntz, html string"
    ),
    "monthly_pairs": SNAPSHOT_SCHEMA,
    "open_intervals": INTERVAL_SCHEMA,
    "closed_intervals": INTERVAL_SCHEMA,
    "request_keys": f"{_REQUEST}, item_no int, key_text string",
    "request_texts": f"{_REQUEST}, pasted_text string",
    "request_files": (
        f"{_REQUEST}, file_name string, sep string, cnpj_col string, sheet string,"
        " file_bytes binary"
    ),
}


def table_location(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(
        table_location(data_dir, name)
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, batch_bytes: int | None = None
) -> DataFrame:
    """Read a table as a file stream, limiting micro-batches to about ``batch_bytes`` if set."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if batch_bytes:
        reader = reader.option("maxBytesPerTrigger", batch_bytes)
    # A file stream requires a directory or a glob; a glob also supports single-file tables.
    return reader.parquet(table_location(data_dir, f"{{{name}}}"))


def read_snapshots(spark: SparkSession, data_dir: str) -> Snapshots:
    return Snapshots.of(read_table(spark, data_dir, "monthly_pairs"))


def read_open_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_open_table(spark, table_location(data_dir, "open_intervals"))


def read_intervals(spark: SparkSession, data_dir: str) -> History:
    open_location = table_location(data_dir, "open_intervals")
    return read_history(
        spark, open_location, table_location(data_dir, "closed_intervals")
    )
