"""Export lookup results as CSV files at fixed paths, for use outside the cluster."""

import math
import uuid
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regtrail.errors import MissingDataError
from regtrail.functions.codes import format_codes, split_codes
from regtrail.storage.delivery import delivering, is_delivery
from regtrail.storage.paths import StoragePath, TemporaryFolder, arrow_file_system

HEADER = "cnpj,cnaes"
LINE_END = "\r\n"
# Spreadsheet-compatible CSV: UTF-8 with CRLF, quoting only values that contain a comma.
CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "lineSep": LINE_END,
    "emptyValue": "",
}
# Small-file size threshold and files per read task, giving at most about 16 MB per task.
SMALL_FILE_BYTES = 1 << 15
SMALL_FILES_PER_TASK = 512


def export_answers(answers_df: DataFrame, folder: str) -> str:
    """Write ``cnpj, cnaes`` as CSV files sorted by key, directly in ``folder``; return its path.

    A previous export is replaced only after the new one is complete.
    """
    sorted_df = answers_df.select("cnpj", format_codes("cnaes").alias("cnaes")).orderBy(
        "cnpj"
    )
    with delivering(answers_df.sparkSession, folder) as staging_dir:
        sorted_df.write.csv(staging_dir.uri, mode="append", **CSV_OPTIONS)
    return str(folder)


def read_export(spark: SparkSession, folder: str) -> DataFrame:
    """Read the lookup results from a CSV export."""
    export_df = spark.read.csv(
        _require_delivery(spark, folder), "cnpj string, cnaes string", **CSV_OPTIONS
    )
    return export_df.withColumn("cnaes", split_codes(F.coalesce("cnaes", F.lit(""))))


def read_export_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the raw lines of an export as ``cnpj, line``, excluding headers."""
    lines_df = spark.read.text(_require_delivery(spark, folder), lineSep=LINE_END)
    return lines_df.filter(F.col("value") != HEADER).select(
        F.substring_index("value", ",", 1).alias("cnpj"), F.col("value").alias("line")
    )


def deliver_answers(answers_df: DataFrame, folder: str) -> int:
    """Write one ``<request_id>.csv`` per request and return the file count.

    Expects ``request_id, cnpj, cnaes``. Spark's writer cannot set file names, so tasks write each
    request's sorted lines directly. A file is renamed into place only when complete, which makes
    task retries idempotent. The delivery fully replaces the previous one in ``folder``.
    """
    codes = format_codes("cnaes")
    quoted = F.when(
        F.size("cnaes") > 1, F.concat(F.lit('"'), codes, F.lit('"'))
    ).otherwise(codes)
    line = (
        F.concat("cnpj", F.lit(","), quoted, F.lit(LINE_END))
        .cast("binary")
        .alias("line")
    )
    lines_df = answers_df.select("request_id", line).repartition("request_id")

    with delivering(answers_df.sparkSession, folder) as staging_dir:
        temp_dir = TemporaryFolder(staging_dir)
        locations = staging_dir.uri, temp_dir.uri
        file_counts_df = lines_df.sortWithinPartitions("request_id", "line").mapInArrow(
            lambda batches: _write_answer_files(batches, *locations), "files long"
        )
        (file_count,) = file_counts_df.agg(F.zeroifnull(F.sum("files"))).first()
        temp_dir.discard()
    return file_count


def read_delivered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read every CSV file in a delivery as ``file_name, line_no, line``, including headers.

    Spark assumes an open cost of several megabytes per file when planning a scan, so it would
    launch a task for every few small files. Small files are therefore coalesced, while large ones
    stay partitioned by size. Files are read as binary because the text reader copies the Hadoop
    configuration for each file.
    """
    location = _require_delivery(spark, folder)
    files_df = spark.read.load(location, "binaryFile", pathGlobFilter="*.csv").select(
        "_metadata.file_name", "_metadata.file_size", F.col("content").cast("string")
    )
    is_small = F.col("file_size") <= SMALL_FILE_BYTES
    num_partitions = math.ceil(
        StoragePath(spark, location).file_count() / SMALL_FILES_PER_TASK
    )
    coalesced_df = (
        files_df.filter(is_small)
        .coalesce(num_partitions)
        .union(files_df.filter(~is_small))
    )
    lines = F.regexp_extract_all("content", F.lit(f"(.*){LINE_END}"), 1)
    lines_df = coalesced_df.select(
        "file_name", F.posexplode(lines).alias("place", "line")
    )
    return lines_df.select(
        "file_name", (F.col("place") + 1).cast("long").alias("line_no"), "line"
    )


def _write_answer_files(
    batches: Iterator[pa.RecordBatch], output_dir: str, temp_dir: str
) -> Iterator[pa.RecordBatch]:
    (fs, output_dir), (_, temp_dir) = arrow_file_system(output_dir), arrow_file_system(
        temp_dir
    )
    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    file_count = 0
    for file_count, (request_id, request_rows) in enumerate(
        groupby(rows, itemgetter(0)), 1
    ):
        temp_path = f"{temp_dir}/{uuid.uuid4().hex}"
        with fs.open_output_stream(temp_path, buffer_size=1 << 16) as sink:
            sink.write(f"{HEADER}{LINE_END}".encode())
            sink.writelines(map(itemgetter(1), request_rows))
        fs.move(temp_path, f"{output_dir}/{request_id}.csv")
    yield pa.record_batch({"files": [file_count]})


def _require_delivery(spark: SparkSession, folder: str) -> str:
    if not is_delivery(spark, folder):
        raise MissingDataError(f"nothing has been delivered to {folder}")
    return str(folder)
