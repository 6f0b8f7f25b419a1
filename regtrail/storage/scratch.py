"""Intermediate tables and reports, kept in the shared folder named by ``spark.checkpoint.dir``."""

import logging
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, field
from functools import cache
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from regtrail.errors import JobError
from regtrail.storage.paths import StoragePath, TemporaryFolder

log = logging.getLogger(__name__)
_scope: ContextVar["ScratchScope | None"] = ContextVar("scratch scope", default=None)
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_shared_folder(spark: SparkSession) -> StoragePath:
    """Return the library's folder on storage shared by all executors.

    Only a local-mode session may leave ``spark.checkpoint.dir`` unset. It falls back to a
    temporary folder that is removed when the process exits.
    """
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not folder:
        if context.master.partition("[")[0] != "local":
            raise JobError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = _get_local_temp_folder().name
    return StoragePath(spark, folder) / "regtrail"


@cache
def _get_local_temp_folder() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="regtrail-", ignore_cleanup_errors=True)


def new_output_folder(spark: SparkSession, label: str) -> str:
    """Return a unique output path for a job that was not given one."""
    return (get_shared_folder(spark) / f"{label}-{uuid.uuid4().hex}").uri


@dataclass(frozen=True)
class ScratchTable:
    """A materialized intermediate result and the metrics observed while writing it."""

    rows: DataFrame
    count: int
    totals: dict[str, Any]
    folder: TemporaryFolder

    def discard(self) -> None:
        self.folder.discard()


def scratch_table(rows: DataFrame, **aggs: Column) -> ScratchTable:
    """Materialize ``rows`` to Parquet, computing the row count and ``aggs`` in the same pass.

    Unlike a cache, the table survives executor loss, truncates the lineage and gives Spark
    accurate size statistics for join planning. It lasts until it is discarded, or until its
    ``scratch_scope`` or the application ends.
    """
    spark = rows.sparkSession
    folder = TemporaryFolder(get_shared_folder(spark) / "scratch")
    if scope := _scope.get():
        scope.folders.add(folder)
    observation = Observation()
    metrics = [agg.alias(name) for name, agg in {"rows": F.count("*"), **aggs}.items()]
    with _shuffle_cleanup_enabled(spark):
        rows.observe(observation, *metrics).write.mode("append").parquet(folder.uri)
    stored_df = spark.read.schema(rows.schema).parquet(folder.uri)
    return ScratchTable(stored_df, observation.get["rows"], observation.get, folder)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a new ``scratch_table`` and return a DataFrame that reads from it."""
    return scratch_table(rows).rows


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup for the duration of the block.

    Spark otherwise keeps a finished query's shuffle files until its plan is garbage collected.
    """
    # Only the thread that enabled the setting disables it again.
    if spark.conf.get(_SHUFFLE_CLEANUP) == "true":
        yield
        return
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, "false")


@dataclass(frozen=True)
class ScratchScope:
    outer: "ScratchScope | None"
    folders: set[TemporaryFolder] = field(default_factory=set)

    def keep(self, table: ScratchTable) -> ScratchTable:
        """Exclude ``table`` from this scope's cleanup and move it to the outer scope, if any."""
        self.folders.remove(table.folder)
        if self.outer:
            self.outer.folders.add(table.folder)
        return table


@contextmanager
def scratch_scope() -> Iterator[ScratchScope]:
    """Discard the scratch tables created in the block on exit, even if it raises."""
    scope = ScratchScope(_scope.get())
    token = _scope.set(scope)
    try:
        yield scope
    finally:
        _scope.reset(token)
        for folder in scope.folders:
            folder.discard()


def write_report(
    issues_df: DataFrame, label: str, folder: str | None = None
) -> DataFrame:
    """Write a report of issues, log their count and path if any, and return the stored report."""
    folder = folder or new_output_folder(issues_df.sparkSession, label)
    observation = Observation()
    issues_df.observe(observation, F.count("*").alias("rows")).write.parquet(folder)
    if count := observation.get["rows"]:
        log.warning("%s: %d, listed in %s", label, count, folder)
    return issues_df.sparkSession.read.schema(issues_df.schema).parquet(folder)
