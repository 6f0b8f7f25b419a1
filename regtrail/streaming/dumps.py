"""Streaming jobs that ingest landed shards, build snapshots and update the history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from regtrail.errors import JobError
from regtrail.operators.records import select_key_and_code_fields, monthly_pairs
from regtrail.operators.snapshots import Snapshots
from regtrail.plans.upkeep import stage_catch_up
from regtrail.schemas import (
    PAIR,
    REGISTRY_SCHEMA,
    SNAPSHOT_COLUMNS,
    build_string_schema,
)
from regtrail.sources.archives import (
    DOWNLOAD,
    FILE,
    SOUND,
    only_downloads,
    shard_downloads,
    unpack_shards,
)
from regtrail.sources.files import spread_files
from regtrail.storage.scratch import materialize, scratch_table
from regtrail.storage.store import SNAPSHOTS, HistoryStore
from regtrail.storage.versions import Version
from regtrail.streaming.batches import (
    for_each_batch,
    get_affected_partitions,
    filter_new_rows,
    append_rows,
)
from regtrail.streaming.months import get_delivered_months, record_delivery

LEDGER = "ledger"
LEDGER_SCHEMA = f"{build_string_schema(*DOWNLOAD)}, loaded boolean, record_count bigint"
RECORDS = "records"
RECORDS_SCHEMA = f"dump_month string, shard_name string, {REGISTRY_SCHEMA}"


def load_landed_shards(archives: DataFrame, root: str) -> DataStreamWriter:
    """Build a writer that appends new shards to a raw table by month and tracks them in a ledger.

    A corrupt shard is marked as not loaded and retried when another download of it arrives.
    The records and ledger are published atomically, and a loaded shard is never read again, so
    each is loaded exactly once.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        version = Version.latest(batch.sparkSession, root)
        month = F.col("folder_name")
        months = get_affected_partitions(batch, month)
        ledger = version.read(LEDGER, LEDGER_SCHEMA, months)
        if (shards := select_pending_shards(batch, ledger)) is None:
            return
        unpacked = unpack_shards(shards)
        # Deduplicate downloads of the same shard, preferring the latest valid one.
        priority = F.struct(
            (F.col("status") == SOUND).alias("loaded"), "download", "unpack_id"
        )
        best_downloads = (
            unpacked.statuses().groupBy(FILE).agg(F.max(priority).alias("best"))
        )
        attempts = materialize(best_downloads.select(*FILE, "best.*"))

        records = unpacked.records(attempts.filter("loaded"))
        staged = version.with_rows(RECORDS, records, F.col("dump_month"))
        counts = unpacked.blocks.groupBy("unpack_id").agg(
            F.sum("record_count").alias("record_count")
        )
        record_count = F.when(F.col("loaded"), F.col("record_count")).alias(
            "record_count"
        )
        entries = attempts.join(counts, "unpack_id").select(
            *DOWNLOAD, "loaded", record_count
        )
        entries = ledger.join(attempts, FILE, "left_anti").unionByName(entries)
        staged.without(LEDGER, months).with_rows(
            LEDGER, entries, month, order=FILE
        ).publish()

    return for_each_batch(shard_downloads(archives), root, process_batch)


def select_pending_shards(shards: DataFrame, ledger: DataFrame) -> DataFrame | None:
    """Return new downloads of shards not yet loaded, or ``None``. Matching uses names only."""
    not_loaded = shards.select(DOWNLOAD).join(
        ledger.filter("loaded"), FILE, "left_anti"
    )
    pending = scratch_table(not_loaded.join(ledger, DOWNLOAD, "left_anti"))
    return (
        spread_files(only_downloads(shards, pending), pending.count)
        if pending.count
        else None
    )


def read_ledger(spark: SparkSession, root: str) -> DataFrame:
    return Version.latest(spark, root).read(LEDGER, LEDGER_SCHEMA).drop("download")


def read_loaded_records(spark: SparkSession, root: str) -> DataFrame:
    return Version.latest(spark, root).read(RECORDS, RECORDS_SCHEMA)


def build_snapshots_writer(records: DataFrame, store: HistoryStore) -> DataStreamWriter:
    """Build a writer that adds new pairs to the snapshots, handling late and duplicate records."""

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        version = HistoryStore(batch.sparkSession, store.root).current()
        months = get_affected_partitions(batch, F.col("dump_month"))
        pairs = filter_new_rows(
            version, SNAPSHOTS, monthly_pairs(batch), SNAPSHOT_COLUMNS, months
        )
        partition_col = F.col("snapshot_month")
        append_rows(
            version, SNAPSHOTS, pairs, SNAPSHOT_COLUMNS, partition_col, months
        ).publish()

    projected = select_key_and_code_fields(records, "dump_month")
    return for_each_batch(projected, f"{store.root}/{SNAPSHOTS}", process_batch)


def build_history_writer(pairs: DataFrame, store: HistoryStore) -> DataStreamWriter:
    """Build a writer that applies incoming snapshots to the store's history.

    Months must arrive complete and in ascending order. A month split across batches fails the
    stream; use ``merge_late_records`` for that case.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        current = HistoryStore(batch.sparkSession, store.root).current()
        incoming = Snapshots.of(batch)
        # A month applied by another job has no checksum, so validate its pairs against the history.
        for month in {*incoming.months} & {*current.applied_months} - {
            *get_delivered_months(current)
        }:
            existing = current.history(since=month).as_of(month).intervals()
            if (
                not incoming.only([month])
                .rows.join(existing, PAIR, "left_anti")
                .isEmpty()
            ):
                raise JobError(
                    f"{month} arrived with pairs that it was applied without"
                )
        if incoming.months:
            version = record_delivery(
                current, incoming, batch_id, current.applied_months
            )
            if (version := stage_catch_up(version, incoming)) != current:
                version.publish()

    return for_each_batch(pairs, store.root, process_batch)
