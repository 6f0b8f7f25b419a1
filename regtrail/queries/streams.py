"""Queries that run a streaming job over all available input and return its stored output."""

from pyspark.sql import DataFrame, SparkSession

from regtrail.operators.intervals import History
from regtrail.queries.common import (
    read_requested_keys,
    create_empty_store,
    stringify_array_columns,
)
from regtrail.sources.tables import read_intervals, read_open_intervals, stream_table
from regtrail.storage.scratch import new_output_folder
from regtrail.storage.serving import serving_copy
from regtrail.streaming import alerts, dumps, requests
from regtrail.streaming.batches import run_available_now

# Input size per micro-batch, which limits reprocessing after a restart. Snapshot streams read
# all available files instead, since a month must not be split across batches.
BATCH_BYTES = 256 << 30


def stream_landed_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest ZIP shards as they land and return the ingestion ledger."""
    output_dir = new_output_folder(spark, "raw-records")
    archives_df = stream_table(spark, data_dir, "shard_archives", BATCH_BYTES)
    run_available_now(dumps.load_landed_shards(archives_df, output_dir))
    return dumps.read_ledger(spark, output_dir)


def stream_snapshot_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update monthly snapshots from the record stream and return them."""
    store = create_empty_store(spark)
    run_available_now(
        dumps.build_snapshots_writer(
            stream_table(spark, data_dir, "establishments", BATCH_BYTES), store
        )
    )
    return store.current().snapshots().rows


def stream_history_upkeep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the history from the snapshot stream and return its intervals."""
    store = create_empty_store(spark)
    run_available_now(
        dumps.build_history_writer(
            stream_table(spark, data_dir, "monthly_pairs"), store
        )
    )
    return store.current().intervals()


def stream_watchlist_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor the snapshot stream for changes to the requested keys and return the alerts."""
    output_dir = new_output_folder(spark, "alerts")
    watchlist_df = read_requested_keys(spark, data_dir)
    run_available_now(
        alerts.build_alerts_writer(
            stream_table(spark, data_dir, "monthly_pairs"), watchlist_df, output_dir
        )
    )
    return stringify_array_columns(alerts.read_alerts(spark, output_dir))


def stream_lookup_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each streamed request item once and return the results."""
    output_dir = new_output_folder(spark, "answers")
    items_df = stream_table(spark, data_dir, "request_keys", BATCH_BYTES)
    with serving_copy(read_intervals(spark, data_dir)) as get_history:
        run_available_now(
            requests.build_answers_writer(items_df, get_history, output_dir)
        )
    return stringify_array_columns(requests.read_answers(spark, output_dir))


def stream_daily_request_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update daily traffic metrics from the request stream and return them."""
    output_dir = new_output_folder(spark, "traffic")
    items_df = stream_table(spark, data_dir, "request_keys", BATCH_BYTES)
    open_df = read_open_intervals(spark, data_dir)
    with serving_copy(History(open_df, open_df.limit(0))) as get_history:
        run_available_now(
            requests.build_daily_metrics_writer(
                items_df, lambda session: get_history(session).open, output_dir
            )
        )
    return requests.read_daily_metrics(spark, output_dir)
