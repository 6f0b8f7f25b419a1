"""Streaming jobs for request items: ``request_id, item_no, key_text, as_of, submitted_at``.

A redelivered item is an exact duplicate with the same month as the original, so deduplication only
needs to scan that month's partition. Small batches are broadcast when joined to the history. To
avoid shuffling the history for large batches too, give these jobs a bucketed copy from
:mod:`regtrail.storage.serving`.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from regtrail.functions.keys import normalize_key
from regtrail.functions.months import as_of_month, month_of
from regtrail.operators.intervals import History
from regtrail.operators.lookups import (
    lookup_request_items,
    earliest_month,
    filter_by_keys,
)
from regtrail.operators.skew import spread_join
from regtrail.storage.scratch import materialize, scratch_table
from regtrail.storage.versions import Version
from regtrail.streaming.batches import (
    for_each_batch,
    get_affected_partitions,
    filter_new_rows,
    append_rows,
)

ITEM_KEY = ["request_id", "item_no"]
ANSWERS = "answers"
ANSWERS_SCHEMA = "request_id bigint, item_no int, cnpj string, as_of_month string, cnaes array<string>"
ITEMS = "items"
DAILY_METRICS = "daily_figures"
DAILY_METRICS_SCHEMA = (
    "request_date date, requests bigint, item_count bigint, key_count bigint,"
    " unmatched_items bigint"
)


def build_answers_writer(
    items: DataFrame, load_history: Callable[[SparkSession], History], root: str
) -> DataStreamWriter:
    """Build a writer that stores one answer per item.

    ``load_history`` is called per batch, so the history may be updated while the stream runs.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        month = month_of("submitted_at")
        normalized = batch.select(
            *ITEM_KEY,
            normalize_key("key_text").alias("cnpj"),
            as_of_month("as_of").alias("as_of_month"),
            "submitted_at",
        )
        version = Version.latest(spark, root)
        months = get_affected_partitions(normalized, month)
        new_items = filter_new_rows(
            version, ANSWERS, normalized.distinct(), ITEM_KEY, months
        )
        pending = scratch_table(new_items, earliest=earliest_month())
        if pending.count:
            answers = lookup_request_items(
                load_history(spark), pending.rows, pending.totals["earliest"]
            )
            append_rows(version, ANSWERS, answers, ITEM_KEY, month, months).publish()

    return for_each_batch(items, root, process_batch)


def read_answers(spark: SparkSession, root: str) -> DataFrame:
    return Version.latest(spark, root).read(ANSWERS, ANSWERS_SCHEMA)


def flag_known_keys(items: DataFrame, open_table: DataFrame) -> DataFrame:
    """Add a ``known`` column that is true if the item's key has a current code."""
    matched = (
        filter_by_keys(open_table, items.select("cnpj").distinct())
        .select("cnpj")
        .distinct()
    )
    joined = spread_join(
        items, matched.withColumn("known", F.lit(True)), ["cnpj"], ITEM_KEY, "left"
    )
    return joined.fillna(False, "known")


def compute_daily_metrics(items: DataFrame) -> DataFrame:
    """Aggregate deduplicated items into traffic metrics per ``request_date``.

    ``unmatched_items`` counts the items whose ``known`` flag is false.
    """
    by_key = (
        items.groupBy("request_date", "cnpj")
        .agg(
            F.count("*").alias("count"), F.count_if(~F.col("known")).alias("unmatched")
        )
        .groupBy("request_date")
        .agg(
            F.sum("count").alias("item_count"),
            F.count("*").alias("key_count"),
            F.sum("unmatched").alias("unmatched_items"),
        )
    )
    by_request = items.groupBy("request_date").agg(
        F.count_distinct("request_id").alias("requests")
    )
    return by_request.join(by_key, "request_date")


def build_daily_metrics_writer(
    items: DataFrame, load_open_table: Callable[[SparkSession], DataFrame], root: str
) -> DataStreamWriter:
    """Build a writer that keeps the output of :func:`compute_daily_metrics` up to date.

    Distinct counts are not additive across batches, so the items are also stored and used to
    recompute the days that each batch affects. An item's key is looked up once, on arrival.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        day = F.col("request_date")
        days = [date for (date,) in batch.select(day).distinct().collect()]
        months = sorted({date.isoformat()[:7] for date in days})
        version = Version.latest(spark, root)
        new_items = materialize(
            filter_new_rows(version, ITEMS, batch.distinct(), ITEM_KEY, months)
        )
        new_items = flag_known_keys(new_items, load_open_table(spark))
        version = append_rows(
            version, ITEMS, new_items, ITEM_KEY, month_of(day), months
        )
        affected_items = version.read(ITEMS, new_items.schema.toDDL(), months).filter(
            day.isin(days)
        )
        unchanged = version.read(DAILY_METRICS, DAILY_METRICS_SCHEMA).filter(
            ~day.isin(days)
        )
        metrics = unchanged.unionByName(compute_daily_metrics(affected_items))
        version.without(DAILY_METRICS).with_rows(DAILY_METRICS, metrics).publish()

    normalized = items.select(
        *ITEM_KEY,
        normalize_key("key_text").alias("cnpj"),
        F.to_date("submitted_at").alias("request_date"),
    )
    return for_each_batch(normalized, root, process_batch)


def read_daily_metrics(spark: SparkSession, root: str) -> DataFrame:
    return Version.latest(spark, root).read(DAILY_METRICS, DAILY_METRICS_SCHEMA)
