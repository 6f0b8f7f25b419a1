"""Alerts for watched establishments whose codes change as snapshots arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from regtrail.analytics.changes import detect_key_changes
from regtrail.operators.lookups import filter_by_keys
from regtrail.operators.snapshots import Snapshots
from regtrail.schemas import SNAPSHOT_SCHEMA
from regtrail.storage.versions import Version
from regtrail.streaming.batches import for_each_batch
from regtrail.streaming.months import record_delivery

ALERTS = "alerts"
ALERTS_SCHEMA = (
    "cnpj string, snapshot_month string, alert_type string,"
    " gained array<string>, lost array<string>"
)
WATCH_LIST = "watch_list"
BASELINE = "baseline"


def build_alerts_writer(
    pairs: DataFrame, watch_list: DataFrame, root: str
) -> DataStreamWriter:
    """Build a writer that appends an alert for each watched ``cnpj`` and month with code changes.

    Months must arrive complete and in ascending order. Only the watched keys' latest codes are
    kept between batches, so a key added later would be falsely reported as new. The watch list is
    therefore stored on the first run and stays fixed for this ``root``.
    """
    initial_version = Version.latest(watch_list.sparkSession, root)
    if WATCH_LIST not in initial_version.tables:
        initial_version.with_rows(WATCH_LIST, watch_list.select("cnpj")).publish()

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        version = Version.latest(batch.sparkSession, root)
        seen_months = version.notes.get("months", [])
        incoming = Snapshots.of(batch)
        version = record_delivery(version, incoming, batch_id, seen_months)
        new = incoming.only(
            [month for month in incoming.months if month not in seen_months]
        )
        if not new.months:
            return
        df = filter_by_keys(new.rows, version.read(WATCH_LIST, "cnpj string"))
        snapshots = Snapshots(
            df.unionByName(version.read(BASELINE, SNAPSHOT_SCHEMA)),
            [*seen_months[-1:], *new.months],
        )
        alerts = detect_key_changes(snapshots).withColumnRenamed(
            "change_type", "alert_type"
        )
        version = version.with_rows(
            ALERTS, alerts, F.col("snapshot_month"), order=["cnpj"]
        )
        version = version.without(BASELINE).with_rows(BASELINE, snapshots.latest())
        version.with_notes(months=[*seen_months, *new.months]).publish()

    return for_each_batch(pairs, root, process_batch)


def read_alerts(spark: SparkSession, root: str) -> DataFrame:
    return Version.latest(spark, root).read(ALERTS, ALERTS_SCHEMA)
