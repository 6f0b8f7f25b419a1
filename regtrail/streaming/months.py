"""Distinguish replayed months from those that are out of order or split across batches."""

from pyspark.sql import functions as F

from regtrail.errors import JobError
from regtrail.operators.snapshots import Snapshots
from regtrail.schemas import PAIR
from regtrail.storage.versions import Version


def get_delivered_months(version: Version) -> list[str]:
    return sorted(version.notes.get("deliveries", {}))


def record_delivery[V: Version](
    version: V, incoming: Snapshots, batch_id: int, processed: list[str]
) -> V:
    """Record the batch id and checksum of each incoming month in the version metadata.

    Raises ``JobError`` if a new month is older than a ``processed`` one, or if a month was already
    delivered with different rows. Treating either as a replay would lose its rows.
    """
    if late := [
        m
        for m in incoming.months
        if m not in processed and m < max(processed, default="")
    ]:
        raise JobError(f"{', '.join(late)} arrived after {max(processed)}")
    deliveries = dict(version.notes.get("deliveries", {}))
    stats = incoming.rows.groupBy("snapshot_month").agg(
        F.count("*"), F.bit_xor(F.xxhash64(*PAIR))
    )
    for month, *checksum in stats.collect():
        first = deliveries.setdefault(
            month, {"batch_id": batch_id, "checksum": checksum}
        )
        if first["checksum"] != checksum:
            raise JobError(
                f"{month} is split between batches {first['batch_id']} and {batch_id}"
            )
    return version.with_notes(deliveries=deliveries)
