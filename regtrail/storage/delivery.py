"""Publish output to a fixed directory that always contains exactly one complete delivery.

Consumers know only that path, so it cannot be versioned like the store. A new delivery is staged
in ``<folder>.history`` and then renamed into place. The previous delivery is archived in that
history directory, since this library never deletes earlier output.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from regtrail.errors import JobError
from regtrail.storage.paths import StoragePath

# An empty file that marks a directory as a complete delivery written by this library.
DELIVERY_MARKER = "_DELIVERED"


def is_delivery(spark: SparkSession, folder: str) -> bool:
    return (StoragePath(spark, str(folder)) / DELIVERY_MARKER).exists()


@contextmanager
def delivering(spark: SparkSession, folder: str) -> Iterator[StoragePath]:
    """Yield an empty staging directory that replaces ``folder`` if the block succeeds.

    Raise ``JobError`` without modifying ``folder`` if it is neither empty nor a previous delivery.
    """
    target_dir = StoragePath(spark, StoragePath(spark, str(folder)).absolute())
    if not is_delivery(spark, folder) and target_dir.child_names():
        raise JobError(f"{folder} is neither empty nor an earlier delivery")
    history_dir = StoragePath(spark, f"{target_dir.uri}.history")
    delivery_id = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    staging_dir = history_dir / f"{delivery_id}-draft"
    staging_dir.make_folder()
    yield staging_dir
    (staging_dir / DELIVERY_MARKER).create_text("")
    if target_dir.exists():
        target_dir.move_to(history_dir / f"{delivery_id}-replaced")
    staging_dir.move_to(target_dir)
