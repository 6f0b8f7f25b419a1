"""A bucketed copy of the history, optimized for repeated lookups of very large batches.

Joining a batch that is too large to broadcast shuffles the history by key every time. When that
happens often, as in a high-volume request stream, it is cheaper to shuffle once into tables
bucketed by key. Subsequent joins shuffle only the batch.
"""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import SparkSession

from regtrail.operators.intervals import History
from regtrail.schemas import PAIR
from regtrail.storage.paths import TemporaryFolder
from regtrail.storage.scratch import get_shared_folder
from regtrail.storage.versions import COMPRESSION


def write_serving_copy(
    history: History, name: str, location: str, num_buckets: int
) -> None:
    """Create the catalog tables ``<name>_open`` and ``<name>_closed`` in the new ``location``.

    The copy is not kept in sync with the store: after a monthly update, write another under a new
    name.
    """
    for kind, df in (("open", history.open), ("closed", history.closed)):
        writer = (
            df.repartition(num_buckets, "cnpj")
            .write.bucketBy(num_buckets, "cnpj")
            .sortBy(PAIR)
        )
        writer.saveAsTable(
            f"{name}_{kind}",
            "parquet",
            path=f"{location}/{kind}",
            compression=COMPRESSION,
        )


def read_serving_copy(spark: SparkSession, name: str) -> History:
    return History(spark.table(f"{name}_open"), spark.table(f"{name}_closed"))


@contextmanager
def serving_copy(history: History) -> Iterator[Callable[[SparkSession], History]]:
    """Create a temporary serving copy and yield a function that reads it.

    The copy has one bucket per shuffle partition and is dropped on exit.
    """
    spark = history.open.sparkSession
    name = f"serving_{uuid.uuid4().hex}"
    folder = TemporaryFolder(get_shared_folder(spark) / "scratch")
    try:
        num_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        write_serving_copy(history, name, folder.uri, num_buckets)
        yield partial(read_serving_copy, name=name)
    finally:
        for kind in ("open", "closed"):
            spark.sql(f"DROP TABLE IF EXISTS {name}_{kind}")
        folder.discard()
