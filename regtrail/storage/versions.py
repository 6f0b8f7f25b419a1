"""Versioned Parquet tables under one root, with atomic multi-table commits.

Spark always writes to a new folder. A small numbered JSON manifest lists the folders that make up
each table, and changes become visible to readers only when the next manifest is written::

    <root>/_versions/00000007.json
    <root>/<table>/<write id>/part=<partition>/*.parquet

A job that fails midway therefore leaves the previous version intact, no job overwrites its own
input, and readers get snapshot isolation. Nothing is ever deleted. The manifest also records each
folder's size at write time, so reads detect files that were later lost, emptied or truncated.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field, replace
from typing import Any, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from regtrail.errors import ConcurrentWriteError, MissingDataError
from regtrail.storage.paths import StoragePath

COMPRESSION = "zstd"
# Partition name used for unpartitioned tables.
DEFAULT_PARTITION = "all"


@dataclass(frozen=True)
class Version:
    """An immutable state of the tables. Changes return a new state, invisible until published."""

    root: StoragePath
    number: int = 0
    tables: dict[str, dict[str, list[str]]] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)
    sizes: dict[str, int] = field(default_factory=dict)

    @classmethod
    def latest(cls, spark: SparkSession, root: str) -> Self:
        """Load the latest published version, or return an empty one if there is none."""
        location = StoragePath(spark, str(root))
        manifest = (location / "_versions/*.json").last_match()
        return (
            cls(location, **json.loads(manifest.read_text()))
            if manifest
            else cls(location)
        )

    @property
    def spark(self) -> SparkSession:
        return self.root.spark

    def parts(self, table: str) -> list[str]:
        return sorted(self.tables.get(table, {}))

    def folders(self, table: str, partitions: Iterable[str] | None = None) -> list[str]:
        """Return the folder URIs of the given partitions of a table (default: all)."""
        stored = self.tables.get(table, {})
        selected = self.parts(table) if partitions is None else partitions
        return [
            (self.root / folder).uri
            for name in selected
            for folder in stored.get(name, [])
        ]

    def unused_folders(self) -> list[str]:
        """List the folders this version does not reference, for a retention job to delete.

        They are safe to remove once no job is writing and no reader is on an older version.
        """
        unused = []
        for table, partitions in self.tables.items():
            used = {
                folder.split("/")[1]
                for folders in partitions.values()
                for folder in folders
            }
            written = {
                name for name in (self.root / table).child_names() if name[0].isdigit()
            }
            unused += [
                (self.root / table / name).uri for name in sorted(written - used)
            ]
        return unused

    def damaged_parts(
        self, table: str, partitions: Iterable[str] | None = None
    ) -> list[str]:
        """Return the given partitions (default: all) whose size differs from the manifest."""
        stored = self.tables.get(table, {})
        return [
            partition
            for partition in (self.parts(table) if partitions is None else partitions)
            if any(
                folder in self.sizes
                and (self.root / folder).total_bytes() != self.sizes[folder]
                for folder in stored.get(partition, [])
            )
        ]

    def read(
        self, table: str, schema: str, partitions: Sequence[str] | None = None
    ) -> DataFrame:
        """Read the given partitions as one DataFrame, without listing files in the others.

        A corrupt partition fails here, because Spark would silently return partial data.
        """
        if corrupt := self.damaged_parts(table, partitions):
            detail = f"{table}: {', '.join(corrupt)}"
            raise MissingDataError(
                f"{self.root.uri} has lost, cut or zero-byte files in {detail}"
            )
        return scan_parquet(self.spark, schema, self.folders(table, partitions))

    def with_rows(
        self,
        table: str,
        df: DataFrame,
        partition: Column | str = DEFAULT_PARTITION,
        order: Sequence[str] = (),
        compression: str = COMPRESSION,
        ranged: bool = False,
    ) -> Self:
        """Append ``df`` to ``table``. ``partition`` is a partition name or a per-row expression.

        With ``order``, the files hold sorted, disjoint ranges, so Parquet statistics let a key
        lookup skip nearly all of them, and a large partition is written by many tasks. Set
        ``ranged`` if ``df`` is already range-partitioned by ``order``; it is then only sorted
        within its Spark partitions.
        """
        folder = self.new_folder(table)
        target = self.root / folder

        def sort_rows(df: DataFrame, *columns: str) -> DataFrame:
            return df.sortWithinPartitions(*columns) if ranged else df.orderBy(*columns)

        if isinstance(partition, str):
            writer = (sort_rows(df, *order) if order else df).write
            writer.parquet((target / f"part={partition}").uri, compression=compression)
        else:
            df = df.withColumn("part", partition)
            writer = (sort_rows(df, "part", *order) if order else df).write
            writer.parquet(target.uri, partitionBy="part", compression=compression)
        names = [name for name in target.child_names() if name.startswith("part=")]
        sizes = {f"{folder}/{name}": (target / name).total_bytes() for name in names}
        return replace(self, sizes=self.sizes | sizes).with_folders(
            table, {name.removeprefix("part="): [f"{folder}/{name}"] for name in names}
        )

    def new_folder(self, table: str) -> str:
        """Return a unique folder name, relative to the root, for one write to ``table``."""
        return f"{table}/{self.number + 1:08d}-{uuid.uuid4().hex[:12]}"

    def with_folders(self, table: str, folders: dict[str, list[str]]) -> Self:
        """Register written folders by partition. A partition with none exists but is empty."""
        stored = self.tables.get(table, {})
        updated = {
            name: stored.get(name, []) + added for name, added in folders.items()
        }
        return replace(self, tables={**self.tables, table: stored | updated})

    def without(self, table: str, partitions: Iterable[str] | None = None) -> Self:
        """Drop the given partitions of a table (default: all) without deleting their files."""
        stored = self.tables.get(table, {})
        dropped = set(stored if partitions is None else partitions)
        remaining = {
            name: folders for name, folders in stored.items() if name not in dropped
        }
        return replace(self, tables={**self.tables, table: remaining})

    def with_notes(self, **metadata: Any) -> Self:
        """Set small metadata values that must be committed atomically with the tables."""
        return replace(self, notes=self.notes | metadata)

    def publish(self) -> Self:
        """Commit this state as the next version, making it visible to readers."""
        number = self.number + 1
        used = {
            path
            for table in self.tables.values()
            for paths in table.values()
            for path in paths
        }
        sizes = {folder: size for folder, size in self.sizes.items() if folder in used}
        manifest = {
            "number": number,
            "tables": self.tables,
            "notes": self.notes,
            "sizes": sizes,
        }
        if not (self.root / f"_versions/{number:08d}.json").create_text(
            json.dumps(manifest)
        ):
            raise ConcurrentWriteError(
                f"{self.root.uri} changed since version {self.number}"
            )
        return replace(self, number=number, sizes=sizes)


def scan_parquet(
    spark: SparkSession, schema: str, locations: Sequence[str]
) -> DataFrame:
    """Read Parquet locations with a fixed schema. Return an empty DataFrame if none are given."""
    if locations:
        return spark.read.schema(schema).parquet(*locations)
    columns = [
        F.lit(None).cast(f.dataType).alias(f.name) for f in StructType.fromDDL(schema)
    ]
    return spark.range(1).select(columns).limit(0)
