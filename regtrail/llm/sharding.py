"""Assign documents to shards by weighted rendezvous hashing over regions, racks and shards.

At each level, every child gets a score: an exponential variate derived from a hash of the key and
the child, divided by the child's weight. The child with the lowest score is selected (CRUSH straw
buckets; Weil, Brandt, Miller and Maltzahn, 2006). Sibling scores are independent, so a weight
change only moves keys into, out of or within the subtrees whose weights changed.

A *vacant* shard reserves its position and weight but receives no keys. A subtree with vacancies
gets a score penalty equal to the gap between its best score with and without the vacant shards.
A vacant shard's keys are therefore spread over the active shards by weight, and activating it only
moves keys into that shard.

The implementation uses only column expressions, joins and window functions.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby
from json import dumps

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regtrail.operators.skew import find_hot_keys
from regtrail.schemas import get_unique_column_name
from regtrail.storage.scratch import materialize

LEVELS = ("region", "rack", "number")
# Each shard's rows are numbered in 2 ** LANE_BITS independent hash buckets (lanes).
# This setting does not affect the assigned slots.
LANE_BITS = 12
FILE_ROWS = 100_000


@dataclass(frozen=True, order=True)
class Shard:
    region: str
    rack: str
    number: int
    weight: float = 1.0
    vacant: bool = False


def even_layout(
    count: int, shards_per_rack: int = 4, racks_per_region: int = 2
) -> list[Shard]:
    """Build equally weighted shards 0 to ``count - 1``, padding the last region with vacant ones."""
    region_size = shards_per_rack * racks_per_region
    return [
        Shard(
            f"region-{n // region_size}",
            f"rack-{n // shards_per_rack}",
            n,
            vacant=n >= count,
        )
        for n in range(count + -count % region_size)
    ]


def shard_of(key: Column | str, layout: Sequence[Shard]) -> Column:
    """Return the shard number for ``key``, which is cast to string. Null is a valid key."""
    if (
        all(shard.vacant for shard in layout)
        or min(shard.weight for shard in layout) <= 0
    ):
        raise ValueError(
            "a layout needs positive weights and a shard that is not vacant"
        )
    if len({shard.number for shard in layout}) < len(layout):
        raise ValueError("shard numbers must differ")
    key = (F.col(key) if isinstance(key, str) else key).cast("string")

    def base_score(node: Column) -> Column:
        uniform = (
            F.shiftrightunsigned(F.xxhash64(node["path"], key), 12) + 0.5
        ) / 2.0**52
        return -F.log(uniform) / node["weight"]

    def adjusted_score(node: Column, levels_below: int) -> Column:
        penalty = F.lit(float("inf"))
        if levels_below:
            child_scores = F.transform(
                node["children"], lambda child: adjusted_score(child, levels_below - 1)
            )
            penalty = F.array_min(child_scores) - F.array_min(
                F.transform(node["children"], base_score)
            )
        return base_score(node) + F.when(node["has_vacancy"], penalty).otherwise(0.0)

    def select_node(nodes: Column, levels_below: int) -> Column:
        scored_nodes = F.transform(
            nodes, lambda n: F.struct(adjusted_score(n, levels_below), n.alias("node"))
        )
        return F.array_min(scored_nodes)["node"]

    regions = F.from_json(
        F.lit(dumps(_build_subtrees(sorted(layout)))), _tree_schema(len(LEVELS))
    )
    region = select_node(regions, 2)
    rack = select_node(region["children"], 1)
    return select_node(rack["children"], 0)["number"]


def assign_shards(
    docs: DataFrame, layout: Sequence[Shard], key: Column | str = "doc_id"
) -> DataFrame:
    """Add ``shard`` and ``slot``, a contiguous 0-based index in a fixed pseudorandom shard order.

    The text is ignored unless it is part of ``key``; keying on a text hash co-locates identical
    texts. Rows with duplicate or null ids get adjacent slots, unless there are enough to skew a
    task, in which case they are spread across their shard. Empty input gives empty output, and
    existing ``shard`` and ``slot`` columns are overwritten.

    Rows are numbered within hash buckets and offset by the sizes of the preceding buckets, so no
    task processes a whole shard.
    """
    hash_col, bucket_col, offset_col = (
        get_unique_column_name(name, docs) for name in ("draw", "lane", "offset")
    )
    sharded_df = _with_shuffle_hash(docs, hash_col).withColumns(
        {
            "shard": shard_of(key, layout),
            bucket_col: F.shiftright(hash_col, 64 - LANE_BITS),
        }
    )
    preceding_rows = F.sum("count").over(
        Window.partitionBy("shard").orderBy(bucket_col)
    ) - F.col("count")
    offsets = (
        sharded_df.groupBy("shard", bucket_col)
        .count()
        .select("shard", bucket_col, preceding_rows.alias(offset_col))
    )
    row_num = F.row_number().over(
        Window.partitionBy("shard", bucket_col).orderBy(hash_col, "doc_id")
    )
    numbered_df = sharded_df.withColumn("slot", row_num.cast("long") - 1)
    return (
        numbered_df.join(offsets, ["shard", bucket_col], "left")
        .withColumn("slot", F.col("slot") + F.zeroifnull(offset_col))
        .to(numbered_df.drop(hash_col, bucket_col).schema)
    )


def write_shards(
    sharded_df: DataFrame, output_dir: str, file_rows: int = FILE_ROWS
) -> None:
    """Write ``assign_shards`` output as Parquet to ``shard=<n>/part=<m>`` in a new ``output_dir``.

    Part m is a single sorted file of up to ``file_rows`` slots starting at ``m * file_rows``. This
    lets a loader resume at any slot and lets multiple tasks write one shard. An existing ``part``
    column is overwritten.
    """
    if file_rows < 1:
        raise ValueError("file_rows must be at least 1")
    (
        sharded_df.withColumn("part", F.floor(F.col("slot") / file_rows))
        .repartition("shard", "part")
        .sortWithinPartitions("shard", "part", "slot")
        .write.parquet(output_dir, partitionBy=["shard", "part"], compression="zstd")
    )


def _with_shuffle_hash(docs: DataFrame, name: str) -> DataFrame:
    """Add the hash that orders rows within a shard, computed per id, or per row for hot ids."""
    id_hash = F.xxhash64(F.lit("slot"), "doc_id")
    hot_keys = [
        key
        for key, num_salts in find_hot_keys(docs, ["doc_id"]).items()
        if num_salts > 1
    ]
    if not hot_keys:
        return docs.withColumn(name, id_hash)
    # Duplicate rows differ only by position. Materialize the hash to keep it stable across retries.
    row_hash = F.when(
        F.xxhash64("doc_id").isin(hot_keys), F.xxhash64(F.monotonically_increasing_id())
    )
    return materialize(docs.withColumn(name, row_hash.otherwise(id_hash)))


def _build_subtrees(shards: list[Shard], path: tuple = ()) -> list[dict]:
    """Build the child nodes of ``path``. Node weights sum over all shards, including vacant ones."""
    nodes = []
    for name, group in groupby(shards, lambda shard: getattr(shard, LEVELS[len(path)])):
        members, node_path = list(group), (*path, name)
        is_leaf = len(node_path) == len(LEVELS)
        payload = (
            {"number": name}
            if is_leaf
            else {"children": _build_subtrees(members, node_path)}
        )
        weight = sum(s.weight for s in members)
        has_vacancy = any(s.vacant for s in members)
        nodes.append(
            {"path": dumps(node_path), "weight": weight, "has_vacancy": has_vacancy}
            | payload
        )
    return nodes


def _tree_schema(levels: int) -> str:
    payload_field = (
        f"children: {_tree_schema(levels - 1)}" if levels > 1 else "number: int"
    )
    return f"array<struct<path: string, weight: double, has_vacancy: boolean, {payload_field}>>"
