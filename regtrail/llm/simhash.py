"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002) and vantage-point trees.

Exact duplicates share a fingerprint, which is searched only once. The top levels of the trees are
built from a sample and partition the distinct fingerprints into shards that overlap at their
boundaries. Each shard is searched with local trees and emits only the edges needed to connect its
matches. The sample affects shard balance, but never which fingerprints are connected.
"""

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from regtrail.llm.documents import (
    DOC_KEY,
    key_columns,
    select_with_key,
    iter_text_bytes,
    text_or_empty,
    join_results,
    exclude_documents,
)
from regtrail.llm.vantage_trees import (
    VantageTree,
    build_forest_metrics,
    find_spanning_links,
)
from regtrail.operators.graph import compute_component_labels
from regtrail.operators.skew import spread_join
from regtrail.schemas import get_unique_column_name
from regtrail.storage.scratch import ScratchTable, materialize, scratch_table

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
# Target rows per shard, and the number of sample points per shard.
SHARD_ROWS = 8192
SAMPLE_PER_SHARD = 64
MAX_SAMPLE_ROWS = 1 << 20
# Oversized shards are split into blocks of this size, with one task per pair of blocks.
BLOCK_ROWS = 1 << 18
# Number of shingle hashes per batch when counting bits.
STRETCH = 1 << 15


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the SimHash of ``text``: the bits set in more than half of its shingle hashes.

    ASCII letters are lowercased first. Text shorter than ``shingle_words`` is treated as a single
    shingle, and text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shifted_words = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, zip(*shifted_words)), repeat(HASH_SEED)),
        "<u8",
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), STRETCH):
        bits = np.unpackbits(hashes[start : start + STRETCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(np.packbits(2 * bit_counts > len(hashes)), "little")


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """Add ``fingerprint`` (a signed long) and ``component_id`` (the smallest id in the group).

    A group is a connected component whose edges have a Hamming distance of at most
    ``max_distance``. Null and empty texts have fingerprint 0 and are grouped normally.
    ``component_id`` is null if every id in the group is null. Long text is not truncated, duplicate
    rows are kept in the same group, empty input gives empty output, and existing output columns are
    overwritten.
    """
    members = _compute_group_membership(docs, shingle_words, max_distance, shard_rows)
    return join_results(docs, members.select(*DOC_KEY, "fingerprint", "component_id"))


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """Keep only the row with the smallest id in each ``find_near_duplicate_groups`` group.

    Null ids sort last, ties are broken by text hash, and identical rows are reduced to one.
    The input columns are unchanged.
    """
    members = _compute_group_membership(docs, shingle_words, max_distance, shard_rows)
    canonical_df = exclude_documents(
        docs, materialize(members.filter("NOT leads").select(DOC_KEY))
    )
    if members.filter("leads AND rows > 1").isEmpty():
        return canonical_df
    # Spark prunes duplicate rows within each task before the shuffle.
    window = Window.partitionBy(*key_columns().values()).orderBy(
        F.asc_nulls_last("doc_id")
    )
    rank_col = get_unique_column_name("copy", docs)
    return (
        canonical_df.withColumn(rank_col, F.row_number().over(window))
        .filter(F.col(rank_col) == 1)
        .drop(rank_col)
    )


def _compute_group_membership(
    docs: DataFrame, shingle_words: int, max_distance: int, shard_rows: int
) -> DataFrame:
    """Return ``rows``, ``fingerprint``, ``component_id`` and ``leads`` for each ``DOC_KEY``.

    ``rows`` is the key's row count, and ``leads`` marks the group's canonical document.
    """

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        fingerprints = (
            fingerprint(text, shingle_words) for text in iter_text_bytes(texts)
        )
        return pa.array(np.fromiter(fingerprints, np.uint64).view(np.int64))

    hashed_df = select_with_key(
        docs,
        F.isnull("doc_id").alias("no_id"),
        simhash(text_or_empty()).alias("fingerprint"),
    )
    members = scratch_table(
        hashed_df.groupBy(*DOC_KEY, "fingerprint").agg(
            F.min("no_id").alias("no_id"), F.count("*").alias("rows")
        )
    )
    sort_key = F.struct("no_id", *DOC_KEY)
    fingerprints = scratch_table(
        members.rows.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    edges = link_similar_fingerprints(
        fingerprints.rows.select("fingerprint"), max_distance, shard_rows
    )
    labels = compute_component_labels(edges.rows).toDF("fingerprint", "label")

    components = scratch_table(labels.join(fingerprints.rows, "fingerprint"))
    canonical_keys = components.rows.groupBy("label").agg(
        F.min("first").alias("leader")
    )
    canonical_lookup = spread_join(
        components.rows.drop("first"), canonical_keys, ["label"], "fingerprint"
    )
    groups = fingerprints.rows.join(canonical_lookup, "fingerprint", "left").select(
        "fingerprint", F.coalesce("leader", "first").alias("leader")
    )
    result = materialize(
        spread_join(members.rows, groups, ["fingerprint"], DOC_KEY).select(
            *DOC_KEY,
            "rows",
            "fingerprint",
            F.when(~F.col("leader.no_id"), F.col("leader.doc_no")).alias(
                "component_id"
            ),
            (sort_key == F.col("leader")).alias("leads"),
        )
    )
    for table in (members, fingerprints, edges, components):
        table.discard()
    return result


def link_similar_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    shard_rows: int = SHARD_ROWS,
    block_rows: int = BLOCK_ROWS,
    max_sample_rows: int = MAX_SAMPLE_ROWS,
) -> ScratchTable:
    """Return ``a, b`` edges between distinct ``fingerprint`` rows.

    The edges yield the same connected components as all pairs within ``max_distance`` would.
    """
    if not 0 <= max_distance <= 64:
        raise ValueError("max_distance must be between 0 and 64")
    shards = scratch_table(
        _partition_fingerprints(fingerprints, max_distance, shard_rows, max_sample_rows)
    )

    def find_shard_edges(shard: pa.Table) -> pa.Table:
        a, b = find_spanning_links(_fingerprint_array(shard), max_distance)
        return pa.table({"a": a.view(np.int64), "b": b.view(np.int64)})

    tasks = _split_oversized_shards(shards.rows, block_rows).groupBy("shard", "task")
    edges = scratch_table(tasks.applyInArrow(find_shard_edges, "a long, b long"))
    shards.discard()
    return edges


def _partition_fingerprints(
    fingerprints: DataFrame, max_distance: int, shard_rows: int, max_sample_rows: int
) -> DataFrame:
    fraction = min(
        1.0,
        SAMPLE_PER_SHARD / shard_rows,
        max_sample_rows / max(fingerprints.count(), 1),
    )
    sample = _fingerprint_array(
        fingerprints.sample(fraction, seed=0).limit(max_sample_rows).toArrow()
    )
    metrics = build_forest_metrics(max_distance)
    broadcast_forest = fingerprints.sparkSession.sparkContext.broadcast(
        [VantageTree.grow(sample, metric, SAMPLE_PER_SHARD).nodes for metric in metrics]
    )

    def assign_to_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = list(map(VantageTree, metrics, broadcast_forest.value))
        for batch in filter(len, batches):
            shards = {
                leaf * len(trees) + tree_index: points
                for tree_index, tree in enumerate(trees)
                for leaf, points in tree.leaves(_fingerprint_array(batch))
            }
            shard_ids = np.repeat(
                list(shards), [len(points) for points in shards.values()]
            )
            shard_fingerprints = np.concatenate(list(shards.values())).view(np.int64)
            yield pa.record_batch(
                {"shard": shard_ids, "fingerprint": shard_fingerprints}
            )

    return fingerprints.mapInArrow(assign_to_shards, "shard long, fingerprint long")


def _split_oversized_shards(shards: DataFrame, block_rows: int) -> DataFrame:
    """Add a ``task`` id: one per shard, or one per pair of blocks in an oversized shard."""
    block_counts = shards.groupBy("shard").agg(
        F.ceil(F.count("*") / block_rows).alias("blocks")
    )
    oversized_shards = materialize(block_counts.filter("blocks > 2"))
    num_blocks = F.coalesce("blocks", F.lit(2))
    block_id = F.pmod(F.xxhash64("fingerprint"), num_blocks)
    other_blocks = F.array_remove(F.sequence(F.lit(0), num_blocks - 1), block_id)
    task_ids = F.transform(
        other_blocks,
        lambda b: F.least(block_id, b) * num_blocks + F.greatest(block_id, b),
    )
    joined_df = spread_join(shards, oversized_shards, ["shard"], "fingerprint", "left")
    return joined_df.select("shard", "fingerprint", F.explode(task_ids).alias("task"))


def _fingerprint_array(batch: pa.Table | pa.RecordBatch) -> np.ndarray:
    return batch["fingerprint"].to_numpy().view(np.uint64)
