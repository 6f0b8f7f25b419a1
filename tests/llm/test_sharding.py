import re
import zlib
from collections import defaultdict
from dataclasses import replace

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from regtrail.llm import queries
from regtrail.llm.sharding import (
    Shard,
    assign_shards,
    even_layout,
    shard_of,
    write_shards,
)
from tests.llm.corpora import (
    assert_input_preserved,
    documents,
    make_edge_case_documents,
    get_physical_plan,
)
from tests.support import to_multiset, make_df, read_table_rows

NUM_KEYS = 40_000


def compute_shard_assignments(spark, *layouts: list[Shard]) -> list[np.ndarray]:
    columns = [
        shard_of("id", layout).alias(f"in_{i}") for i, layout in enumerate(layouts)
    ]
    return [
        column.to_numpy()
        for column in spark.range(NUM_KEYS).select(columns).toArrow().columns
    ]


def assert_shares_follow_weights(assignments: np.ndarray, layout: list[Shard]) -> None:
    weights = np.array([0 if shard.vacant else shard.weight for shard in layout])
    expected = NUM_KEYS * weights / weights.sum()
    counts = np.bincount(assignments, minlength=len(layout))
    assert (np.abs(counts - expected) <= 4.5 * expected**0.5).all()


def assert_contiguous_slots(rows) -> None:
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_adding_shard_stays_balanced_and_moves_keys_only_to_new_shard(spark):
    shard_counts = [1, 2, 4, 5, 23, 24, 25, 26, 28, 29]
    assignments = dict(
        zip(
            shard_counts,
            compute_shard_assignments(spark, *map(even_layout, shard_counts)),
        )
    )
    for count in shard_counts:
        assert_shares_follow_weights(assignments[count], even_layout(count))
        if count + 1 in assignments:
            assert set(
                assignments[count + 1][assignments[count] != assignments[count + 1]]
            ) == {count}


def test_rebalancing_is_limited_to_changed_subtrees(spark):
    base_layout = even_layout(24)
    reweighted_layout, drained_layout = (
        [
            replace(shard, **overrides) if shard.number == 9 else shard
            for shard in base_layout
        ]
        for overrides in ({"weight": 3.0}, {"vacant": True})
    )
    baseline, reweighted, drained = compute_shard_assignments(
        spark, base_layout, reweighted_layout, drained_layout
    )
    assert_shares_follow_weights(reweighted, reweighted_layout)
    assert_shares_follow_weights(drained, drained_layout)
    assert set(baseline[baseline != drained]) == {9}
    # At the first level where a key's path diverges, it must enter the subtree containing shard 9.
    unchecked_mask = baseline != reweighted
    for subtree_size in (8, 4, 1):
        diverged_mask = unchecked_mask & (
            baseline // subtree_size != reweighted // subtree_size
        )
        assert set(reweighted[diverged_mask] // subtree_size) == {9 // subtree_size}
        unchecked_mask &= ~diverged_mask


def test_hot_key_maps_to_one_shard_with_distributed_slot_numbering(spark, no_broadcast):
    docs_df = documents(spark, ["copy" if i % 3 == 0 else str(i) for i in range(3000)])
    sharded_df = assign_shards(docs_df, even_layout(6), key="text")
    assert not re.search("Python|Arrow|SinglePartition", get_physical_plan(sharded_df))
    assert sharded_df.filter("text = 'copy'").select("shard").distinct().count() == 1
    assert_contiguous_slots(sharded_df.collect())
    assert to_multiset(
        assign_shards(docs_df.repartition(3), even_layout(6), key="text")
    ) == to_multiset(sharded_df)


@pytest.mark.parametrize("hot_id", [0, None])
def test_hot_id_rows_are_spread_evenly_across_slots(spark, hot_id):
    ids = [(i if i % 3 else hot_id,) for i in range(3000)]
    rows = assign_shards(make_df(spark, "doc_id long", ids), even_layout(2)).collect()
    assert_contiguous_slots(rows)
    assert to_multiset((row.doc_id,) for row in rows) == to_multiset(ids)
    (shard,) = {row.shard for row in rows if row.doc_id == hot_id}
    hot_flags_by_slot = sorted(
        (row.slot, row.doc_id == hot_id) for row in rows if row.shard == shard
    )
    assert all(
        0.3 < decile[:, 1].mean() < 0.7
        for decile in np.array_split(np.array(hot_flags_by_slot), 10)
    )


def test_each_file_contains_sorted_contiguous_slots(spark, tmp_path):
    sharded_df = assign_shards(documents(spark, ["text"] * 300), even_layout(3))
    output_dir = tmp_path / "s"
    write_shards(sharded_df, str(output_dir), file_rows=40)
    assert to_multiset(
        spark.read.parquet(str(output_dir))[sharded_df.columns]
    ) == to_multiset(sharded_df)
    for partition_dir in output_dir.glob("shard=*/part=*"):
        (file,) = partition_dir.glob("*.parquet")
        slots = pq.read_table(file)["slot"].to_pylist()
        first_slot = 40 * int(partition_dir.name.split("=")[1])
        assert (
            slots == list(range(first_slot, first_slot + len(slots)))
            and len(slots) <= 40
        )
    with pytest.raises(AnalysisException, match="already exists"):
        write_shards(sharded_df, str(output_dir))


def test_handles_edge_cases_and_empty_input(spark):
    sharded_df = assign_shards(make_edge_case_documents(spark), even_layout(3))
    assert_input_preserved(sharded_df, "shard", "slot")
    assert_contiguous_slots(sharded_df.collect())
    assert assign_shards(documents(spark, []), even_layout(3)).isEmpty()


@pytest.mark.parametrize(
    "layout", [[], [Shard("a", "b", 0, 0.0)], [Shard("a", "b", 0)] * 2]
)
def test_rejects_invalid_layout(spark, layout):
    with pytest.raises(ValueError):
        shard_of("doc_id", layout)


def test_shard_placement_query_assigns_every_document(spark, data_dir):
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in read_table_rows(data_dir, "documents")
    }
    rows = queries.shard_placement(spark, data_dir).collect()
    assert to_multiset(row[:4] for row in rows) == to_multiset(
        (doc_id, len(text) + 8, zlib.crc32(text), "key")
        for doc_id, text in texts.items()
    )
    assert {row.shard for row in rows} == set(range(24))
    assert {row.grown_shard for row in rows if row.grown_shard != row.shard} == {24}
    assert_contiguous_slots(rows)
