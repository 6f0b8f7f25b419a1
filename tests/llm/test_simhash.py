import random
import re

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from regtrail.llm import queries
from regtrail.llm.simhash import (
    drop_near_duplicates,
    link_similar_fingerprints,
    find_near_duplicate_groups,
)
from regtrail.llm.vantage_trees import (
    VantageTree,
    find_close_pairs,
    build_forest_metrics,
    find_spanning_links,
)
from tests.llm.corpora import (
    assert_input_preserved,
    documents,
    make_edge_case_documents,
    make_edge_case_rows,
    make_random_text,
)
from tests.support import to_multiset, make_df, read_table_rows


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingle_starts = range(max(len(words) - 3, min(len(words), 1)))
    hashes = np.array(
        [
            xxh64_intdigest(" ".join(words[i : i + 4]).encode(), 42)
            for i in shingle_starts
        ],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * ((hashes >> bit) & 1).sum() > len(hashes)
    )


def reference_close_pairs(
    points: np.ndarray, max_distance: int
) -> set[tuple[int, int]]:
    a, b = np.nonzero(
        np.triu(np.bitwise_count(points[:, None] ^ points) <= max_distance, 1)
    )
    return set(zip(points[a].tolist(), points[b].tolist()))


def reference_connected_components(edges) -> dict[int, int]:
    parent = {}

    def find_root(node):
        while parent.setdefault(node, node) != node:
            parent[node] = node = parent[parent[node]]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in list(parent)}


def make_fingerprint_chains(
    num_chains: int, num_steps: int, seed: int = 0
) -> np.ndarray:
    """Generate fingerprint chains in which consecutive values differ by one to six bits."""
    rng, points = random.Random(seed), []
    for _ in range(num_chains):
        points.append(rng.getrandbits(64))
        for _ in range(num_steps):
            points.append(
                points[-1]
                ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 6)))
            )
    return np.unique(np.array(points, np.uint64))


@pytest.mark.parametrize("distance", [0, 1, 2, 3, 4, 7])
def test_close_pairs_match_brute_force(distance):
    points = make_fingerprint_chains(500, 7)
    actual_pairs = {
        tuple(pair)
        for pairs in find_close_pairs(points, distance)
        for pair in pairs.T.tolist()
    }
    assert actual_pairs == reference_close_pairs(points, distance)


def test_vantage_tree_prunes_most_comparisons():
    points = make_fingerprint_chains(100_000, 0)
    leaves = VantageTree.grow(points, build_forest_metrics(4)[0], 256).leaves(points)
    assert sum(len(leaf) ** 2 for _, leaf in leaves) < 0.02 * len(points) ** 2


def test_dense_cluster_yields_fewer_edges_than_points():
    src, dst = find_spanning_links(np.arange(5000, dtype=np.uint64), 4)
    assert set(src.tolist()) == {0} and dst.tolist() == list(range(1, 5000))


@pytest.mark.parametrize("sizes", [{"shard_rows": 200}, {"block_rows": 400}])
def test_connected_components_are_preserved_across_shards_and_blocks(
    spark, no_broadcast, sizes
):
    points = np.union1d(
        make_fingerprint_chains(300, 5), np.arange(600, dtype=np.uint64) * 37
    )
    fingerprints_df = make_df(
        spark, "fingerprint long", zip(points.view(np.int64).tolist())
    )
    edges = [
        (a % 2**64, b % 2**64)
        for a, b in link_similar_fingerprints(fingerprints_df, **sizes).rows.collect()
    ]
    expected = reference_close_pairs(points, 4)
    assert reference_connected_components(edges) == reference_connected_components(
        expected
    )


def test_handles_edge_cases_and_empty_input(spark):
    groups_df = find_near_duplicate_groups(make_edge_case_documents(spark))
    assert_input_preserved(groups_df, "fingerprint", "component_id")
    assert to_multiset(
        (r.doc_id, r.fingerprint % 2**64, r.component_id) for r in groups_df.collect()
    ) == to_multiset(
        (doc_id, reference_fingerprint(text), 0 if doc_id in (0, 1, 2) else doc_id)
        for doc_id, text, *_ in make_edge_case_rows()
    )
    assert find_near_duplicate_groups(documents(spark, [])).isEmpty()


def test_deduplication_keeps_one_row_per_group_with_skewed_input(spark, no_broadcast):
    rng = random.Random(3)
    original = make_random_text(rng, 3000)
    texts = [original, original.upper(), f"{original} more", *["stock phrase"] * 200]
    docs_df = documents(
        spark, [*texts, *(make_random_text(rng, 30) for _ in range(400))]
    )
    deduplicated_df = drop_near_duplicates(docs_df.union(docs_df.filter("doc_id < 5")))
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [
        0,
        3,
        *range(203, 603),
    ]


def test_simhash_groups_query_matches_brute_force(spark, data_dir):
    fingerprints = {
        row["doc_id"]: reference_fingerprint(row["text"])
        for row in read_table_rows(data_dir, "documents")
    }
    component_ids = reference_connected_components(
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    )
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", component_ids[doc_id])
        for doc_id in fingerprints
    ]
    assert to_multiset(queries.simhash_groups(spark, data_dir)) == to_multiset(expected)
