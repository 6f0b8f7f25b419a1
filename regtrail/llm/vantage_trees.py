"""Vantage-point trees (Yianilos, 1993) for all-pairs similarity search on 64-bit fingerprints.

Each node partitions its points by Hamming distance to a vantage point. By the triangle inequality,
two points within ``radius`` of each other differ by at most ``radius`` in that distance. The near
branch therefore extends ``radius`` past the boundary, so every close pair shares a branch and no
cross-branch comparisons are needed.

Distances between full fingerprints concentrate around 32, which would put most points near every
boundary. A forest avoids this: each tree measures distance on its own subset of the bits, and a
close pair differs by at most one bit in at least one subset.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

LEAF_POINTS = 256
VANTAGE_TRIES = 4
# Maximum fraction of comparisons remaining after a split. No split meets this in a tight cluster.
MAX_SPLIT_COST_RATIO = 0.9
# Batch size for pairwise comparisons and buffered edges.
BUFFER_SIZE = 1 << 20


@dataclass(frozen=True)
class HammingMetric:
    """Hamming distance over the bits in ``mask``, with a search ``radius``."""

    mask: int
    radius: int

    def distances(self, points: np.ndarray, vantage: int) -> np.ndarray:
        return np.bitwise_count((points ^ np.uint64(vantage)) & np.uint64(self.mask))


def build_forest_metrics(
    max_distance: int, interleaved: bool = False
) -> list[HammingMetric]:
    """Build metrics such that any pair within ``max_distance`` bits is within the radius of one."""
    n_trees = max_distance // 2 + 1
    tree_ids = [
        bit % n_trees if interleaved else bit * n_trees // 64 for bit in range(64)
    ]
    masks = [
        sum(1 << bit for bit in range(64) if tree_ids[bit] == tree)
        for tree in range(n_trees)
    ]
    return [HammingMetric(mask, max_distance // n_trees) for mask in masks]


@dataclass(frozen=True)
class VantageTree:
    """A tree of ``vantage, boundary, near, far`` rows. Node 0 is the root; leaves are all zeros."""

    metric: HammingMetric
    nodes: np.ndarray

    @classmethod
    def grow(
        cls, points: np.ndarray, metric: HammingMetric, leaf_size: int
    ) -> "VantageTree":
        nodes, stack = [(0, 0, 0, 0)], [(0, points)]
        while stack:
            node, members = stack.pop()
            if len(members) > leaf_size and (split := _find_split(members, metric)):
                children = (len(nodes), len(nodes) + 1)
                nodes[node] = (*split, *children)
                nodes += [(0, 0, 0, 0)] * 2
                stack += zip(children, _split_points(members, metric, *split))
        return cls(metric, np.array(nodes, np.uint64))

    def leaves(self, points: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each non-empty leaf and its assigned points. A point may be in several leaves."""
        stack = [(0, points)]
        while stack:
            node, members = stack.pop()
            vantage, boundary, near, far = self.nodes[node].tolist()
            if len(members) and near:
                stack += zip(
                    (near, far), _split_points(members, self.metric, vantage, boundary)
                )
            elif len(members):
                yield node, members


def find_spanning_links(
    points: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return root-to-member edges for the connected components of pairs within ``max_distance``."""
    points = np.unique(points)
    roots = np.arange(len(points))
    edge_buffer = []
    n_buffered = 0
    for edges in find_close_pairs(points, max_distance):
        edge_buffer.append(np.searchsorted(points, edges))
        n_buffered += edges.shape[1]
        if n_buffered > BUFFER_SIZE:
            roots = _merge_components(roots, edge_buffer)
            edge_buffer = []
            n_buffered = 0
    roots = _merge_components(roots, edge_buffer)
    non_roots = np.flatnonzero(roots != np.arange(len(points)))
    return points[roots[non_roots]], points[non_roots]


def find_close_pairs(points: np.ndarray, max_distance: int) -> Iterator[np.ndarray]:
    """Yield all pairs of the distinct ``points`` within ``max_distance`` as columns; may repeat."""
    # Points in a shard share most bits of one contiguous range, so use interleaved masks here.
    for metric in build_forest_metrics(max_distance, interleaved=True):
        for _, leaf in VantageTree.grow(points, metric, LEAF_POINTS).leaves(points):
            batch_size = max(1, BUFFER_SIZE // len(leaf))
            for start in range(0, len(leaf), batch_size):
                tail = leaf[start:]
                is_close = (
                    np.bitwise_count(tail[:batch_size, None] ^ tail) <= max_distance
                )
                a, b = np.divmod(np.flatnonzero(is_close), len(tail))
                if (is_pair := a < b).any():
                    yield np.stack([tail[a[is_pair]], tail[b[is_pair]]])


def _find_split(points: np.ndarray, metric: HammingMetric) -> tuple[int, int] | None:
    """Return a vantage point and its lowest-cost boundary, or None if no split is good enough."""
    for vantage in points[:: -(-len(points) // VANTAGE_TRIES)].tolist():
        counts = np.bincount(
            metric.distances(points, vantage), minlength=65 + metric.radius
        )
        cdf = counts.cumsum() / len(points)
        cost_ratios = cdf[metric.radius :] ** 2 + (1 - cdf[:65]) ** 2
        if cost_ratios.min() <= MAX_SPLIT_COST_RATIO:
            return vantage, int(cost_ratios.argmin())
    return None


def _split_points(
    points: np.ndarray, metric: HammingMetric, vantage: int, boundary: int
) -> tuple[np.ndarray, np.ndarray]:
    distances = metric.distances(points, vantage)
    return points[distances <= boundary + metric.radius], points[distances > boundary]


def _merge_components(parents: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
    """Add ``edges`` by vectorised union-find and map each point to its component's lowest index."""
    a, b = np.concatenate([np.empty((2, 0), np.intp), *edges], axis=1)
    while len(a):
        a, b = parents[a], parents[b]
        a, b = a[a != b], b[a != b]
        np.minimum.at(parents, np.maximum(a, b), np.minimum(a, b))
        while ((grandparents := parents[parents]) != parents).any():
            parents = grandparents
    return parents
