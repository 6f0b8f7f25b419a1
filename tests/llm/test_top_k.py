import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from regtrail.llm import top_k
from regtrail.llm.top_k import NO_FLOOR, quantize, search_band, top_inner_products
from tests.support import to_multiset, make_df

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def reference_top_k(matrix: np.ndarray, query_ids: range, k: int) -> list[tuple]:
    rows = []
    for query_id in query_ids:
        scores = (matrix @ matrix[query_id]).tolist()
        ranked_ids = sorted(
            set(range(len(matrix))) - {query_id},
            key=lambda vec_id: (-scores[vec_id], vec_id),
        )
        rows += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(ranked_ids[:k], 1)
        ]
    return rows


def make_skewed_vectors(count: int) -> np.ndarray:
    """Generate vectors with widely varying norms and most of their variance in a few directions."""
    rng = np.random.default_rng(0)
    correlated = (rng.normal(size=(count, 16)) * 0.7 ** np.arange(16)) @ rng.normal(
        size=(16, 16)
    )
    return (correlated * rng.lognormal(4, 1, (count, 1))).astype(np.int64)


CORPORA = {
    "uneven": make_skewed_vectors(1500),
    "ties": np.random.default_rng(1).integers(-1, 2, (1500, 3)),
    "beyond_doubles": 10**9 + np.random.default_rng(2).integers(3, size=(700, 4)),
}


@pytest.mark.parametrize("name", CORPORA)
def test_partitioned_search_matches_brute_force(spark, name):
    vectors = make_df(spark, VECTORS_SCHEMA, enumerate(CORPORA[name].tolist()))
    actual = top_inner_products(
        vectors.filter("vec_id % 20 = 0"), vectors, band_rows=600, query_rows=30
    )
    assert to_multiset(actual) == to_multiset(
        reference_top_k(CORPORA[name], range(0, len(CORPORA[name]), 20), 10)
    )


def test_bounds_prune_most_inner_products(monkeypatch):
    matrix = make_skewed_vectors(20_000)
    product_counts = []
    original_products = top_k._products
    monkeypatch.setattr(
        top_k,
        "_products",
        lambda *args: product_counts.append(len(args[1])) or original_products(*args),
    )
    norms = np.linalg.norm(matrix, axis=1)
    band = pa.table(
        {"vec_id": range(len(matrix)), "vector": list(matrix), "norm": norms}
    )
    queries = band[:50].append_column("floor", pa.array([NO_FLOOR] * 50))
    principal_axes = np.linalg.svd(matrix, full_matrices=False).Vh[:4].T
    actual = search_band(queries, band, principal_axes, 5, skip_own_id=True)
    expected = [
        (query_id, vec_id, score)
        for query_id, _, vec_id, score in reference_top_k(matrix, range(50), 5)
    ]
    assert to_multiset(zip(*actual.to_pydict().values())) == to_multiset(expected)
    assert sum(product_counts) < 0.05 * 50 * len(matrix) and len(product_counts) < 10


def test_large_norm_vectors_are_ranked_with_clamped_scores(spark):
    huge = 2**40
    rows = [
        (0, [3, 1]),
        (1, [huge, huge]),
        (2, [huge, 1 - huge]),
        (3, [-huge, 0]),
        (4, [huge, 0]),
    ]
    vectors = make_df(spark, VECTORS_SCHEMA, rows)
    actual = top_inner_products(vectors.filter("vec_id < 2"), vectors, band_rows=2)
    assert to_multiset(actual) == to_multiset(
        [
            (0, 1, 1, 4 * huge),
            (0, 2, 4, 3 * huge),
            (0, 3, 2, 2 * huge + 1),
            (0, 4, 3, -3 * huge),
        ]
        + [
            (1, 1, 4, 2**63 - 1),
            (1, 2, 0, 4 * huge),
            (1, 3, 2, huge),
            (1, 4, 3, -(2**63)),
        ]
    )


def test_edge_case_rows_and_empty_input(spark):
    invalid_embeddings = [
        None,
        [1.0, None],
        [math.nan, 0.0],
        [math.inf, 0.0],
        [1e30, 0.0],
    ]
    rows = [
        (0, [1.0, -0.0005]),
        *[(1, [0.5, 2.0])] * 2,
        (2, []),
        (3, [-1.0]),
        (None, [9.0, 9.0]),
    ]
    embeddings = make_df(
        spark,
        "vec_id long, embedding array<float>",
        [*rows, *enumerate(invalid_embeddings, 10)],
    )
    conflicting_columns = {
        name: F.lit("mine")
        for name in ("norm", "band", "block", "floor", "score", "rank")
    }
    vectors = embeddings.withColumns(
        {"vector": quantize("embedding"), **conflicting_columns}
    )
    assert to_multiset(
        top_inner_products(vectors.filter("vec_id % 10 = 0"), vectors)
    ) == to_multiset(
        [(0, 1, 1, 1024 * 512 - 2048), (0, 2, 2, 0), (0, 3, 3, -1024 * 1024)]
    )
    assert top_inner_products(vectors.limit(0), vectors).isEmpty()
    assert top_inner_products(vectors, vectors.limit(0)).isEmpty()
