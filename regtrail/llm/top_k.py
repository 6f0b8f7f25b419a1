"""Exact top-k inner product search, pruned by norm and residual bounds (after Li et al., 2017).

Candidates are scanned in descending norm order. Since ``dot(q, x) <= |q||x|``, a query terminates
once the remaining norms are too small to reach its k-th score. For queries still active, both sides
are projected onto the candidates' singular vectors, where the leading components dominate the inner
product: their partial sum plus the product of the residual norms is an upper bound on the score.
Only pairs whose bound reaches the k-th score are fully scored, in integers, so the result is exact.

The same pruning applies across the cluster, with candidates range-partitioned into bands by norm.
The highest-norm band gives each query a score threshold (``floor``), and the query then searches
only the bands whose maximum norm can reach that threshold.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regtrail.storage.scratch import materialize, scratch_table

# Each task searches one band of candidates for one block of queries, one tile at a time.
BAND_ROWS = 16384
QUERY_ROWS = 2048
TILE_ROWS = 512
# Partial sums use the leading components that capture this fraction of the candidates' energy.
HEAD_ENERGY = 0.8
# Bounds are widened by this fraction of |q||x|, which far exceeds any floating-point error.
SLACK = 1e-9
# While |q||x| is below this, no partial sum of the inner product overflows a long.
SAFE_PRODUCT = 9e18
NO_FLOOR, MAX_SCORE = -(2**63), 2**63 - 1

_MATCH_SCHEMA = "query_id long, vec_id long, score long"


def quantize(embedding: Column | str, scale: int = 1024) -> Column:
    """Return ``floor(scale * x)`` per component, or null if it is non-finite or overflows a long."""
    scaled = F.transform(embedding, lambda x: x.cast("double") * scale)
    return F.transform(scaled, lambda x: F.when(F.abs(x) < 2.0**63, F.floor(x)))


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    skip_own_id: bool = True,
    band_rows: int = BAND_ROWS,
    query_rows: int = QUERY_ROWS,
) -> DataFrame:
    """Return ``query_id, rank, vec_id, score`` for up to ``k`` top candidates per query.

    Both inputs need ``vec_id`` and an integer ``vector``; other columns are ignored. Ties are
    broken by ascending id. Shorter vectors are zero-padded and rows are deduplicated. Rows with a
    null id, vector or component are dropped. Scores are clamped to the range of a long. If either
    input is empty, the result is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    query_table = scratch_table(
        _prepare_vectors(queries), width=F.max(F.size("vector"))
    )
    candidate_table = scratch_table(
        _prepare_vectors(candidates), width=F.max(F.size("vector"))
    )
    width = max(query_table.totals["width"] or 1, candidate_table.totals["width"] or 1)
    basis = _compute_top_singular_vectors(candidate_table.rows, width)
    banded_df = materialize(
        candidate_table.rows.repartitionByRange(
            math.ceil(candidate_table.count / band_rows) or 1, F.desc("norm"), "vec_id"
        ).withColumn("band", F.spark_partition_id())
    )
    candidate_table.discard()
    bands = (
        banded_df.groupBy("band")
        .agg(F.max("norm").alias("longest"))
        .toArrow()
        .sort_by("band")
    )
    n_blocks = math.ceil(query_table.count / query_rows) or 1
    query_df = query_table.rows.withColumn(
        "block", F.pmod(F.xxhash64("vec_id"), n_blocks).cast("int")
    )

    def search_bands(band_queries: DataFrame, band_filter: Column) -> DataFrame:
        block_ids = F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))
        replicated_df = banded_df.filter(band_filter).withColumn("block", block_ids)
        return (
            band_queries.groupBy("band", "block")
            .cogroup(replicated_df.groupBy("band", "block"))
            .applyInArrow(
                lambda q, x: search_band(q, x, basis, k, skip_own_id), _MATCH_SCHEMA
            )
        )

    band_ids = bands["band"].to_pylist() or [0]
    initial_queries = query_df.withColumns(
        {"band": F.lit(band_ids[0]), "floor": F.lit(NO_FLOOR)}
    )
    initial_matches = materialize(
        search_bands(initial_queries, F.col("band") == band_ids[0])
    )
    thresholds = initial_matches.groupBy(F.col("query_id").alias("vec_id")).agg(
        F.when(F.count("*") >= k, F.min("score")).alias("floor")
    )
    threshold = F.coalesce("floor", F.lit(NO_FLOOR))
    eligible_band_norms = F.filter(
        F.lit(bands["longest"].to_numpy()),
        lambda x: x * F.col("norm") * (1 + SLACK) >= threshold,
    )
    pending = scratch_table(
        query_df.join(thresholds, "vec_id", "left")
        .withColumns({"floor": threshold, "reach": F.size(eligible_band_norms)})
        .filter("reach > 1"),
        reach=F.max("reach"),
    )
    other_bands = F.explode(F.slice(F.lit(np.int32(band_ids)), 2, F.col("reach") - 1))
    last_band = band_ids[(pending.totals["reach"] or 1) - 1]
    other_matches = search_bands(
        pending.rows.withColumn("band", other_bands),
        F.col("band").between(band_ids[0] + 1, last_band),
    )

    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    ranked = initial_matches.union(other_matches).select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    )
    return ranked.filter(F.col("rank") <= k)


@dataclass(frozen=True)
class _Vectors:
    ids: np.ndarray
    exact: np.ndarray
    norms: np.ndarray
    # Leading projected components, then the residual norm, so one dot product gives the bound.
    bounding: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table, basis: np.ndarray) -> "_Vectors":
        matrix = _to_matrix(rows["vector"], len(basis))
        projected = matrix @ basis
        residual_norms = np.linalg.norm(
            matrix - projected @ basis.T, axis=1, keepdims=True
        )
        ids = rows["vec_id"].to_numpy()
        norms = rows["norm"].to_numpy()
        return cls(ids, matrix, norms, np.hstack([projected, residual_norms]))


def search_band(
    queries: pa.Table, band: pa.Table, basis: np.ndarray, k: int, skip_own_id: bool
) -> pa.Table:
    """Return each query's top ``k`` candidates in ``band`` that score at least its ``floor``."""
    query_vectors = _Vectors.of(queries, basis)
    candidates = _Vectors.of(
        band.sort_by([("norm", "descending"), ("vec_id", "ascending")]), basis
    )
    thresholds = queries["floor"].to_numpy().copy()
    top_k = np.empty((3, 0), np.int64)

    for start in range(0, len(candidates.ids), TILE_ROWS):
        norm_bounds = query_vectors.norms * candidates.norms[start]
        cutoffs = np.where(
            thresholds > NO_FLOOR, thresholds - SLACK * norm_bounds, -np.inf
        )
        if not len(active := np.flatnonzero(norm_bounds >= cutoffs)):
            break
        bounds = (
            query_vectors.bounding[active]
            @ candidates.bounding[start : start + TILE_ROWS].T
        )
        q, x = np.nonzero(bounds >= cutoffs[active, None])
        q, x = active[q], start + x
        if skip_own_id:
            q, x = np.stack([q, x])[:, query_vectors.ids[q] != candidates.ids[x]]
        scores = _products(query_vectors, q, candidates, x)
        matches = np.stack([q, candidates.ids[x], scores])[:, scores >= thresholds[q]]

        top_k = np.hstack([top_k, matches])
        top_k = top_k[:, np.lexsort((top_k[1], -top_k[2], top_k[0]))]
        ranks = np.arange(top_k.shape[1]) - np.searchsorted(top_k[0], top_k[0]) + 1
        thresholds[top_k[0, ranks == k]] = top_k[2, ranks == k]
        top_k = top_k[:, ranks <= k]
    return pa.table(
        {"query_id": query_vectors.ids[top_k[0]], "vec_id": top_k[1], "score": top_k[2]}
    )


def _products(
    left: _Vectors, a: np.ndarray, right: _Vectors, b: np.ndarray
) -> np.ndarray:
    """Compute ``dot(left[a[i]], right[b[i]])`` for each i, in chunks of about 1M components."""
    n_chunks = len(a) * left.exact.shape[1] // (1 << 20) + 1
    pairs = zip(np.array_split(a, n_chunks), np.array_split(b, n_chunks))
    scores = np.concatenate(
        [np.vecdot(left.exact[i], right.exact[j]) for i, j in pairs]
    )
    for idx in np.flatnonzero(left.norms[a] * right.norms[b] >= SAFE_PRODUCT):
        exact_score = math.sumprod(
            left.exact[a[idx]].tolist(), right.exact[b[idx]].tolist()
        )
        scores[idx] = min(max(exact_score, NO_FLOOR), MAX_SCORE)
    return scores


def _prepare_vectors(vectors: DataFrame) -> DataFrame:
    """Return distinct non-null ``vec_id, vector, norm`` rows. A null component nulls the norm."""
    squared_norm = F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    return (
        vectors.select(
            F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
        )
        .withColumn("norm", F.sqrt(squared_norm))
        .filter(F.col("vec_id").isNotNull() & F.col("norm").isNotNull())
        .distinct()
    )


def _compute_top_singular_vectors(vectors: DataFrame, width: int) -> np.ndarray:
    """Return, as columns, the leading right singular vectors that capture ``HEAD_ENERGY``."""

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((width, width))
        for batch in batches:
            matrix = _to_matrix(batch["vector"], width).astype(float)
            gram += matrix.T @ matrix
        cells = np.flatnonzero(gram)
        yield pa.record_batch({"cell": cells, "value": gram.ravel()[cells]})

    partials = vectors.select("vector").mapInArrow(
        compute_partial_gram, "cell long, value double"
    )
    sums = partials.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    gram = np.bincount(sums["cell"].to_numpy(), sums["value"].to_numpy(), width * width)
    basis, energies, _ = np.linalg.svd(gram.reshape(width, width))
    return basis[
        :, : np.searchsorted(energies.cumsum(), HEAD_ENERGY * energies.sum()) + 1
    ]


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), width), np.int64)
    value_mask = np.arange(width) < pc.list_value_length(vectors).to_numpy()[:, None]
    matrix[value_mask] = pc.list_flatten(vectors).to_numpy()
    return matrix
