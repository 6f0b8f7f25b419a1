"""Connected components and PageRank on edge tables, implemented as iterative joins.

Each iteration checkpoints to a scratch table to truncate the lineage and discards the previous one.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regtrail.operators.skew import (
    fits_broadcast,
    find_hot_keys,
    salted_join,
    spread_join,
)
from regtrail.storage.scratch import ScratchTable, scratch_table

DAMPING = 0.85
# PageRank converges when the relative L1 change in scores between checkpoints is within this.
TOLERANCE = 1e-11
ITERATIONS_PER_CHECKPOINT = 6
# Number of past checkpoints combined by Anderson acceleration, which saves most iterations.
ANDERSON_HISTORY_SIZE = 5
# Regularization that keeps the Anderson weights finite when residuals are collinear.
RIDGE = 1e-12


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return ``node, group_id, group_size`` for the components of an undirected graph.

    ``nodes`` has distinct ``node`` rows and ``edges`` has columns ``a, b``. A component's ID is its
    smallest node. An isolated node forms a component of size 1.
    """
    labels = compute_component_labels(edges)
    groups = labels.groupBy("label").agg(
        F.min("node").alias("least"), F.count("*").alias("size")
    )
    return nodes.join(
        spread_join(labels, groups, ["label"], "node"), "node", "left"
    ).select(
        "node",
        F.coalesce("least", "node").alias("group_id"),
        F.coalesce("size", F.lit(1)).alias("group_size"),
    )


def compute_component_labels(edges: DataFrame) -> DataFrame:
    """Return ``node, label`` for each node that has an ``a, b`` edge to another node.

    The label is an arbitrary member of the node's component. Uses randomised contraction
    (Bögeholz, Brand and Todor, 2020): each node merges into the member of its neighbourhood with
    the lowest hash. Each round shrinks any graph, including long chains, by a constant factor, so
    the number of rounds is logarithmic.
    """
    graph = _deduplicate_edges(edges, "a", "b")
    mappings = []
    while graph.count:
        # Use each seed twice: a star's hub then has the lowest hash and absorbs all its leaves.
        mapping = _find_min_hash_neighbours(graph.rows, seed=len(mappings) // 2)
        relabelled = spread_join(
            graph.rows, mapping.rows.toDF("a", "hub_a"), ["a"], "b"
        )
        hot_keys = (
            {} if fits_broadcast(mapping.rows) else find_hot_keys(graph.rows, ["b"])
        )
        relabelled = salted_join(
            relabelled, mapping.rows.toDF("b", "hub_b"), ["b"], "a", hot_keys
        )
        graph = _replace_scratch_table(
            graph, _deduplicate_edges(relabelled, "hub_a", "hub_b")
        )
        mappings.append(mapping)

    labels = _replace_scratch_table(graph, mappings.pop()) if mappings else graph
    for mapping in reversed(mappings):
        joined = spread_join(
            mapping.rows, labels.rows.toDF("hub", "label"), ["hub"], "node", "left"
        )
        joined = joined.select("node", F.coalesce("label", "hub").alias("label"))
        labels = _replace_scratch_table(labels, scratch_table(joined))
        mapping.discard()
    return labels.rows.toDF("node", "label")


def _deduplicate_edges(edges: DataFrame, src: str, dst: str) -> ScratchTable:
    endpoints = [F.least(src, dst).alias("a"), F.greatest(src, dst).alias("b")]
    return scratch_table(
        edges.filter(F.col(src) != F.col(dst)).select(endpoints).distinct()
    )


def _find_min_hash_neighbours(edges: DataFrame, seed: int) -> ScratchTable:
    hashed = [
        F.struct(F.xxhash64(end, F.lit(seed)), F.col(end).alias("hub")) for end in "ab"
    ]
    min_hash_endpoint = F.least(*hashed)["hub"].alias("hub")
    return scratch_table(
        edges.select(F.explode(F.array("a", "b")).alias("node"), min_hash_endpoint)
        .groupBy("node")
        .agg(F.min_by("hub", F.xxhash64("hub", F.lit(seed))).alias("hub"))
    )


def _replace_scratch_table(old: ScratchTable, new: ScratchTable) -> ScratchTable:
    old.discard()
    return new


def page_rank(
    nodes: DataFrame, edges: DataFrame, tolerance: float = TOLERANCE
) -> DataFrame:
    """Return ``node, score`` for distinct ``node`` rows and distinct ``node, target, share`` edges.

    The shares of a node's outgoing edges must sum to 1. A dangling node distributes its score
    evenly to all nodes. That only rescales the solution, so it is enough to iterate
    ``score = 1 + DAMPING * incoming_score`` and normalize the result.
    """
    graph = scratch_table(edges)
    ones = F.array(F.lit(1.0))
    state = scratch_table(
        nodes.select("node", ones.alias("scores"), ones.alias("moves"))
    )
    hot_keys = {} if fits_broadcast(graph.rows) else find_hot_keys(graph.rows, ["node"])

    weights, history_size, residual_bound = [1.0], 0, state.count / (1 - DAMPING)
    while True:
        start_score = sum(
            weight * F.col("scores")[i] for i, weight in enumerate(weights)
        )
        scores = state.rows.select("node", start_score.alias("score"))
        for _ in range(ITERATIONS_PER_CHECKPOINT):
            scores = _propagate_scores(graph.rows, scores, hot_keys)
        scores = state.rows.join(scores, "node", "left").fillna(1.0, "score")
        history_size = min(history_size + 1, ANDERSON_HISTORY_SIZE)
        state = _replace_scratch_table(
            state,
            _checkpoint_scores(scores, F.col("score") - start_score, history_size),
        )
        if state.totals["moved"] <= tolerance * state.totals["score"]:
            break
        # To guarantee termination, skip acceleration while it lags the bound for plain iteration.
        weights = (
            _compute_anderson_weights(state, history_size)
            if state.totals["moved"] <= residual_bound
            else [1.0]
        )
        residual_bound *= DAMPING**ITERATIONS_PER_CHECKPOINT
    graph.discard()
    return state.rows.select(
        "node", (F.col("scores")[0] / state.totals["score"]).alias("score")
    )


def _propagate_scores(
    edges: DataFrame, scores: DataFrame, hot_keys: dict[int, int]
) -> DataFrame:
    """Run one PageRank iteration. Nodes without incoming edges are omitted; their score is 1."""
    contribution = F.coalesce("score", F.lit(1.0)) * F.col("share")
    return (
        salted_join(edges, scores, ["node"], "target", hot_keys, "left")
        .groupBy(F.col("target").alias("node"))
        .agg((1.0 + DAMPING * F.sum(contribution)).alias("score"))
    )


def _checkpoint_scores(
    scores: DataFrame, residual: Column, history_size: int
) -> ScratchTable:
    """Checkpoint each node's recent ``scores`` and their residuals (``moves``), newest first."""
    score_history = scores.select(
        "node",
        F.slice(F.array_prepend("scores", F.col("score")), 1, history_size).alias(
            "scores"
        ),
        F.slice(F.array_prepend("moves", residual), 1, history_size).alias("moves"),
    )
    residuals = F.col("moves")
    terms = {"score": F.col("scores")[0], "moved": F.abs(residuals[0])}
    terms |= {
        f"product_{a}_{b}": residuals[a] * residuals[b]
        for a, b in np.ndindex(history_size, history_size)
    }
    return scratch_table(
        score_history, **{name: F.zeroifnull(F.sum(terms[name])) for name in terms}
    )


def _compute_anderson_weights(state: ScratchTable, history_size: int) -> list[float]:
    """Return the weights, summing to 1, that minimize the combined residual (Anderson, 1965)."""
    dot_products = [
        state.totals[f"product_{a}_{b}"]
        for a, b in np.ndindex(history_size, history_size)
    ]
    gram_matrix = np.reshape(dot_products, (history_size, history_size))
    norms = np.sqrt(gram_matrix.diagonal())
    cosines = gram_matrix / np.outer(norms, norms) + RIDGE * np.eye(history_size)
    weights = np.linalg.solve(cosines, 1 / norms) / norms
    return (weights / weights.sum()).tolist()
