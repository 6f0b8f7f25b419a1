"""Mix sources to target weights using cube-method balanced sampling (Deville and Tillé, 2004).

A source with sampling rate ``rate`` contributes ``floor(rate)`` copies of every document, plus a
sample whose inclusion probability is the fractional part. The *flight phase* moves these
probabilities to 0 or 1 along random directions that preserve the expected word and document counts.
It runs in parallel on blocks of documents, each leaving at most two undecided, which are merged
into new blocks for the next round. The *landing phase* rounds the last two of each source. Both
totals are therefore exact up to those two documents, avoiding the variance of independent sampling.
"""

import math
from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regtrail.llm.documents import DOC_KEY, select_with_key, join_results, tokenize_text
from regtrail.operators.skew import spread_join
from regtrail.schemas import get_unique_column_name
from regtrail.storage.scratch import materialize, scratch_table

BLOCK_ROWS = 2048
# Tolerance for rounding an inclusion probability to 0 or 1.
EPSILON = 1e-9

Weights = Mapping[str | None, float] | Sequence[float]


def plan_mixture(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Add the word count ``size``, the per-source ``source_size`` and ``target``, and ``copies``.

    A budget of ``share`` times the total word count is allocated to sources by ``weights``: either
    a mapping, where missing sources get zero weight, or a sequence cycled over the sources in code
    point order, nulls last. Each target is capped at ``max_repeats`` times the source size, and the
    excess is redistributed to the other sources by weight.

    Null is treated as a separate source. A text with no words has size 0 and is sampled like the
    rest of its source; a source with no words contributes nothing. Duplicate rows are sampled as one
    unit. The result is deterministic for given rows and ``seed``, regardless of row order or
    partitioning. Long texts are never truncated, empty input gives empty output, and existing
    columns with the output names are replaced.
    """
    if block_rows < 4:
        raise ValueError("blocks need at least 4 rows")
    source_key = F.struct(F.col("source").cast("string").alias("name"))
    doc_sizes = select_with_key(
        docs,
        source_key.alias("source_key"),
        F.size(tokenize_text()).cast("long").alias("size"),
    )
    units = scratch_table(
        doc_sizes.groupBy(*DOC_KEY, "source_key", "size").agg(
            F.count("*").alias("rows")
        )
    )
    sources = scratch_table(
        _compute_source_targets(units.rows, weights, share, max_repeats),
        largest=F.max("units"),
    )

    rate = F.zeroifnull(F.try_divide("target", "source_size"))
    seeded_hash = F.xxhash64(*DOC_KEY, F.lit(seed))
    undecided = spread_join(
        units.rows, sources.rows, ["source_key"], DOC_KEY
    ).withColumns(
        {
            "draw": seeded_hash,
            "block": F.pmod(seeded_hash, F.ceil(F.col("units") / block_rows)),
            "chance": rate - F.floor(rate),
        }
    )
    decided = []
    num_blocks = math.ceil((sources.totals["largest"] or 1) / block_rows)
    while num_blocks > 1:
        balanced = materialize(_balance_blocks(undecided, land=False))
        is_decided = F.col("chance").isin(0.0, 1.0)
        merge_factor = block_rows // 2
        decided.append(balanced.filter(is_decided))
        undecided = balanced.filter(~is_decided).withColumn(
            "block", F.floor(F.col("block") / merge_factor)
        )
        num_blocks = math.ceil(num_blocks / merge_factor)
    decided.append(materialize(_balance_blocks(undecided, land=True)))
    units.discard()
    sources.discard()

    copies = (F.floor(rate) + F.col("chance")).cast("int").alias("copies")
    plan = reduce(DataFrame.unionByName, decided)
    plan = plan.select(*DOC_KEY, "source_key", "size", "source_size", "target", copies)
    return join_results(docs, plan, source_key=source_key)


def repeat_rows(plan: DataFrame) -> DataFrame:
    """Build the mixture by repeating each row ``copies`` times."""
    copy_col = get_unique_column_name("copy", plan)
    return plan.withColumn(
        copy_col, F.explode(F.array_repeat(F.lit(0), "copies"))
    ).drop(copy_col)


def _compute_source_targets(
    units: DataFrame, weights: Weights, share: float, max_repeats: int
) -> DataFrame:
    """Compute each source's target word count. The global windows only see one row per source."""
    sources = units.groupBy("source_key").agg(
        F.sum(F.col("size") * F.col("rows")).alias("source_size"),
        F.count("*").alias("units"),
    )
    weight = F.col("weight")
    cap = F.col("source_size") * max_repeats
    global_window = Window.orderBy()
    # Water-filling: sources reach their caps in this order. ``level`` is the words per unit of weight
    # for the remaining sources if all earlier ones are capped; the final level is the maximum.
    cap_window = Window.orderBy(
        F.try_divide(cap, weight).asc_nulls_last(), "source_key"
    )
    allocated = F.sum(cap).over(cap_window) - cap
    remaining_weight = (
        F.sum(weight).over(global_window) - F.sum(weight).over(cap_window) + weight
    )
    level = F.when(
        weight > 0,
        (share * F.sum("source_size").over(global_window) - allocated)
        / remaining_weight,
    )
    target = F.least(
        cap.cast("double"), F.zeroifnull(F.max("level").over(global_window)) * weight
    )
    return (
        sources.withColumn("weight", _source_weight(weights))
        .withColumn("level", level)
        .select("source_key", "units", "source_size", target.alias("target"))
    )


def _source_weight(weights: Weights) -> Column:
    name = F.col("source_key.name")
    values = list(
        map(float, weights.values() if isinstance(weights, Mapping) else weights)
    )
    if not values or min(values) < 0:
        raise ValueError("give at least one weight, and none that is negative")
    if isinstance(weights, Mapping):
        return sum(
            name.eqNullSafe(source).cast("int") * w
            for source, w in zip(weights, values)
        )
    source_idx = F.row_number().over(Window.orderBy(name.asc_nulls_last())) - 1
    return F.get(F.lit(values), source_idx % len(values))


def _balance_blocks(units: DataFrame, land: bool) -> DataFrame:
    def balance_block(block: pa.Table) -> pa.Table:
        block = block.sort_by(
            [(name, "ascending") for name in ("size", "draw", *DOC_KEY)]
        )
        hashes = block["draw"].to_numpy()
        row_counts = block["rows"].to_numpy()
        rng = np.random.default_rng(np.bitwise_xor.reduce(hashes.view(np.uint64)))
        totals = np.stack([block["size"].to_numpy() * row_counts, row_counts]).astype(
            float
        )
        probs = run_flight_phase(block["chance"].to_numpy(), totals, rng)
        if land:
            probs = run_landing_phase(probs, totals)
        return block.set_column(
            block.column_names.index("chance"), "chance", pa.array(probs)
        )

    return units.groupBy("source_key", "block").applyInArrow(
        balance_block, units.schema.toNullable()
    )


def run_flight_phase(
    probs: np.ndarray, totals: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Randomly round all but at most two inclusion probabilities to 0 or 1.

    Preserves ``totals @ probs`` and each probability's expectation. ``totals`` has two rows, so any
    three units have a direction in its null space. Disjoint triples each move forwards or backwards
    along their direction until one of the three reaches 0 or 1.
    """
    probs = _round_near_integers(probs)
    while len(undecided := np.flatnonzero(probs % 1)) > 2:
        triples = undecided[len(undecided) % 3 :].reshape(-1, 3)
        direction = np.linalg.svd(totals[:, triples].swapaxes(0, 1)).Vh[:, -1]
        current = probs[triples]
        magnitude = np.maximum(np.abs(direction), 1e-300)
        forward_step = (np.where(direction > 0, 1 - current, current) / magnitude).min(
            axis=1
        )
        backward_step = (np.where(direction > 0, current, 1 - current) / magnitude).min(
            axis=1
        )
        is_forward = (
            rng.random(len(triples)) * (forward_step + backward_step) < backward_step
        )
        step = np.where(is_forward, forward_step, -backward_step)
        probs[triples] = _round_near_integers(current + step[:, None] * direction)
    return probs


def run_landing_phase(probs: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Round the few undecided ``probs``, minimising word count error, then document count error."""
    undecided = np.flatnonzero(probs % 1)

    def compute_errors(candidate: tuple[int, ...]) -> list[float]:
        return np.abs(totals[:, undecided] @ (candidate - probs[undecided])).tolist()

    rounded = probs.copy()
    rounded[undecided] = min(product((0, 1), repeat=len(undecided)), key=compute_errors)
    return rounded


def _round_near_integers(probs: np.ndarray) -> np.ndarray:
    nearest = np.abs(np.round(probs))
    return np.where(np.abs(probs - nearest) < EPSILON, nearest, probs)
