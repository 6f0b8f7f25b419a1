import random

import numpy as np
import pytest

from regtrail.llm import queries
from regtrail.llm.mixing import run_flight_phase, plan_mixture, repeat_rows
from tests.llm.corpora import (
    SCHEMA,
    assert_input_preserved,
    documents,
    make_edge_case_documents,
)
from tests.support import to_multiset, make_df, read_table_rows


def reference_targets(sizes: dict, weights: dict, budget_ratio: float = 1.0) -> dict:
    targets, uncapped_sources = dict.fromkeys(sizes, 0.0), {
        source for source in sizes if weights.get(source)
    }
    remaining_budget = budget_ratio * sum(sizes.values())
    while remaining_budget > 0 and uncapped_sources:
        for source in uncapped_sources:
            targets[source] += (
                remaining_budget
                * weights[source]
                / sum(weights[s] for s in uncapped_sources)
            )
        capped_sources = {
            source for source in uncapped_sources if targets[source] > 3 * sizes[source]
        }
        remaining_budget = sum(
            targets[source] - 3 * sizes[source] for source in capped_sources
        )
        targets |= {source: 3.0 * sizes[source] for source in capped_sources}
        uncapped_sources -= capped_sources
    return targets


def assert_balanced(
    rows: list[dict], weights: dict | None = None, budget_ratio: float = 1.0
) -> None:
    sources = sorted(
        {row["source"] for row in rows}, key=lambda source: (source is None, source)
    )
    rows_by_source = {
        source: [row for row in rows if row["source"] == source] for source in sources
    }
    sizes = {
        source: sum(
            len((r["text"] or "").encode().split()) for r in rows_by_source[source]
        )
        for source in sources
    }
    targets = reference_targets(
        sizes,
        weights or {source: i % 3 + 1 for i, source in enumerate(sources)},
        budget_ratio,
    )
    for source, source_rows in rows_by_source.items():
        sampling_rate = targets[source] / (sizes[source] or 1)
        for row in source_rows:
            assert (row["source_size"], row["target"]) == (
                sizes[source],
                pytest.approx(targets[source]),
            )
            assert abs(row["copies"] - sampling_rate) < 1 and row["copies"] <= 3
        sampled_words = sum(row["size"] * row["copies"] for row in source_rows)
        assert abs(sampled_words - targets[source]) <= max(
            row["size"] for row in source_rows
        )
        assert (
            abs(
                sum(row["copies"] for row in source_rows)
                - sampling_rate * len(source_rows)
            )
            < 3
        )


def test_flight_phase_preserves_totals_and_inclusion_probabilities():
    rng = np.random.default_rng(0)
    inclusion_probs = rng.random(30)
    balancing_matrix = np.stack(
        [np.r_[[5.0] * 10, rng.integers(1000, size=20)], np.ones(30)]
    )
    samples = np.array(
        [run_flight_phase(inclusion_probs, balancing_matrix, rng) for _ in range(1500)]
    )
    assert np.allclose(samples @ balancing_matrix.T, balancing_matrix @ inclusion_probs)
    assert (samples % 1 > 0).sum(axis=1).max() <= 2
    assert samples.mean(axis=0) == pytest.approx(inclusion_probs, abs=0.05)


def test_skewed_source_is_balanced_across_blocks_deterministically(spark, no_broadcast):
    rng = random.Random(0)
    sources = rng.choices(
        ["hot", "Zed", "é", "rare", "b", None], [40, 20, 10, 1, 20, 9], k=1500
    )
    rows = [
        (i, "w " * int(rng.paretovariate(2) * 9), "en", s)
        for i, s in enumerate(sources)
    ]
    docs_df = make_df(spark, SCHEMA, [*rows, (-1, "", "en", "wordless")])
    plan_df = plan_mixture(docs_df, (1, 2, 3), block_rows=16)
    assert_balanced(plan_df.toArrow().to_pylist())
    assert to_multiset(
        plan_mixture(docs_df.repartition(7), (1, 2, 3), block_rows=16)
    ) == to_multiset(plan_df)
    copy_counts = {(row.doc_id,): row.copies for row in plan_df.collect() if row.copies}
    assert to_multiset(repeat_rows(plan_df).select("doc_id")) == copy_counts


@pytest.mark.parametrize("share", [0.25, 9.0])
def test_supports_per_source_weights_and_custom_budgets(spark, share):
    rows = [(i, "w " * (i % 17), "en", ["a", "b", None][i % 3]) for i in range(300)]
    weights = {"a": 0.2, None: 0.5}
    plan_df = plan_mixture(make_df(spark, SCHEMA, rows), weights, share)
    assert_balanced(plan_df.toArrow().to_pylist(), weights, share)


def test_handles_edge_cases_and_empty_input(spark):
    plan_df = plan_mixture(make_edge_case_documents(spark), (1, 2, 3))
    assert_input_preserved(plan_df, "size", "source_size", "target", "copies")
    assert_balanced(plan_df.toArrow().to_pylist())
    assert plan_mixture(documents(spark, []), (1,)).isEmpty()


def test_source_mixture_query_is_balanced(spark, data_dir):
    docs_by_id = {row["doc_id"]: row for row in read_table_rows(data_dir, "documents")}
    rows = queries.source_mixture(spark, data_dir).toArrow().to_pylist()
    assert len(rows) == len(docs_by_id) and all(
        row["taken"] == row["size"] * row["copies"] for row in rows
    )
    assert_balanced([docs_by_id[row["doc_id"]] | row for row in rows])
