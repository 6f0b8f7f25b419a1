"""Evaluate models on held-out data or against a brute-force search."""

import random
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest

from regtrail.analytics.closure_risk import backtest_closure_risk, predict_closure_risk
from regtrail.analytics.peers import find_peers
from regtrail.analytics.segments import segment
from regtrail.analytics.suggestions import suggest_codes
from regtrail.analytics.trade_names import predict_divisions
from regtrail.queries import estimates
from regtrail.queries.common_sql import CLEAN_RECORDS, IN_LATEST_DUMP, valid_code
from tests.support import (
    A,
    B,
    C,
    D,
    to_multiset,
    make_df,
    make_record,
    run_sql,
    make_snapshots,
)

YEAR = [f"2024-{month:02d}" for month in range(1, 13)]


def load_code_sets(data_dir: str, source: str) -> dict[str, set[str]]:
    rows = run_sql(
        data_dir, f"SELECT cnpj, list(cnae) FROM {source} GROUP BY cnpj"
    ).fetchall()
    return {key: set(codes) for key, codes in rows}


def make_pairs_df(spark, code_sets: dict[str, set]):
    rows = [
        (key, str(code).zfill(7)) for key, codes in code_sets.items() for code in codes
    ]
    return make_df(spark, "cnpj string, cnae string", rows)


def as_matrix(code_sets: list[set]) -> np.ndarray:
    code_index = {code: i for i, code in enumerate(set().union(*code_sets))}
    matrix = np.zeros((len(code_sets), len(code_index)))
    for row, codes in enumerate(code_sets):
        matrix[row, [code_index[code] for code in codes]] = 1
    return matrix


def compute_peer_similarity_gaps(peers_df, code_sets: dict[str, set]) -> list[float]:
    """Validate peers and return the gap to the best Jaccard score per key with an eligible peer."""
    keys = [key for key, codes in code_sets.items() if len(codes) >= 3]
    matrix = as_matrix([code_sets[key] for key in keys])
    companies = np.array([key[:8] for key in keys])
    intersections = matrix @ matrix.T
    sizes = matrix.sum(axis=1)
    jaccard = (
        intersections
        / (sizes[:, None] + sizes - intersections)
        * (companies[:, None] != companies)
    )
    key_index = {key: i for i, key in enumerate(keys)}
    gaps = []
    rows = peers_df.collect()
    assert sorted(row.cnpj for row in rows) == sorted(keys)
    for key, peer, similarity in rows:
        assert (peer is None) == (similarity is None)
        if peer:
            assert (
                0.5
                <= similarity
                == pytest.approx(jaccard[key_index[key], key_index[peer]])
            )
        if (max_similarity := jaccard[key_index[key]].max()) >= 0.5:
            gaps.append(max_similarity - (similarity or 0))
    return gaps


def test_peers_have_maximum_similarity(spark, large_data_dir):
    peers_df = estimates.similar_code_sets(spark, large_data_dir)
    gaps = compute_peer_similarity_gaps(
        peers_df, load_code_sets(large_data_dir, "open_intervals")
    )
    assert max(gaps) < 1e-9


def test_splitting_skewed_buckets_preserves_best_peers(spark, no_broadcast):
    rng = random.Random(1)
    code_sets = {
        f"{rng.choice([1, 1, branch]):08d}{branch:06d}": set(
            rng.sample(range(1, 19), rng.randint(1, 12))
        )
        for branch in range(400)
    }
    assert (
        max(
            compute_peer_similarity_gaps(
                find_peers(make_pairs_df(spark, code_sets), block_sets=16), code_sets
            )
        )
        < 1e-9
    )


def test_finds_best_peers_for_large_random_sets(spark):
    rng = random.Random(1)
    code_sets = {
        f"{company:08d}000100": set(rng.sample(range(1, 41), rng.randint(9, 14)))
        for company in range(3000)
    }
    gaps = compute_peer_similarity_gaps(
        find_peers(make_pairs_df(spark, code_sets)), code_sets
    )
    assert len(gaps) > 2000 and max(gaps) < 1e-9


def test_finds_near_duplicates_of_large_sets(spark):
    rng, code_sets = random.Random(2), {}
    for company in range(0, 400, 2):
        codes = rng.sample(range(1, 400), rng.choice([10, 14, 40, 100]))
        subset_size = rng.randint(len(codes) // 2 + 1, len(codes) - 1)
        code_sets[f"{company:08d}000100"] = set(codes)
        code_sets[f"{company + 1:08d}000100"] = set(codes[:subset_size])
    gaps = compute_peer_similarity_gaps(
        find_peers(make_pairs_df(spark, code_sets)), code_sets
    )
    assert max(gaps) < 1e-9


def segment_cost_ratio(segments_df, code_sets: dict[str, set]) -> float:
    rows = segments_df.collect()
    assert sorted(row.cnpj for row in rows) == sorted(code_sets)
    assert len({(frozenset(code_sets[row.cnpj]), row.segment) for row in rows}) == len(
        set(map(frozenset, code_sets.values()))
    )
    matrix = as_matrix([code_sets[row.cnpj] for row in rows])
    labels, distances = (np.array([row[i] for row in rows]) for i in (1, 2))
    assert set(labels) <= set(range(20))
    for label in set(labels):
        members = matrix[labels == label]
        expected_distances = ((members - members.mean(axis=0)) ** 2).sum(axis=1)
        assert distances[labels == label] == pytest.approx(expected_distances, abs=1e-9)
        # At convergence, no point is closer to this centroid than to its assigned one.
        assert (
            ((matrix - members.mean(axis=0)) ** 2).sum(axis=1) > distances - 1e-6
        ).all()
    return distances.sum() / max(((matrix - matrix.mean(axis=0)) ** 2).sum(), 1e-9)


def test_segmentation_cost_is_below_single_cluster_baseline(spark, large_data_dir):
    segments_df = estimates.segment_establishments(spark, large_data_dir)
    assert (
        segment_cost_ratio(
            segments_df, load_code_sets(large_data_dir, "open_intervals")
        )
        < 0.9
    )


def test_fewer_sets_than_segments(spark, no_broadcast):
    code_sets = {A: {1, 2}, B: {1, 2}, C: {3}}
    assert segment_cost_ratio(
        segment(make_pairs_df(spark, code_sets)), code_sets
    ) == pytest.approx(0)


def test_code_shared_by_all_sets_does_not_collapse_segments(spark):
    code_sets = {f"{key:014d}": {1, 10 + key % 25} for key in range(500)}
    assert segment_cost_ratio(segment(make_pairs_df(spark, code_sets)), code_sets) < 0.5


def test_closure_risk_meets_auc_and_calibration_thresholds(spark, large_data_dir):
    predictions = estimates.predict_pair_closure(spark, large_data_dir).toPandas()
    pairs = run_sql(large_data_dir, "FROM monthly_pairs").df()
    months = sorted(set(pairs.snapshot_month))
    cutoff_pairs, latest_pairs = (
        set(
            pairs[pairs.snapshot_month == month][["cnpj", "cnae"]].itertuples(
                index=False
            )
        )
        for month in (months[-3], months[-1])
    )
    outcomes = predictions[["cnpj", "cnae", "has_left"]].itertuples(index=False)
    assert to_multiset(outcomes) == to_multiset(
        (*pair, pair not in latest_pairs) for pair in cutoff_pairs
    )
    assert predictions.risk.between(0, 1).all()
    assert compute_roc_auc(predictions) >= 0.6
    assert 0.7 < predictions.risk.mean() / predictions.has_left.mean() < 1.4


def compute_roc_auc(predictions: pd.DataFrame) -> float:
    n_pos = predictions.has_left.sum()
    n_neg = (~predictions.has_left).sum()
    return (
        predictions.risk.rank()[predictions.has_left].sum() - n_pos * (n_pos + 1) / 2
    ) / (n_pos * n_neg)


def test_closure_risk_backtest_does_not_leak_future_data(spark):
    rng = random.Random(3)
    timeline = {
        (f"{key:014d}", f"{key % 7 + 1:07d}"): "".join(rng.choices("01", [1, 4], k=7))
        for key in range(200)
    }
    backtest_df = backtest_closure_risk(make_snapshots(spark, timeline, YEAR[:7]))
    point_in_time_df = predict_closure_risk(make_snapshots(spark, timeline, YEAR[:5]))
    assert {row[:2]: row.risk for row in backtest_df.collect()} == pytest.approx(
        {row[:2]: row.risk for row in point_in_time_df.collect()}
    )
    assert backtest_closure_risk(make_snapshots(spark, timeline, YEAR[:4])).isEmpty()


def test_suggestions_outperform_popularity_baseline(spark, large_data_dir):
    first_month_sql = "(SELECT min(snapshot_month) FROM monthly_pairs)"
    initial_code_sets = load_code_sets(
        large_data_dir, f"monthly_pairs WHERE snapshot_month = {first_month_sql}"
    )
    all_time_code_sets = load_code_sets(large_data_dir, "monthly_pairs")
    holder_counts = Counter(
        code for codes in initial_code_sets.values() for code in codes
    )
    popular_codes = sorted(holder_counts, key=lambda code: (-holder_counts[code], code))
    suggestions = defaultdict(dict)
    for key, rank, code in estimates.suggest_next_codes(
        spark, large_data_dir
    ).collect():
        suggestions[key][rank] = code

    hits = baseline_hits = 0
    for key, codes in initial_code_sets.items():
        suggested_codes = set(suggestions[key].values())
        added_codes = all_time_code_sets[key] - codes
        assert sorted(suggestions[key]) == [1, 2, 3, 4, 5]
        assert (
            len(suggested_codes - codes) == 5
            and suggested_codes <= holder_counts.keys()
        )
        hits += bool(added_codes & suggested_codes)
        baseline_codes = [
            code for code in popular_codes[: len(codes) + 5] if code not in codes
        ][:5]
        baseline_hits += bool(added_codes.intersection(baseline_codes))
    assert hits >= 3 * baseline_hits


def test_suggests_fewer_codes_only_when_candidates_are_exhausted(spark, no_broadcast):
    pairs_df = make_pairs_df(spark, {A: {1, 2, 3}, B: {1, 2}, C: {1}, D: {3}})
    suggestions = [
        (row.cnpj, row.place, int(row.cnae))
        for row in suggest_codes(pairs_df).collect()
    ]
    assert to_multiset(row for row in suggestions if row[0] != D) == to_multiset(
        [(B, 1, 3), (C, 1, 2), (C, 2, 3)]
    )
    assert {code for key, _, code in suggestions if key == D} == {1, 2}


def test_division_classifier_outperforms_majority_class_baseline(spark, large_data_dir):
    predictions = estimates.predict_division_from_name(spark, large_data_dir).collect()
    sql = f"""SELECT cnpj, left(min({valid_code("cnae_fiscal_principal")}), 2),
                     left(cnpj, 8)::INT % 5 = 0
              FROM {CLEAN_RECORDS}
              WHERE {IN_LATEST_DUMP} AND cnpj IS NOT NULL AND trim(nome_fantasia, ' ') <> ''
              GROUP BY cnpj"""
    assert to_multiset(row[:3] for row in predictions) == to_multiset(
        run_sql(large_data_dir, sql).fetchall()
    )
    train_label_counts = Counter(
        row.division for row in predictions if row.division and not row.is_test
    )
    assert {row.predicted_division for row in predictions} <= train_label_counts.keys()
    test_rows = [row for row in predictions if row.division and row.is_test]
    majority_class = train_label_counts.most_common(1)[0][0]
    accuracy = np.mean([row.division == row.predicted_division for row in test_rows])
    assert (
        accuracy >= np.mean([row.division == majority_class for row in test_rows]) + 0.3
    )


def test_held_out_names_are_excluded_from_training(spark, no_broadcast):
    rows = [
        ("00000001000100", "4711302", "Mercado Sol"),
        ("00000002000100", "4711302", "Mercado Lua"),
        ("00000003000100", "5611201", "Cantina Sol"),
        ("00000005000100", "0111301", "CANTINA nova"),
        ("00000010000100", "0111301", "Fazenda"),
        ("00000011000100", None, "cantina"),
        ("00000012000100", "9999999", "   "),
        ("00000013000100", "4711302", "???"),
    ]
    records_df = make_df(
        spark,
        "establishments",
        [make_record(key, code, nome_fantasia=name) for key, code, name in rows],
    )
    predictions = {
        int(row.cnpj[:8]): row[3] for row in predict_divisions(records_df).collect()
    }
    assert predictions == {
        1: "47",
        2: "47",
        3: "56",
        5: "56",
        10: "47",
        11: "56",
        13: "47",
    }
