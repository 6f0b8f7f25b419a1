"""Test that sketch estimates are within their documented error bounds of the exact results."""

import pytest
from pyspark.sql import functions as F

from regtrail import MissingDataError, Snapshots
from regtrail.analytics import sketches
from regtrail.analytics.known_keys import probe_bloom_filter, write_bloom_filter
from regtrail.queries import estimates
from regtrail.queries.common_sql import INTERVALS, ITEMS, KEYS, month_number
from regtrail.schemas import INTERVAL_SCHEMA, REGISTRY_FIELDS
from tests.support import A, B, to_multiset, make_df, make_record, run_sql


def close(estimate: int, exact: int, rel_tol: float) -> bool:
    return abs(estimate - exact) <= max(2, rel_tol * exact)


def collect_by_key(rows, num_key_cols: int) -> dict:
    return {row[:num_key_cols]: row[num_key_cols:] for row in to_multiset(rows)}


def make_sequential_keys(spark, start: int, end: int):
    return spark.range(start, end).select(
        F.lpad(F.col("id").cast("string"), 14, "0").alias("cnpj")
    )


def test_holders_per_quarter(spark, large_data_dir):
    sql = """SELECT left(snapshot_month, 5) || 'Q' || (right(snapshot_month, 2)::INT + 2) // 3,
                    cnae, count(DISTINCT cnpj), count(DISTINCT left(cnpj, 8))
             FROM monthly_pairs GROUP BY ALL"""
    exact = collect_by_key(run_sql(large_data_dir, sql).fetchall(), 2)
    approx = collect_by_key(estimates.approx_holders_per_code(spark, large_data_dir), 2)
    assert approx.keys() == exact.keys()
    assert all(
        close(estimate, expected, 0.05) and estimate >= 1
        for k in exact
        for estimate, expected in zip(approx[k], exact[k])
    )


def test_dump_profile(spark, large_data_dir):
    sql = " UNION ALL ".join(
        f"""SELECT dump_month, '{name}', count(*), count(*) - count({name}), max(length({name})),
                   count(DISTINCT {name}) FROM establishments GROUP BY 1"""
        for name in REGISTRY_FIELDS
    )
    exact = collect_by_key(run_sql(large_data_dir, sql).fetchall(), 5)
    approx = collect_by_key(estimates.approx_dump_profile(spark, large_data_dir), 5)
    assert approx.keys() == exact.keys()
    assert all(close(approx[key][0], exact[key][0], 0.05) for key in exact)


def test_profile_distinguishes_empty_string_from_null(spark):
    records_df = make_df(
        spark,
        "establishments",
        [make_record(A, "1", uf=""), make_record(B, "1", uf=None)],
    )
    profile = collect_by_key(sketches.profile_fields(records_df).drop("dump_month"), 1)
    assert profile["uf",] == (2, 1, 0, 1)
    assert profile["pais",] == (2, 2, None, 0)


def test_snapshot_overlap(spark, large_data_dir):
    pairs_by_month = {}
    for key, code, month in run_sql(large_data_dir, "FROM monthly_pairs").fetchall():
        pairs_by_month.setdefault(month, set()).add((key, code))
    approx = collect_by_key(estimates.approx_snapshot_overlap(spark, large_data_dir), 2)
    assert approx.keys() == {
        (a, b) for a in pairs_by_month for b in pairs_by_month if a < b
    }
    for (a, b), (union_size, jaccard) in approx.items():
        exact_union_size = len(pairs_by_month[a] | pairs_by_month[b])
        assert close(union_size, exact_union_size, 0.02)
        assert jaccard == pytest.approx(
            len(pairs_by_month[a] & pairs_by_month[b]) / exact_union_size, abs=0.03
        )


def test_snapshot_overlap_above_sketch_capacity(spark):
    earlier_df = make_sequential_keys(spark, 0, 900_000).withColumn(
        "snapshot_month", F.lit("2024-01")
    )
    later_df = make_sequential_keys(spark, 600_000, 1_000_000).withColumn(
        "snapshot_month", F.lit("2024-02")
    )
    pairs_df = earlier_df.union(later_df).withColumn("cnae", F.lit("0111301"))
    (row,) = sketches.estimate_snapshot_overlap(Snapshots.of(pairs_df)).collect()
    assert close(row.pairs_in_either, 1_000_000, 0.02)
    assert row.jaccard == pytest.approx(0.3, abs=0.03)


def test_interval_lengths(spark, large_data_dir):
    length_sql = (
        f"{month_number('valid_to_month')} - {month_number('valid_from_month')} + 1"
    )
    sql = f"SELECT left(cnae, 2), list({length_sql}) FROM closed_intervals GROUP BY 1"
    lengths = dict(run_sql(large_data_dir, sql).fetchall())
    approx = to_multiset(estimates.approx_interval_lengths(spark, large_data_dir))
    assert {row[0]: row[1] for row in approx} == {
        key: len(values) for key, values in lengths.items()
    }
    for division, count, *percentiles in approx:
        for quantile, value in zip((0.5, 0.9, 0.99), percentiles):
            assert sum(n < value for n in lengths[division]) < quantile * count
            assert sum(n <= value for n in lengths[division]) >= quantile * count


def test_interval_length_is_inclusive_across_year_boundary(spark):
    closed_df = make_df(spark, INTERVAL_SCHEMA, [(A, "0111301", "2023-11", "2024-02")])
    assert to_multiset(sketches.compute_duration_percentiles(closed_df)) == to_multiset(
        [("01", 1, 4, 4, 4)]
    )


def test_hot_request_keys(spark, large_data_dir):
    sql = f"SELECT cnpj, count(*) FROM {ITEMS} GROUP BY 1"
    exact = dict(run_sql(large_data_dir, sql).fetchall())
    total = sum(exact.values())
    approx = dict(estimates.approx_hot_request_keys(spark, large_data_dir).collect())
    assert {
        key for key, count in exact.items() if count >= 0.005 * total
    } <= approx.keys()
    for key, count in approx.items():
        assert exact[key] >= 0.004 * total
        assert abs(count - exact[key]) <= 0.001 * total


def test_detects_hot_key_near_threshold_among_rare_keys(spark):
    row_id = F.col("id")
    key = F.when(row_id % 200 == 0, 1).when(row_id % 260 == 1, 2).otherwise(row_id + 10)
    items_df = spark.range(400_000).select(key.cast("string").alias("key_text"))
    ((hot_key, count),) = sketches.find_hot_keys(items_df).collect()
    assert int(hot_key) == 1 and abs(count - 2000) <= 400


def test_prefilter_request_keys(spark, large_data_dir):
    sql = f"SELECT cnpj, cnpj IN (SELECT cnpj FROM {INTERVALS}) FROM {KEYS}"
    is_known = dict(run_sql(large_data_dir, sql).fetchall())
    maybe_known = dict(
        estimates.prefilter_request_keys(spark, large_data_dir).collect()
    )
    assert maybe_known.keys() == is_known.keys()
    assert all(maybe_known[key] for key in is_known if is_known[key])
    false_positive_flags = [maybe_known[key] for key in is_known if not is_known[key]]
    assert sum(false_positive_flags) <= 0.02 * len(false_positive_flags) + 3


def test_bloom_filter_is_compact_and_has_no_false_negatives(spark, tmp_path):
    write_bloom_filter(make_sequential_keys(spark, 0, 100_000), str(tmp_path))
    assert (
        sum(file.stat().st_size for file in tmp_path.rglob("*.parquet")) < 4 * 100_000
    )
    known_df = make_sequential_keys(spark, 0, 100_000)
    unknown_df = make_sequential_keys(spark, 100_000, 200_000)
    assert (
        probe_bloom_filter(known_df, str(tmp_path)).filter("maybe_known").count()
        == 100_000
    )
    assert (
        probe_bloom_filter(unknown_df, str(tmp_path)).filter("maybe_known").count()
        < 1_000
    )


def test_empty_bloom_filter_matches_no_keys_and_missing_filter_raises(spark, tmp_path):
    keys_df = make_df(spark, "cnpj string", [(A,)])
    with pytest.raises(MissingDataError):
        probe_bloom_filter(keys_df, str(tmp_path))
    write_bloom_filter(keys_df.limit(0), str(tmp_path))
    assert to_multiset(probe_bloom_filter(keys_df, str(tmp_path))) == to_multiset(
        [(A, False)]
    )
