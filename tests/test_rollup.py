from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from regtrail.analytics import holders
from regtrail.functions.codes import CODE_LEVELS
from tests.support import A, B, to_multiset, make_df

PAIRS_SCHEMA = "snapshot_month string, cnpj string, cnae string"
BRANCH_OF_A = f"{A[:8]}000271"


def reference_rollup(rows: list[tuple]) -> list[tuple]:
    """Roll up in Python. Null codes form their own node and aren't deduplicated per establishment."""
    nodes = defaultdict(lambda: (set(), set(), set()))
    for row_id, (month, cnpj, cnae) in enumerate(rows):
        for level, prefix_length in CODE_LEVELS.items():
            pairs, establishments, companies = nodes[
                month, level, cnae and cnae[:prefix_length]
            ]
            pairs.add(row_id if cnae is None else (cnpj, cnae))
            establishments.add(row_id if cnae is None else cnpj)
            companies.add(cnpj and cnpj[:8])
    return [
        (*node, *map(len, distinct_values)) for node, distinct_values in nodes.items()
    ]


def make_small_company_rows(num_companies: int) -> list[tuple]:
    codes = ["6201501", "6201502", "6202300", "6311900", "4711302"]
    return [
        ("2024-01", f"{i // 4:08d}{i // 2 % 2:06d}", codes[i % 5])
        for i in range(4 * num_companies)
    ]


def test_rollup_shuffles_pairs_once(spark, capsys):
    rows = make_small_company_rows(200)
    rollup_df = holders.roll_up_code_hierarchy(make_df(spark, PAIRS_SCHEMA, rows))
    rollup_df.explain()
    exchanges = [
        line for line in capsys.readouterr().out.splitlines() if "Exchange" in line
    ]
    assert sum("cnpj#" in line or "company#" in line for line in exchanges) == 1
    assert to_multiset(rollup_df) == to_multiset(reference_rollup(rows))


@pytest.mark.parametrize(
    "others", [0, 400], ids=["as large companies", "as small companies"]
)
def test_rollup_handles_null_duplicate_and_short_values(spark, others):
    rows = [
        (month, cnpj, cnae)
        for month in ("2024-01", None)
        for cnpj in (A, BRANCH_OF_A, B, "12", "", None)
        for cnae in ("6201501", "6201501", "6202300", "62", "", None, None)
    ]
    rows += make_small_company_rows(others)
    assert to_multiset(
        holders.roll_up_code_hierarchy(make_df(spark, PAIRS_SCHEMA, rows))
    ) == to_multiset(reference_rollup(rows))


def test_empty_input_returns_empty_rollup(spark):
    assert holders.roll_up_code_hierarchy(make_df(spark, PAIRS_SCHEMA, [])).isEmpty()


def test_skewed_company_is_distributed_across_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    skewed_rows = [
        ("2024-01", f"{A[:8]}{branch:04d}00", "6201501") for branch in range(2000)
    ]
    rows = skewed_rows + make_small_company_rows(500)
    pairs_df = make_df(spark, PAIRS_SCHEMA, rows)
    partition_sizes = (
        holders._with_common_prefix_lengths(pairs_df)
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    )
    assert max(row["count"] for row in partition_sizes) < len(skewed_rows) / 4
    assert to_multiset(holders.roll_up_code_hierarchy(pairs_df)) == to_multiset(
        reference_rollup(rows)
    )
