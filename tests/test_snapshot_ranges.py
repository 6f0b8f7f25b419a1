from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from regtrail import Snapshots, snapshots_from_records
from regtrail.operators import snapshots
from regtrail.storage.scratch import get_shared_folder
from tests.support import MONTHS, A, B, to_multiset, make_df, make_record

KEYS = [f"{i * 7919 % 10_000:08d}000100" for i in range(200)]


def test_monthly_snapshots_are_sorted_and_share_key_ranges(spark, store, monkeypatch):
    monkeypatch.setattr(snapshots, "MIN_RANGE_ROWS", 200)
    records = [
        make_record(key, "7", dump_month=month) for month in MONTHS for key in KEYS
    ]
    scratch_dir = get_shared_folder(spark) / "scratch"
    initial_tables = scratch_dir.child_names()
    version = snapshots_from_records(store, make_df(spark, "establishments", records))

    layouts = [
        [
            pq.ParquetFile(file).read()["cnpj"].to_pylist()
            for file in sorted(Path(urlparse(folder).path).glob("*.parquet"))
        ]
        for folder in version.folders("snapshots")
    ]
    assert len(layouts[0]) == 4 and layouts == [layouts[0]] * len(MONTHS)
    assert [key for file_keys in layouts[0] for key in file_keys] == sorted(KEYS)
    assert scratch_dir.child_names() == initial_tables


def test_range_partitioning_precedes_month_explode_and_balances_output(
    spark, monkeypatch, capsys
):
    monkeypatch.setattr(snapshots, "MIN_RANGE_ROWS", 1)
    # Skew the input: the lower keys appear in every month, the higher keys only in the last.
    recurring_rows = [
        (month, key, "0000007") for month in MONTHS for key in sorted(KEYS)[:100]
    ]
    rows = recurring_rows + [(MONTHS[-1], key, "0000007") for key in sorted(KEYS)[100:]]
    duplicated_df = make_df(
        spark, "snapshot_month string, cnpj string, cnae string", rows * 2
    )
    partitioned_df = snapshots.deduplicate_snapshots(
        Snapshots(duplicated_df, MONTHS), ranged=True
    ).rows

    partitioned_df.explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and plan.rindex("Generate") < plan.index(
        "Exchange"
    )
    partition_sizes = [
        row["count"]
        for row in partitioned_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) <= len(rows) / 8 + len(MONTHS)
    assert to_multiset(partitioned_df) == to_multiset(rows)


def test_handles_nulls_and_duplicates_across_months(spark, store):
    invalid_records = [
        make_record(B, None, dump_month=MONTHS[0]),
        make_record(B, "7", dump_month=MONTHS[1]) | {"cnpj_ordem": None},
    ]
    empty_snapshots = snapshots_from_records(
        store, make_df(spark, "establishments", invalid_records)
    ).snapshots()
    assert empty_snapshots.months == MONTHS[:2] and empty_snapshots.rows.isEmpty()

    duplicate_records = [make_record(A, "7", dump_month=MONTHS[2])] * 2
    version = snapshots_from_records(
        store, make_df(spark, "establishments", invalid_records + duplicate_records)
    )
    assert version.snapshots().months == MONTHS[:3]
    assert to_multiset(version.snapshots().rows) == to_multiset(
        [(MONTHS[2], A, "0000007")]
    )
