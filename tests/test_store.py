"""Tests for the store layout and its handling of job failures, reruns and corrupt files."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from regtrail import (
    ConcurrentWriteError,
    JobError,
    MissingDataError,
    ReconciliationError,
    Snapshots,
    advance,
    build_history,
    catch_up,
    recover_open_table,
)
from regtrail.operators.snapshots import extend_intervals
from regtrail.plans.upkeep import validate_open_table, stage_catch_up
from regtrail.storage.health import probe_tables
from regtrail.storage.scratch import materialize, scratch_scope, get_shared_folder
from regtrail.storage.store import INTERVALS as INTERVALS_TABLE
from tests.support import (
    INTERVALS,
    MONTHS,
    A,
    B,
    to_multiset,
    history_of,
    make_snapshots,
)


def data_files(folder) -> list[Path]:
    return sorted(Path(folder).rglob("*.parquet"))


def truncate_file(file: Path, length: int) -> None:
    """Truncate a file to `length` bytes to simulate corruption."""
    file.write_bytes(file.read_bytes()[:length])


@pytest.fixture
def snapshots(spark):
    return make_snapshots(spark)


@pytest.fixture
def store_at_march(store, snapshots):
    build_history(store, snapshots.between(None, "2024-03"))
    return store


def test_incremental_updates_match_full_build_and_preserve_earlier_partitions(
    store, snapshots
):
    version = build_history(store, snapshots.only(MONTHS[:1]))
    for month in MONTHS[1:]:
        previous_folders = version.folders(INTERVALS_TABLE, version.closing_months())
        version = advance(store, month, snapshots)
        assert (
            version.folders(INTERVALS_TABLE, version.closing_months()[:-1])
            == previous_folders
        )
    assert to_multiset(store.current().intervals()) == to_multiset(INTERVALS)
    assert advance(store, MONTHS[-1], snapshots).number == version.number


def test_advance_rejects_missing_snapshots_and_out_of_order_months(store, snapshots):
    build_history(store, snapshots.between(None, "2024-02"))
    with pytest.raises(MissingDataError, match="2024-04"):
        advance(store, "2024-04", snapshots)
    with pytest.raises(MissingDataError, match="2024-02"):
        advance(store, "2024-03", snapshots.only(["2024-03"]))
    for month in ("2024-01", "2024-05"):
        with pytest.raises(JobError, match="not the next"):
            advance(store, month, snapshots)


def test_no_partition_is_written_when_no_intervals_close(spark, store):
    unchanged_snapshots = make_snapshots(spark, {(A, "1"): "11"}, MONTHS[:2])
    build_history(store, unchanged_snapshots.only(MONTHS[:1]))
    assert catch_up(store, unchanged_snapshots).closing_months() == []


def test_empty_open_table_is_not_treated_as_missing(spark, store):
    snapshots_with_gap = make_snapshots(spark, {(A, "1"): "101"}, MONTHS[:3])
    assert build_history(
        store, snapshots_with_gap.only(MONTHS[:2])
    ).open_table_is_readable()
    assert to_multiset(
        catch_up(store, snapshots_with_gap.only(MONTHS[2:3])).intervals()
    ) == to_multiset([(A, "1", "2024-01", "2024-01"), (A, "1", "2024-03", None)])


def test_interrupted_update_is_not_visible_and_can_be_retried(
    store_at_march, snapshots
):
    intervals_before = to_multiset(store_at_march.current().intervals())
    staged_version = stage_catch_up(store_at_march.current(), snapshots)
    assert data_files(*staged_version.folders(INTERVALS_TABLE, ["2024-03"]))
    assert to_multiset(store_at_march.current().intervals()) == intervals_before
    assert to_multiset(catch_up(store_at_march, snapshots).intervals()) == to_multiset(
        INTERVALS
    )
    with pytest.raises(ConcurrentWriteError):
        staged_version.publish()


@pytest.mark.parametrize("length", [0, 100])
def test_corrupt_open_table_is_rebuilt_with_original_start_months(
    store_at_march, snapshots, length
):
    truncate_file(data_files(store_at_march.current().open_location)[0], length)
    assert to_multiset(
        advance(store_at_march, "2024-05", snapshots).intervals()
    ) == to_multiset(INTERVALS)


def test_zero_byte_snapshot_file_is_not_treated_as_empty_month(
    store_at_march, snapshots
):
    version = store_at_march.current().with_snapshots(snapshots).publish()
    truncate_file(data_files(*version.folders("snapshots", ["2024-05"]))[0], 0)
    with pytest.raises(MissingDataError, match="zero-byte"):
        catch_up(store_at_march)


def test_recovery_does_not_look_back_past_missing_snapshot(store_at_march, snapshots):
    version = recover_open_table(store_at_march, snapshots.only(["2024-01", "2024-03"]))
    assert to_multiset(version.open_table().select("valid_from_month")) == to_multiset(
        [("2024-03",)] * 3
    )
    with pytest.raises(MissingDataError):
        recover_open_table(store_at_march, snapshots.only(["2024-01"]))


def test_open_table_is_not_published_when_reconciliation_fails(
    store_at_march, snapshots, monkeypatch
):
    def extend_with_missing_rows(*args):
        return extend_intervals(*args).filter(F.col("cnpj") != A)

    monkeypatch.setattr(
        "regtrail.plans.upkeep.extend_intervals", extend_with_missing_rows
    )
    version_before = store_at_march.current()
    with pytest.raises(ReconciliationError, match=r"\(1 rows\) differs .* \(3 pairs\)"):
        catch_up(store_at_march, snapshots)
    assert store_at_march.current() == version_before


def test_reconciliation_compares_pairs_not_just_row_counts(spark, store, snapshots):
    version = build_history(store, Snapshots.of(snapshots.rows.union(snapshots.rows)))
    assert to_multiset(version.intervals()) == to_multiset(INTERVALS)
    with pytest.raises(ReconciliationError):
        validate_open_table(version, snapshots.latest().replace(A, B))


def test_adopted_files_are_unmodified_and_stale_intervals_are_dropped(
    spark, store, snapshots, tmp_path
):
    stale_interval = (A, "6201501", "2024-01", "2024-03")
    march_intervals = [
        (*row[:3], None if row[3] == "2024-03" else row[3]) for row in INTERVALS[:-1]
    ]
    history = history_of(spark, [*march_intervals, stale_interval])
    history.open.write.parquet(f"{tmp_path}/old/open")
    history.closed.write.parquet(f"{tmp_path}/old/closed")
    original_contents = {
        file: file.read_bytes() for file in data_files(tmp_path / "old")
    }

    store.adopt(f"{tmp_path}/old/open", f"{tmp_path}/old/closed", ["2024-03"])
    assert to_multiset(catch_up(store, snapshots).intervals()) == to_multiset(INTERVALS)
    assert {
        file: file.read_bytes() for file in data_files(tmp_path / "old")
    } == original_contents
    with pytest.raises(JobError):
        store.adopt(f"{tmp_path}/old/open", f"{tmp_path}/old/closed", ["2024-03"])


def test_rebuild_replaces_history_without_affecting_existing_readers(store, snapshots):
    old_intervals_df = build_history(store, snapshots).intervals()
    rebuilt_version = build_history(store, snapshots.between("2024-05"))
    assert to_multiset(rebuilt_version.intervals().drop("cnpj", "cnae")) == to_multiset(
        [("2024-05", None)] * 3
    )
    assert to_multiset(old_intervals_df) == to_multiset(INTERVALS)
    (unused_folder,) = rebuilt_version.unused_folders()
    assert all(unused_folder in file for file in old_intervals_df.inputFiles())


def test_partitions_are_zstd_compressed_and_sorted_across_files(
    spark, store, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    pairs_df = spark.range(6000).select(
        F.concat(F.lit("2024-0"), (F.col("id") % 3 + 1).cast("string")).alias(
            "snapshot_month"
        ),
        (F.abs(F.hash("id")) % 900).cast("string").alias("cnpj"),
        (F.col("id") % 7).cast("string").alias("cnae"),
    )
    snapshot_version = (
        store.current().with_snapshots(Snapshots.of(pairs_df.distinct())).publish()
    )
    version = build_history(store, snapshot_version.snapshots())
    january_version = build_history(store, snapshot_version.snapshots(["2024-01"]))
    partition_folders = version.folders("snapshots") + version.folders("intervals")
    for folder in [*partition_folders, january_version.open_location]:
        files = [pq.ParquetFile(file) for file in data_files(folder)]
        assert len(files) > 1
        assert {file.metadata.row_group(0).column(0).compression for file in files} == {
            "ZSTD"
        }
        pairs = [
            (row["cnpj"], row["cnae"])
            for file in files
            for row in file.read().to_pylist()
        ]
        assert pairs == sorted(pairs)


def test_probe_tables_reports_readability_and_row_counts(spark, tmp_path):
    row_counts = {"sound": 50, "no_rows": 0, "emptied": 50, "cut": 50}
    for name, row_count in row_counts.items():
        spark.range(row_count, numPartitions=2).write.parquet(str(tmp_path / name))
    truncate_file(data_files(tmp_path / "emptied")[1], 0)
    truncate_file(data_files(tmp_path / "cut")[1], 200)
    health_df = probe_tables(
        spark, {name: str(tmp_path / name) for name in [*row_counts, "absent"]}
    )
    assert to_multiset(health_df) == to_multiset(
        [("sound", True, 50), ("no_rows", True, 0)]
        + [(name, False, None) for name in ("emptied", "cut", "absent")]
    )


def test_intermediate_tables_are_written_to_shared_folder(spark):
    shared_path = get_shared_folder(spark).uri.removeprefix("file:")
    assert shared_path.startswith(
        spark.conf.get("spark.checkpoint.dir", "").removeprefix("file:")
    )
    assert all(shared_path in file for file in materialize(spark.range(3)).inputFiles())


def test_scratch_scope_deletes_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope():
        files = materialize(outer_df).inputFiles()
    assert files and not any(
        Path(file.removeprefix("file://")).exists() for file in files
    )
    assert materialize(outer_df).count() == 3
