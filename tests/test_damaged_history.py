"""Tests for deliberately corrupted history part files. Reads fail until the files are restored."""

from pathlib import Path

import pytest

from regtrail import (
    JobError,
    MissingDataError,
    build_history,
    catch_up,
    compact,
    read_history,
    restore_history,
)
from tests.support import INTERVALS, A, to_multiset, history_of, make_snapshots

CORRUPTION_MODES = {
    "emptied": lambda file: file.write_bytes(b""),
    "cut": lambda file: file.write_bytes(file.read_bytes()[:100]),
    "lost": Path.unlink,
}


def get_first_file(*folders) -> Path:
    return min(Path(folders[0]).glob("*.parquet"))


@pytest.fixture
def version(spark, store):
    return build_history(
        store,
        store.current().with_snapshots(make_snapshots(spark)).publish().snapshots(),
    )


@pytest.fixture
def tables(spark, tmp_path) -> tuple[str, str]:
    history = history_of(spark, [*INTERVALS, (A, "6201501", "2024-01", "2024-05")])
    history.open.write.parquet(f"{tmp_path}/open")
    history.closed.repartition(2).write.parquet(f"{tmp_path}/closed")
    return f"{tmp_path}/open", f"{tmp_path}/closed"


def test_restore_detects_corrupt_file_with_unchanged_size(store, version):
    file = get_first_file(*version.folders("intervals", ["2024-03"]))
    file.write_bytes(bytes(file.stat().st_size))
    assert restore_history(store) == ["2024-03"]
    assert to_multiset(store.current().intervals()) == to_multiset(INTERVALS)


def test_restore_fails_only_when_required_snapshot_is_corrupt(store, version):
    CORRUPTION_MODES["cut"](get_first_file(*version.folders("snapshots", ["2024-03"])))
    CORRUPTION_MODES["lost"](get_first_file(*version.folders("intervals", ["2024-01"])))
    assert restore_history(store) == ["2024-01"]
    CORRUPTION_MODES["lost"](get_first_file(*version.folders("intervals", ["2024-02"])))
    with pytest.raises(MissingDataError, match="snapshots: 2024-03"):
        restore_history(store)


def test_read_history_allows_missing_closed_table_but_rejects_zero_byte_file(
    spark, tables, tmp_path
):
    assert read_history(spark, tables[0], f"{tmp_path}/absent").closed.isEmpty()
    CORRUPTION_MODES["emptied"](get_first_file(tables[1]))
    with pytest.raises(MissingDataError, match="zero-byte"):
        read_history(spark, *tables)


def test_restore_fails_for_adopted_intervals_without_snapshots(store, tables):
    store.adopt(*tables, ["2024-05"])
    compact(store)
    CORRUPTION_MODES["lost"](
        get_first_file(*store.current().folders("intervals", ["2024-02"]))
    )
    with pytest.raises(JobError, match="adopted"):
        restore_history(store)


def test_catch_up_drops_stale_intervals_even_without_pending_months(
    spark, store, tables
):
    store.adopt(*tables, ["2024-05"])
    version = catch_up(store, make_snapshots(spark))
    assert to_multiset(store.current().intervals()) == to_multiset(INTERVALS)
    assert catch_up(store, make_snapshots(spark)).number == version.number
