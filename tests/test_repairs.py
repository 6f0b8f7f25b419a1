"""Test that a repaired store matches a full rebuild from the corrected snapshots."""

import pytest

from regtrail import (
    JobError,
    MissingDataError,
    backfill,
    build_history,
    catch_up,
    compact,
    merge_late_records,
    roll_back,
    withdraw,
)
from regtrail.analytics.holders import compute_stock_and_flow
from regtrail.operators.intervals import find_overlaps
from tests import brute_force
from tests.support import (
    A,
    B,
    to_multiset,
    history_of,
    make_pair_rows,
    make_record,
    make_records_df,
    make_snapshots,
    make_timeline_records,
)

MONTHS = ["2023-11", "2023-12", "2024-02", "2024-03", "2024-04"]
ALL_PRESENCE_PATTERNS = {(A, f"{n:07d}"): f"{n:05b}" for n in range(1, 32)}
OVERLAPPING_INTERVALS = [
    (A, "1", "2023-01", "2023-09"),
    (A, "1", "2023-02", "2023-03"),
    (A, "1", "2023-09", "2023-10"),
    (A, "1", "2023-11", "2023-12"),
    (A, "1", "2023-11", None),
]


def expected_history(months):
    return to_multiset(
        brute_force.intervals(make_pair_rows(ALL_PRESENCE_PATTERNS, MONTHS), months)
    )


def test_find_overlaps_excludes_adjacent_intervals(spark):
    assert to_multiset(
        find_overlaps(history_of(spark, OVERLAPPING_INTERVALS)).drop("cnpj", "cnae")
    ) == to_multiset(
        [
            ("2023-02", "2023-03", "2023-01", "2023-09", 2),
            ("2023-01", "2023-09", "2023-09", "2023-10", 1),
            ("2023-11", "2023-12", "2023-11", None, 2),
        ]
    )


def test_overlapping_intervals_count_as_one_holder(spark):
    flows_df = compute_stock_and_flow(history_of(spark, OVERLAPPING_INTERVALS)).select(
        "holders", "entrants", "leavers"
    )
    assert to_multiset(flows_df) == to_multiset([(1, 1, 0)] + [(1, 0, 0)] * 11)


def test_compaction_merges_overlapping_intervals_and_is_idempotent(spark, store):
    overlapping_df = history_of(spark, OVERLAPPING_INTERVALS).intervals()
    store.current().with_all_intervals(overlapping_df).with_applied_months(
        ["2024-01"]
    ).publish()
    merged = [(A, "1", "2023-01", "2023-10"), (A, "1", "2023-11", None)]
    assert to_multiset(compact(store)) == to_multiset(
        [(*merged[0], 3), (*merged[1], 2)]
    )
    assert to_multiset(compact(store)) == to_multiset((*row, 1) for row in merged)
    assert store.current().closing_months() == ["2023-10"]


def test_catch_up_restores_history_after_rollback(spark, store):
    snapshots = make_snapshots(spark, ALL_PRESENCE_PATTERNS, MONTHS)
    build_history(store, snapshots)
    assert to_multiset(roll_back(store, "2024-02").intervals()) == expected_history(
        MONTHS[:3]
    )
    assert to_multiset(catch_up(store, snapshots).intervals()) == expected_history(
        MONTHS
    )
    with pytest.raises(JobError):
        roll_back(store, "2024-01")


def test_withdrawing_month_matches_rebuild_without_it(spark, store):
    build_history(store, make_snapshots(spark, ALL_PRESENCE_PATTERNS, MONTHS))
    version = withdraw(store, "2024-02")
    assert to_multiset(version.intervals()) == expected_history(version.applied_months)
    assert "2024-02" not in version.applied_months + version.closing_months()
    with pytest.raises(JobError):
        withdraw(store, MONTHS[-1])


def test_merging_late_records_matches_full_rebuild(spark, store):
    patterns = [
        (on_time_mask, late_mask)
        for on_time_mask in range(32)
        for late_mask in range(32)
    ]
    on_time, late = (
        {
            (A, f"{i + 1:07d}"): f"{pattern[batch_index]:05b}"
            for i, pattern in enumerate(patterns)
        }
        for batch_index in (0, 1)
    )
    records_df = make_records_df(spark, *make_timeline_records(on_time, MONTHS))
    before = to_multiset(backfill(store, records_df).intervals())
    corrections_df = merge_late_records(
        store, make_records_df(spark, *make_timeline_records(late, MONTHS))
    )

    pairs = {*make_pair_rows(on_time, MONTHS), *make_pair_rows(late, MONTHS)}
    after = to_multiset(brute_force.intervals(pairs, MONTHS))
    assert to_multiset(store.current().intervals()) == after
    assert to_multiset(store.current().snapshots().rows) == to_multiset(pairs)
    assert to_multiset(corrections_df) == to_multiset(
        [(*row, "delete") for row in before - after]
        + [(*row, "insert") for row in after - before]
    )


def test_late_records_rewrite_only_affected_partitions(spark, store):
    initial_version = backfill(store, make_records_df(spark, *make_timeline_records()))
    merge_late_records(
        store, make_records_df(spark, make_record(B, "7", dump_month="2024-02"))
    )
    partitions = store.current().tables["intervals"]
    rewritten = [
        name
        for name in partitions
        if partitions[name] != initial_version.tables["intervals"][name]
    ]
    assert rewritten == ["2024-02"]
    assert merge_late_records(store, make_records_df(spark)).isEmpty()
    with pytest.raises(MissingDataError):
        merge_late_records(
            store, make_records_df(spark, make_record(B, "7", dump_month="2024-04"))
        )
