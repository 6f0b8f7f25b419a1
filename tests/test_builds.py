"""Tests for building a stored history from mirror listings, shards and records."""

import pytest
from pyspark import TaskContext

from regtrail import (
    MissingDataError,
    backfill,
    bootstrap,
    history_from_archives,
    history_from_catalog,
    snapshots_from_archives,
    snapshots_from_records,
    update_from_archives,
)
from regtrail.operators import catalog
from tests import brute_force
from tests.support import (
    INTERVALS,
    MONTHS,
    TIMELINE,
    B,
    to_multiset,
    make_df,
    make_pair_rows,
    make_record,
    make_records_df,
    shard,
    make_timeline_records,
    make_timeline_shards,
)

# Synthetic test data.
CORRUPT_MARCH_SHARD = shard("2024-03", b"not a zip", "Estabelecimentos1.zip")


def expected_history(months):
    return to_multiset(brute_force.intervals(make_pair_rows(TIMELINE, MONTHS), months))


def make_page(
    crawl_id: int, mirror_rank: int, path: str, *hrefs: str, failed: bool = False
) -> tuple:
    base_url = f"https://mirror{mirror_rank}.example/"
    html = None if failed else "".join(f'<a href="{href}">' for href in hrefs)
    return crawl_id, mirror_rank, base_url, base_url + path, None, html


def make_mirror_pages(
    crawl_id: int, mirror_rank: int, months: list[str]
) -> list[tuple]:
    root_page = make_page(crawl_id, mirror_rank, "", *(f"{month}/" for month in months))
    return [
        root_page,
        *(
            make_page(crawl_id, mirror_rank, f"{month}/", "Estabelecimentos0.zip")
            for month in months
        ),
    ]


def test_falls_back_to_next_mirror_on_failed_page(spark):
    pages = [
        *make_mirror_pages(1, 1, ["2024-01"]),
        make_page(1, 1, "", "2024-02/"),
        make_page(1, 1, "2024-02/", failed=True),
        *make_mirror_pages(1, 2, ["2024-01", "2024-03"]),
        make_page(1, 2, "", "2024-02-old/"),
        make_page(1, 2, "", "maintenance.html"),
        make_page(1, 2, "2024-02/", "Other0.zip"),
        make_page(1, 2, "2024-03/", failed=True),
        make_page(1, 2, "2024-03/", "Estabelecimentos0.zip", "estabelecimentos0.ZIP"),
        make_page(2, 1, "", failed=True),
        make_page(3, 1, "", "maintenance.html"),
    ]
    mirrors = catalog.choose_mirrors(make_df(spark, "index_pages", pages))
    assert to_multiset(catalog.get_releases(mirrors)) == to_multiset(
        [
            (1, "2024-01", "https://mirror2.example/", 1, None),
            (1, "2024-03", "https://mirror2.example/", 2, "2024-01"),
        ]
    )
    assert to_multiset(catalog.get_failed_crawls(mirrors)) == to_multiset([(2,), (3,)])


def test_catalog_determines_months_to_build(spark, store):
    pages = [
        *make_mirror_pages(1, 1, MONTHS),
        *make_mirror_pages(2, 1, ["2024-01", "2024-05", "2024-06", "2024-07"]),
    ]
    pages = make_df(spark, "index_pages", [*pages, make_page(3, 1, "", failed=True)])
    archives = make_df(
        spark, "shard_archives", [*make_timeline_shards(), CORRUPT_MARCH_SHARD]
    )
    result = history_from_catalog(store, pages, archives, "2023-01")
    assert result.stopped_at == "2024-06"
    assert to_multiset(result.version.intervals()) == expected_history(
        ["2024-01", "2024-05"]
    )
    with pytest.raises(MissingDataError, match="mirror"):
        history_from_catalog(store, pages.filter("crawl_id = 3"), archives, "2023-01")


def test_build_stops_before_corrupt_month_and_resumes_after_repair(spark, store):
    corrupt_archives = make_df(
        spark, "shard_archives", [*make_timeline_shards(), CORRUPT_MARCH_SHARD]
    )
    result = history_from_archives(store, corrupt_archives, "2024-01")
    assert result.stopped_at == "2024-03"
    report = spark.read.parquet(result.check.report)
    assert to_multiset(report) == to_multiset(
        [("2024-03", "Estabelecimentos1.zip", "corrupt")]
    )
    assert to_multiset(store.current().intervals()) == expected_history(MONTHS[:2])
    assert (
        history_from_archives(store, corrupt_archives, "2024-03").version.number
        == result.version.number
    )

    repaired_archives = make_df(spark, "shard_archives", make_timeline_shards())
    version = update_from_archives(store, repaired_archives).version
    assert to_multiset(version.intervals()) == to_multiset(INTERVALS)
    assert (
        update_from_archives(store, repaired_archives).version.number == version.number
    )


def test_task_retries_do_not_drop_or_duplicate_rows(spark, store):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("a failure made up for the test")

    records = make_df(spark, "establishments", make_timeline_records())
    version = backfill(store, records.mapInArrow(fail_first_attempt, records.schema))
    assert to_multiset(version.intervals()) == to_multiset(INTERVALS)


def test_invalid_month_range_is_rejected_before_writing(spark, store):
    archives = make_df(spark, "shard_archives", make_timeline_shards())
    with pytest.raises(ValueError):
        history_from_archives(store, archives, "January")
    with pytest.raises(MissingDataError):
        history_from_archives(store, archives, "2024-04", "2024-04")
    with pytest.raises(MissingDataError):
        snapshots_from_archives(store, archives, ["2024-04"])
    with pytest.raises(MissingDataError):
        backfill(
            store, make_df(spark, "establishments", make_timeline_records()), "2025-01"
        )
    assert store.current().number == 0


def test_corrupt_month_keeps_existing_snapshot(spark, store):
    snapshots_from_records(
        store, make_records_df(spark, make_record(B, "7", dump_month="2024-03"))
    )
    archives = make_df(
        spark, "shard_archives", [*make_timeline_shards(), CORRUPT_MARCH_SHARD]
    )
    result = snapshots_from_archives(store, archives)
    assert result.check.failed_months == ["2024-03"]
    valid_rows = [
        row for row in make_pair_rows(TIMELINE, MONTHS) if row[0] != "2024-03"
    ]
    assert to_multiset(result.version.snapshots().rows) == to_multiset(
        [*valid_rows, ("2024-03", B, "0000007")]
    )


def test_rebuild_overwrites_month_even_with_empty_snapshot(spark, store):
    snapshots_from_records(
        store, make_df(spark, "establishments", make_timeline_records())
    )
    new_records = [
        make_record(B, "7", dump_month="2024-01"),
        make_record(B, None, dump_month="2024-02"),
    ]
    snapshots = snapshots_from_records(
        store, make_df(spark, "establishments", new_records)
    ).snapshots()
    unchanged_rows = [
        row for row in make_pair_rows(TIMELINE, MONTHS) if row[0] > "2024-02"
    ]
    assert snapshots.months == MONTHS
    assert to_multiset(snapshots.rows) == to_multiset(
        [*unchanged_rows, ("2024-01", B, "0000007")]
    )
