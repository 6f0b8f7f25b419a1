"""Streaming tests that write input in batches, stop the query after each, and replay one batch."""

import datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from regtrail.sources.tables import stream_table, table_location
from regtrail.streaming import alerts, dumps, requests
from regtrail.streaming.batches import run_available_now
from tests.support import (
    BLANK_KEY,
    INTERVALS,
    MONTHS,
    TIMELINE,
    A,
    B,
    C,
    D,
    to_multiset,
    make_df,
    history_of,
    make_pair_rows,
    shard,
    make_timeline_records,
    make_timeline_shards,
    make_zip,
)


@pytest.fixture
def root(tmp_path) -> str:
    return str(tmp_path / "store")


@pytest.fixture
def feed(spark, tmp_path):
    def run(table: str, batches: list[list], build_writer) -> None:
        for batch_number, rows in enumerate(batches, 1):
            batch_df = make_df(spark, table, rows).coalesce(1)
            batch_df.write.mode("append").parquet(table_location(tmp_path, table))
            run_available_now(build_writer(stream_table(spark, tmp_path, table)))
            if batch_number == 2:
                delete_last_commit(tmp_path)
                run_available_now(build_writer(stream_table(spark, tmp_path, table)))

    return run


def delete_last_commit(folder: Path) -> None:
    """Delete the second batch's checkpoint commit to simulate a crash just after its write."""
    (commits_dir,) = folder.rglob("commits")
    (commits_dir / "1").unlink()
    (commits_dir / ".1.crc").unlink(missing_ok=True)


def months(*selected_months: str) -> list[tuple]:
    return [
        row for row in make_pair_rows(TIMELINE, MONTHS) if row[0] in selected_months
    ]


def item(
    request_id: int, item_no: int, key: str | None, day: str, as_of: str | None = None
) -> dict:
    submitted_at = datetime.datetime.fromisoformat(f"{day} 23:30")
    return {
        "request_id": request_id,
        "item_no": item_no,
        "key_text": key,
        "as_of": as_of,
        "submitted_at": submitted_at,
    }


ITEM_BATCHES = [
    [item(1, 1, B, "2026-03-01", "2024-02"), *[item(2, 1, C, "2026-03-02")] * 2],
    [
        item(2, 1, C, "2026-03-02"),
        item(2, 2, C, "2026-03-02"),
        item(3, 1, None, "2026-03-02"),
    ],
    [item(4, 1, A, "2026-01-15", "soon"), item(1, 1, B, "2026-03-01", "2024-02")],
]


def test_each_shard_is_loaded_once(spark, feed, root):
    january, february, *_ = make_timeline_shards()
    # Simulate a corrupt download.
    corrupt_shard = shard("2024-01", b"not a zip", "Estabelecimentos1.zip")
    empty_shard = shard("2024-06", make_zip({"a.csv": b""}))
    unrelated_shard = shard("2024-01", b"", "Other0.zip")
    batches = [
        [february, unrelated_shard],
        [january, corrupt_shard, february, january],
        [empty_shard],
    ]
    feed(
        "shard_archives", batches, lambda stream: dumps.load_landed_shards(stream, root)
    )
    assert to_multiset(dumps.read_ledger(spark, root).drop("file_name")) == to_multiset(
        [
            ("2024-01", True, 3),
            ("2024-02", True, 3),
            ("2024-01", False, None),
            ("2024-06", True, 0),
        ]
    )
    loaded_df = dumps.read_loaded_records(spark, root)
    assert to_multiset(
        loaded_df.select("dump_month", "cnae_fiscal_principal")
    ) == to_multiset((month, code) for month, _, code in months("2024-01", "2024-02"))


def test_late_and_duplicate_records_are_stored_once(feed, store, monkeypatch):
    monkeypatch.setattr("regtrail.streaming.batches.FOLDERS_PER_PART", 2)
    records = make_timeline_records()
    batches = [records[6:], records[3:8] * 2, records[:4]]
    feed(
        "establishments",
        batches,
        lambda stream: dumps.build_snapshots_writer(stream, store),
    )
    assert to_multiset(store.current().snapshots().rows) == to_multiset(months(*MONTHS))
    # All three batches append to January; the first two have been compacted into one folder.
    assert len(store.current().folders("snapshots", ["2024-01"])) == 2


def test_history_is_updated_from_streamed_snapshots(feed, store):
    batches = [
        months("2024-01"),
        months("2024-02", "2024-03"),
        months("2024-03", "2024-05"),
    ]
    feed(
        "monthly_pairs",
        batches,
        lambda stream: dumps.build_history_writer(stream, store),
    )
    assert to_multiset(store.current().intervals()) == to_multiset(INTERVALS)


def test_stream_fails_on_out_of_order_month(feed, store):
    batches = [months("2024-02"), months("2024-01")]
    with pytest.raises(StreamingQueryException, match="2024-01 arrived after 2024-02"):
        feed(
            "monthly_pairs",
            batches,
            lambda stream: dumps.build_history_writer(stream, store),
        )


@pytest.mark.parametrize("job", ["history", "alerts"])
def test_stream_fails_on_month_split_across_batches(spark, feed, store, job):
    jobs = {
        "history": lambda pairs: dumps.build_history_writer(pairs, store),
        "alerts": lambda pairs: alerts.build_alerts_writer(
            pairs, history_of(spark).open, store.root
        ),
    }
    with pytest.raises(
        StreamingQueryException, match="2024-01 is split between batches 0 and 1"
    ):
        feed("monthly_pairs", [months("2024-01")[:1], months("2024-01")[1:]], jobs[job])


def test_alerts_detect_changes_across_batches(spark, feed, root):
    watchlist_df = make_df(spark, "cnpj string", [(A,), (B,), (D,)])
    batches = [months("2024-01"), months("2024-02", "2024-03"), months("2024-05")]
    feed(
        "monthly_pairs",
        batches,
        lambda stream: alerts.build_alerts_writer(stream, watchlist_df, root),
    )
    assert to_multiset(alerts.read_alerts(spark, root)) == to_multiset(
        [
            (A, "2024-02", "changed", [], ["6202300"]),
            (A, "2024-03", "changed", ["6202300"], []),
            (A, "2024-05", "changed", [], ["6209100"]),
            (B, "2024-02", "appeared", ["4711302"], []),
            (B, "2024-03", "vanished", [], ["4711302"]),
        ]
    )


def test_each_request_item_is_answered_once(spark, feed, root):
    feed(
        "request_keys",
        ITEM_BATCHES,
        lambda stream: requests.build_answers_writer(stream, history_of, root),
    )
    assert to_multiset(requests.read_answers(spark, root)) == to_multiset(
        [
            (1, 1, B, "2024-02", ["4711302"]),
            (2, 1, C, "current", ["0111301"]),
            (2, 2, C, "current", ["0111301"]),
            (3, 1, BLANK_KEY, "current", []),
            (4, 1, A, None, None),
        ]
    )


def test_late_items_update_metrics_for_their_submission_date(spark, feed, root):
    def build_writer(stream):
        return requests.build_daily_metrics_writer(
            stream, lambda session: history_of(session).open, root
        )

    feed("request_keys", ITEM_BATCHES, build_writer)
    assert to_multiset(requests.read_daily_metrics(spark, root)) == to_multiset(
        [
            (datetime.date(2026, 1, 15), 1, 1, 1, 0),
            (datetime.date(2026, 3, 1), 1, 1, 1, 1),
            (datetime.date(2026, 3, 2), 2, 3, 2, 1),
        ]
    )
