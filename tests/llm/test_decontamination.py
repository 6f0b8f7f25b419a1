"""The benchmark items here are made up for the tests."""

import random
import re

import pytest

from regtrail.llm.decontamination import (
    drop_contaminated,
    find_phrases,
    scan_contamination,
    write_index,
)
from tests.llm.corpora import (
    assert_input_preserved,
    documents,
    make_edge_case_documents,
    make_edge_case_rows,
    make_random_text,
)
from tests.support import to_multiset, make_df

ITEMS_SCHEMA = "item_id long, text string"
RESULT_COLUMNS = ("n_words", "hit_positions", "item_ids", "contaminated")


def reference_tokenize(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def reference_scan(text: str | None, items: list[tuple], ngram_size: int) -> tuple:
    item_ids_by_ngram = {}
    for item_id, item_text in items:
        terms = reference_tokenize(item_text)
        for start in range(max(len(terms) - ngram_size + 1, min(len(terms), 1))):
            item_ids_by_ngram.setdefault(
                tuple(terms[start : start + ngram_size]), set()
            ).add(item_id)
    words = reference_tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for length in set(map(len, item_ids_by_ngram)):
        for start in range(len(words) - length + 1):
            if item_ids := item_ids_by_ngram.get(tuple(words[start : start + length])):
                hit_positions.update(range(start, start + length))
                matched_ids |= item_ids
    return (
        len(words),
        sorted(hit_positions),
        sorted(map(str, matched_ids - {None})),
        bool(hit_positions),
    )


@pytest.mark.parametrize("broadcast_rows", [10**6, 0])
def test_scan_handles_common_words_short_items_and_overlaps(
    spark, no_broadcast, broadcast_rows
):
    rng = random.Random(0)
    texts = [make_random_text(rng, rng.randrange(80), 4) for _ in range(150)] + [
        "W0, w0; (w0) w0_w0-w0 w0"
    ]
    items = [(i, make_random_text(rng, rng.randrange(4, 12), 4)) for i in range(12)]
    items += [(100, "w0 " * 9), (20, items[0][1]), (21, "w1 unheard w2")]
    scanned_df = scan_contamination(
        documents(spark, texts),
        make_df(spark, ITEMS_SCHEMA, items),
        6,
        broadcast_rows=broadcast_rows,
    )
    expected = [(i, *reference_scan(text, items, 6)) for i, text in enumerate(texts)]
    assert to_multiset(scanned_df.select("doc_id", *RESULT_COLUMNS)) == to_multiset(
        expected
    )


def test_stored_index_supports_phrase_and_proximity_queries(spark, tmp_path):
    texts = [
        "so the rare cat sat",
        "the rare big cat sat",
        "rare the sat cat",
        "the rare a b c cat sat",
    ]
    index = write_index(
        documents(spark, [*texts, "the cat sat " * 3]), f"{tmp_path}/index"
    )
    phrases_df = make_df(
        spark, "phrase_id long, words array<string>", [(1, "the rare cat sat".split())]
    )

    def find_matches(slop: int):
        return to_multiset(
            find_phrases(index, phrases_df, slop).rows.select("doc_no", "first", "last")
        )

    assert find_matches(0) == to_multiset([(0, 1, 4)])
    assert find_matches(1) == find_matches(0) + to_multiset([(1, 0, 4)])
    assert find_matches(2) == find_matches(1) + to_multiset([(2, 0, 3)])


def test_scan_matches_end_of_very_long_item(spark):
    words = make_random_text(random.Random(3), 150_000).split()
    texts = [" ".join(words[-12:]), " ".join(words[-9:])]
    scanned_df = scan_contamination(
        documents(spark, texts), make_df(spark, ITEMS_SCHEMA, [(7, " ".join(words))])
    )
    assert to_multiset(scanned_df.select("doc_id", *RESULT_COLUMNS)) == to_multiset(
        [(0, 12, list(range(12)), ["7"], True), (1, 9, [], [], False)]
    )


def test_handles_edge_cases_and_empty_input(spark):
    rows = make_edge_case_rows()
    items = [
        (1, rows[-2][1]),
        *[(2, "ONE!")] * 2,
        (3, None),
        (4, "..."),
        (None, rows[6][1]),
    ]
    items += [(5, "éclair"), (6, "Éclair, Éclair")]
    benchmark_df = make_df(spark, ITEMS_SCHEMA, items)
    scanned_df = scan_contamination(make_edge_case_documents(spark), benchmark_df)
    assert_input_preserved(scanned_df, *RESULT_COLUMNS)
    expected = [(doc_id, *reference_scan(text, items, 10)) for doc_id, text, *_ in rows]
    assert to_multiset(scanned_df.select("doc_id", *RESULT_COLUMNS)) == to_multiset(
        expected
    )
    clean_df = scanned_df.filter("NOT contaminated").select("doc_id", "text")
    assert to_multiset(
        drop_contaminated(make_edge_case_documents(spark), benchmark_df)[
            clean_df.columns
        ]
    ) == to_multiset(clean_df)
    assert scan_contamination(documents(spark, []), benchmark_df).isEmpty()
    empty_benchmark_scan_df = scan_contamination(
        documents(spark, ["a b"]), benchmark_df.limit(0)
    )
    assert to_multiset(empty_benchmark_scan_df.select(*RESULT_COLUMNS)) == to_multiset(
        [(2, [], [], False)]
    )
