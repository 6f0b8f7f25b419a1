import random
from collections import Counter

import pytest

from regtrail.llm.repeats import extract_passages, remove_repeated_spans
from regtrail.llm.suffix_automaton import (
    build_repeat_automaton,
    compute_matching_statistics,
)
from tests.llm.corpora import (
    assert_input_preserved,
    documents,
    make_edge_case_documents,
    make_edge_case_rows,
    make_random_text,
)
from tests.support import to_multiset

PLANS = {"broadcast": {}, "by_shard": {"broadcast_words": -1}}


def reference_remove_repeats(
    texts: list[str | None], window_size: int
) -> list[tuple[int, int, str]]:
    tokenized_texts = [(text or "").encode().split() for text in texts]
    windows_by_doc = [
        [tuple(words[i : i + window_size]) for i in range(len(words) - window_size + 1)]
        for words in tokenized_texts
    ]
    counts = Counter(window for windows in windows_by_doc for window in windows)
    results = []
    for words, windows in zip(tokenized_texts, windows_by_doc):
        removed_positions = {
            i + offset
            for i, window in enumerate(windows)
            if counts[window] > 1
            for offset in range(window_size)
        }
        deduplicated_text = b" ".join(
            word for i, word in enumerate(words) if i not in removed_positions
        )
        results.append((len(words), len(removed_positions), deduplicated_text.decode()))
    return results


def collect_results(df) -> Counter:
    return to_multiset(df.select("doc_id", "n_words", "n_removed", "kept_text"))


@pytest.mark.parametrize("seed", range(30))
def test_matching_statistics_equal_longest_repeated_suffix_lengths(seed):
    rng = random.Random(seed)
    passages = [
        ("".join(rng.choices("abc", k=12)), rng.choice([1, 1, 2])) for _ in range(5)
    ]
    counts = Counter(
        text[start:end]
        for text, n in passages
        for end in range(13)
        for start in range(end)
        for _ in range(n)
    )
    text = "".join(rng.choices("abcd", k=20)) + passages[0][0]
    assert compute_matching_statistics(build_repeat_automaton(passages), text) == [
        max(
            (n for n in range(1, end + 1) if counts[text[end - n : end]] > 1), default=0
        )
        for end in range(1, len(text) + 1)
    ]


@pytest.mark.parametrize(
    "text", [make_random_text(random.Random(0), 900), "la " * 900, "a b c " * 300]
)
def test_passages_are_bounded_and_cover_each_window_once(text):
    starts, lengths, *_ = extract_passages(text.encode(), 35)
    window_starts = [
        i
        for start, length in zip(starts, lengths)
        for i in range(start, start + length - 34)
    ]
    assert (
        window_starts == list(range(900 - 34))
        and max(lengths) < 70
        and len(starts) < 110
    )


@pytest.mark.parametrize("plan", PLANS)
def test_handles_length_threshold_periodic_text_duplicates_and_skew(
    spark, no_broadcast, plan
):
    rng = random.Random(1)
    at_threshold, below_threshold, boilerplate, duplicate_text = (
        make_random_text(rng, length) for length in (35, 34, 40, 80)
    )

    def pad_with_random_text(passage: str) -> str:
        prefix, suffix = (make_random_text(rng, rng.randrange(50)) for _ in range(2))
        return f"{prefix}\n{passage}\t{suffix}"

    texts = [
        f"x {at_threshold} y",
        pad_with_random_text(at_threshold),
        pad_with_random_text(below_threshold),
        pad_with_random_text(below_threshold),
        "la " * 35,
        "ho " * 36,
    ]
    texts += [
        "tick tock " * 30,
        pad_with_random_text(make_random_text(rng, 36)) * 2,
        *[duplicate_text] * 100,
    ]
    texts += [pad_with_random_text(boilerplate) for _ in range(100)] + [
        pad_with_random_text(boilerplate[:150]) for _ in range(100)
    ]
    deduplicated_df = remove_repeated_spans(
        documents(spark, texts), shard_words=2000, **PLANS[plan]
    )
    assert collect_results(deduplicated_df) == to_multiset(
        (i, *row) for i, row in enumerate(reference_remove_repeats(texts, 35))
    )
    assert deduplicated_df.filter("doc_id = 0").first().removed_spans == [(1, 36)]


def test_handles_short_windows_with_small_vocabulary(spark):
    rng = random.Random(2)
    texts = [make_random_text(rng, rng.randrange(60), 3) for _ in range(80)]
    deduplicated_df = remove_repeated_spans(
        documents(spark, texts), 8, shard_words=1000, broadcast_words=-1
    )
    assert collect_results(deduplicated_df) == to_multiset(
        (i, *row) for i, row in enumerate(reference_remove_repeats(texts, 8))
    )


@pytest.mark.parametrize("plan", PLANS)
def test_handles_edge_cases_and_empty_input(spark, plan):
    deduplicated_df = remove_repeated_spans(
        make_edge_case_documents(spark), **PLANS[plan]
    )
    assert_input_preserved(
        deduplicated_df, "n_words", "n_removed", "removed_spans", "kept_text"
    )
    doc_ids, texts, *_ = zip(*make_edge_case_rows())
    assert collect_results(deduplicated_df) == to_multiset(
        (doc_id, *row)
        for doc_id, row in zip(doc_ids, reference_remove_repeats(texts, 35))
    )
    assert remove_repeated_spans(documents(spark, []), **PLANS[plan]).isEmpty()
