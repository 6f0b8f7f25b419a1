"""Exact substring deduplication: remove long repeated word sequences using suffix automata.

The *reference* is the set of candidate passages that may contain repeats. To build it, each window
of ``min_words`` is assigned an anchor: its minimum n-gram hash (winnowing; Schleimer, Wilkerson and
Aiken, 2003). Identical windows share an anchor, so a window with a unique anchor cannot repeat.
Adjacent windows with the same anchor form a passage, and passages are deduplicated and counted.

The reference is sharded by anchor, which co-locates all occurrences of a window. A suffix automaton
is built from each shard's repeated sequences. Text is run through the automata to compute matching
statistics, and maximal matches of at least ``min_words`` are removed.

If the reference word count is within the broadcast threshold, the automata are broadcast and the
documents are scanned in place. Otherwise each automaton stays in the task that built it and scans
the passages anchored in its shard. Both strategies produce the same spans.
"""

import math
import pickle
from collections.abc import Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_digest, xxh3_64_intdigest

from regtrail.llm.documents import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    select_with_key,
    iter_text_bytes,
    text_or_empty,
    join_results,
    tokenize_text,
)
from regtrail.llm.suffix_automaton import build_repeat_automaton, find_maximal_spans
from regtrail.operators.skew import spread_join
from regtrail.schemas import get_unique_column_name
from regtrail.storage.scratch import ScratchTable, materialize, scratch_table

MIN_WORDS = 35
# Reference words per shard, and the total allowed in a broadcast. Automata use 400 bytes per word.
SHARD_WORDS = 100_000
MAX_BROADCAST_WORDS = 400_000
# Maximum number of document ids to broadcast for filtering out unneeded texts before the shuffle.
MAX_BROADCAST_IDS = 1_000_000

_SPANS_TYPE = "array<struct<start: int, end: int>>"
_ARROW_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
# Identical passages share an anchor and a digest, which are independent 64-bit hashes.
_CONTENT_KEY = ["anchor", "digest"]
_LOCATION_KEY = [*DOC_KEY, "start", "length"]


def remove_repeated_spans(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    shard_words: int = SHARD_WORDS,
    broadcast_words: int = MAX_BROADCAST_WORDS,
) -> DataFrame:
    """Remove repeats, adding ``n_words``, ``n_removed``, ``removed_spans`` and ``kept_text``.

    A word is removed if it is part of ``min_words`` consecutive words that also occur elsewhere in
    the input, including the same document. The first occurrence is removed too. Spans are 0-based,
    end-exclusive word offsets. The remaining words are joined with single spaces. Duplicate rows
    count as separate occurrences, and nothing is removed from text that is null, empty or shorter
    than ``min_words``. Ids may be null, empty input gives empty output, and existing output columns
    are overwritten.
    """
    if min_words < 1:
        raise ValueError("min_words must be at least 1")
    locations = _find_shared_passages(docs, min_words)
    locations = _split_skewed_anchors(
        docs, locations, min_words, max(1, shard_words // (2 * min_words))
    )
    distinct_passages = scratch_table(
        locations.rows.groupBy(_CONTENT_KEY)
        .agg(
            F.count("*").alias("copies"), F.min(F.struct(_LOCATION_KEY)).alias("first")
        )
        .select(*_CONTENT_KEY, "copies", "first.*"),
        words=F.zeroifnull(F.sum("length")),
    )
    num_shards = math.ceil(distinct_passages.totals["words"] / shard_words) or 1
    reference_df = _with_passage_text(docs, distinct_passages.rows).select(
        F.pmod(F.xxhash64("anchor"), num_shards).alias("shard"),
        *_CONTENT_KEY,
        "copies",
        "passage",
    )
    if distinct_passages.totals["words"] <= broadcast_words:
        annotated_df = docs.withColumn(
            "removed_spans", _find_spans_by_broadcast(reference_df, min_words)
        )
    else:
        annotated_df = join_results(
            docs, _find_spans_by_shard(reference_df, locations.rows, min_words)
        )
    locations.discard()
    distinct_passages.discard()
    return _remove_spans(annotated_df)


def extract_passages(text: bytes, min_words: int) -> np.ndarray:
    """Return rows ``start, length, anchor, digest`` for passages that cover each window once."""
    word_hashes = np.frombuffer(b"".join(map(xxh3_64_digest, text.split())), "<u8")
    if len(word_hashes) < min_words:
        return np.empty((4, 0), np.int64)
    ngram_size = max(1, min_words * 2 // 5)
    ngrams_per_window = min_words - ngram_size + 1
    weights = np.full(ngram_size, 0x9E3779B97F4A7C15, np.uint64).cumprod()
    ngram_hashes = np.convolve(word_hashes, weights, "valid")
    anchors = _sliding_minimum(ngram_hashes, ngrams_per_window)
    boundaries = (np.flatnonzero(anchors[1:] != anchors[:-1]) + 1).tolist()

    starts, hash_list = [], ngram_hashes.tolist()
    for run_start, run_end in pairwise([0, *boundaries, len(anchors)]):
        if (
            hash_list[run_start : run_end + ngrams_per_window - 1].count(
                anchors.item(run_start)
            )
            == 1
        ):
            starts.append(run_start)
        else:
            # In periodic text the anchor recurs within a single run. Split the run into at least
            # two passages of bounded length so that the anchor is not treated as unique.
            starts += [*range(run_start, run_end - 1, ngrams_per_window), run_end - 1]
    ends = [start + min_words - 1 for start in [*starts[1:], len(anchors)]]
    digests = [
        xxh3_64_intdigest(word_hashes[start:end]) for start, end in zip(starts, ends)
    ]
    passage_fields = [starts, np.subtract(ends, starts), anchors[starts], digests]
    return np.array(passage_fields, np.uint64).view(np.int64)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while step := min(current_width, width - current_width):
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _find_shared_passages(docs: DataFrame, min_words: int) -> ScratchTable:
    """Return ``_LOCATION_KEY`` and ``_CONTENT_KEY`` for every passage with a non-unique anchor."""

    def extract_batch_passages(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            doc_passages = [
                extract_passages(text, min_words)
                for text in iter_text_bytes(batch["text"])
            ]
            doc_indices = np.repeat(
                np.arange(len(doc_passages)), [p.shape[1] for p in doc_passages]
            )
            start, length, anchor, digest = np.hstack(doc_passages)
            columns = [
                *batch.select(DOC_KEY).take(doc_indices).columns,
                np.int32(start),
                np.int32(length),
            ]
            yield pa.record_batch(
                [*columns, anchor, digest], [*_LOCATION_KEY, *_CONTENT_KEY]
            )

    schema = f"{DOC_KEY_SCHEMA}, start int, length int, anchor long, digest long"
    passages = scratch_table(
        select_with_key(docs, text_or_empty().alias("text")).mapInArrow(
            extract_batch_passages, schema
        )
    )
    shared_passages = scratch_table(_drop_unique_anchors(passages.rows))
    passages.discard()
    return shared_passages


def _drop_unique_anchors(passages: DataFrame) -> DataFrame:
    shared_anchors = materialize(
        passages.groupBy("anchor").count().filter("count > 1").select("anchor")
    )
    return spread_join(
        passages, shared_anchors, ["anchor"], [*DOC_KEY, "start"], "left_semi"
    )


def _split_skewed_anchors(
    docs: DataFrame, locations: ScratchTable, min_words: int, max_passages: int
) -> ScratchTable:
    """Re-key windows by their own hash when a common n-gram anchors too many passages for a shard."""
    passage_counts = (
        locations.rows.select(_CONTENT_KEY).distinct().groupBy("anchor").count()
    )
    hot_anchors = scratch_table(
        passage_counts.filter(F.col("count") > max_passages).select("anchor")
    )
    if not hot_anchors.count:
        hot_anchors.discard()
        return locations

    def join_hot_anchors(how: str) -> DataFrame:
        return spread_join(
            locations.rows, hot_anchors.rows, ["anchor"], [*DOC_KEY, "start"], how
        )

    starts = F.sequence("start", F.col("start") + F.col("length") - min_words)
    window_locations = join_hot_anchors("left_semi").select(
        *DOC_KEY, F.explode(starts).alias("start"), F.lit(min_words).alias("length")
    )
    hash_cols = {name: F.xxhash64(F.lit(name), "passage") for name in _CONTENT_KEY}
    windows = scratch_table(
        _with_passage_text(docs, window_locations)
        .withColumns(hash_cols)
        .drop("passage")
    )
    result = scratch_table(
        join_hot_anchors("left_anti").unionByName(_drop_unique_anchors(windows.rows))
    )
    for table in (locations, hot_anchors, windows):
        table.discard()
    return result


def _with_passage_text(docs: DataFrame, locations: DataFrame) -> DataFrame:
    """Add the ``passage`` text for each ``_LOCATION_KEY``, tokenizing each document only once."""
    non_key_cols = [name for name in locations.columns if name not in DOC_KEY]
    locations_by_doc = locations.groupBy(DOC_KEY).agg(
        F.collect_list(F.struct(non_key_cols)).alias("wanted")
    )
    passage = F.array_join(F.slice("words", F.col("start") + 1, F.col("length")), " ")
    texts = select_with_key(docs, "text")
    doc_ids = scratch_table(locations.select("doc_no").distinct())
    if doc_ids.count <= MAX_BROADCAST_IDS:
        texts = texts.join(F.broadcast(doc_ids.rows), "doc_no", "left_semi")
    return (
        texts.withColumn(
            "copy", F.row_number().over(Window.partitionBy(DOC_KEY).orderBy("doc_no"))
        )
        .filter("copy = 1")
        .join(locations_by_doc, DOC_KEY)
        .select(*DOC_KEY, tokenize_text().alias("words"), "wanted")
        .select(*DOC_KEY, "words", F.inline("wanted"))
        .select(*locations.columns, passage.alias("passage"))
    )


def _find_spans_by_broadcast(reference_df: DataFrame, min_words: int) -> Column:
    def build_shard_automaton(shard: pa.Table) -> pa.Table:
        passages = zip(
            map(bytes.split, iter_text_bytes(shard["passage"])),
            shard["copies"].to_pylist(),
        )
        return pa.table({"automaton": [pickle.dumps(build_repeat_automaton(passages))]})

    automata_table = (
        reference_df.groupBy("shard")
        .applyInArrow(build_shard_automaton, "automaton binary")
        .toArrow()
    )
    broadcast_automata = reference_df.sparkSession.sparkContext.broadcast(
        automata_table["automaton"].to_pylist()
    )

    @F.arrow_udf(_SPANS_TYPE)
    def repeated_spans(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automata = list(map(pickle.loads, broadcast_automata.value))
        for texts in batches:
            spans = (
                [
                    span
                    for automaton in automata
                    for span in find_maximal_spans(automaton, words, min_words)
                ]
                for words in map(bytes.split, iter_text_bytes(texts))
            )
            yield pa.array(spans, _ARROW_SPANS_TYPE)

    return repeated_spans(text_or_empty())


def _find_spans_by_shard(
    reference_df: DataFrame, locations: DataFrame, min_words: int
) -> DataFrame:
    def scan_shard(shard: pa.Table) -> pa.Table:
        # Each window has exactly one anchor, so build one automaton per anchor for cache locality.
        shard, spans = shard.sort_by("anchor"), []
        passages = zip(
            map(bytes.split, iter_text_bytes(shard["passage"])),
            shard["copies"].to_pylist(),
        )
        for _, group in groupby(
            zip(shard["anchor"].to_pylist(), passages), itemgetter(0)
        ):
            anchor_passages = [passage for _, passage in group]
            automaton = build_repeat_automaton(anchor_passages)
            spans += (
                find_maximal_spans(automaton, words, min_words)
                for words, _ in anchor_passages
            )
        return shard.select(_CONTENT_KEY).append_column(
            "spans", pa.array(spans, _ARROW_SPANS_TYPE)
        )

    schema = f"anchor long, digest long, spans {_SPANS_TYPE}"
    matches = scratch_table(
        reference_df.groupBy("shard")
        .applyInArrow(scan_shard, schema)
        .filter(F.size("spans") > 0)
    )
    doc_offsets = [
        (F.col("start") + F.col(f"span.{bound}")).alias(bound)
        for bound in ("start", "end")
    ]
    spans = materialize(
        spread_join(locations, matches.rows, _CONTENT_KEY, [*DOC_KEY, "start"])
        .withColumn("span", F.explode("spans"))
        .groupBy(DOC_KEY)
        .agg(F.collect_set(F.struct(doc_offsets)).alias("removed_spans"))
    )
    matches.discard()
    return spans


def cut_spans(
    text: bytes, spans: list[dict] | None
) -> tuple[int, int, list[tuple], bytes]:
    """Remove ``spans`` from ``text``, merging any that overlap or are adjacent.

    Returns ``n_words``, ``n_removed``, the merged spans and the remaining text.
    """
    words = text.split()
    merged_spans, kept_words, cursor = [], [], 0
    for start, end in sorted((span["start"], span["end"]) for span in spans or ()):
        if not merged_spans or start > cursor:
            kept_words += words[cursor:start]
            merged_spans.append((start, end))
        cursor = max(cursor, end)
        merged_spans[-1] = (merged_spans[-1][0], cursor)
    kept_words += words[cursor:]
    return len(words), len(words) - len(kept_words), merged_spans, b" ".join(kept_words)


def _remove_spans(annotated_df: DataFrame) -> DataFrame:
    field_types = {
        "n_words": pa.int64(),
        "n_removed": pa.int64(),
        "removed_spans": _ARROW_SPANS_TYPE,
    }

    @F.arrow_udf(
        f"n_words long, n_removed long, removed_spans {_SPANS_TYPE}, kept binary"
    )
    def cut_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        results = map(
            cut_spans,
            iter_text_bytes(texts),
            (doc_spans.as_py() for doc_spans in spans),
        )
        return pa.array(results, pa.struct(field_types | {"kept": pa.binary()}))

    result_col = get_unique_column_name("result", annotated_df)
    return (
        annotated_df.withColumn(
            result_col, cut_spans_udf(text_or_empty(), "removed_spans")
        )
        .drop("removed_spans")
        .withColumns({name: F.col(result_col)[name] for name in field_types})
        .withColumn("kept_text", F.col(result_col)["kept"].cast("string"))
        .drop(result_col)
    )
