"""Benchmark decontamination using a positional inverted index of the corpus.

The index stores a posting for every word of every document, keyed by the word's 64-bit hash. A
phrase matches where its terms' posting lists, each shifted back by the term's offset in the phrase,
share a position. The posting lists of the two rarest terms are intersected first. This leaves few
candidates, so the other terms' longer lists are only needed for the candidate documents.

The implementation uses only column expressions, joins and aggregations.
"""

from dataclasses import replace
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regtrail.llm.documents import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    select_with_key,
    text_or_empty,
    join_results,
    exclude_documents,
)
from regtrail.operators.skew import spread_join
from regtrail.storage.scratch import ScratchTable, scratch_scope, scratch_table

WINDOW_WORDS = 10
# Words are delimited by non-alphanumeric ASCII characters. These are listed individually because
# Java matches such a list much faster than the equivalent ranges.
WORD_PATTERN = (
    "[^"
    + "".join(rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum())
    + "]+"
)
POSTING_SCHEMA = f"term long, {DOC_KEY_SCHEMA}, position int"
# Row count limit for broadcast joins with the postings. Rows hold a term or key and a few numbers.
MAX_BROADCAST_ROWS = 1_000_000

_OCCURRENCE_KEY = ["phrase_id", *DOC_KEY, "start"]


def tokenize_lowercase(text: Column) -> Column:
    """Split text into words, lowercasing only ASCII letters."""
    # ``lower`` is much faster, but would also change non-ASCII letters.
    lowered = F.when(F.octet_length(text) == F.length(text), F.lower(text))
    lowered = lowered.otherwise(F.translate(text, ascii_uppercase, ascii_lowercase))
    return F.regexp_extract_all(lowered, F.lit(WORD_PATTERN), 0)


def build_postings(docs: DataFrame) -> DataFrame:
    """Return one row per word, with its ``term`` hash, ``DOC_KEY`` and zero-based ``position``."""
    return (
        select_with_key(docs, "text")
        .select(
            *DOC_KEY,
            F.posexplode(tokenize_lowercase(text_or_empty())).alias("position", "word"),
        )
        .select(F.xxhash64("word").alias("term"), *DOC_KEY, "position")
    )


def write_index(docs: DataFrame, path: str) -> DataFrame:
    """Write the postings to a new directory at ``path`` for reuse across benchmarks.

    Each file holds the postings for a subset of the documents, sorted by term, so building the
    index needs no shuffle and frequent terms cause no skew.
    """
    build_postings(docs).sortWithinPartitions(
        "term", *DOC_KEY, "position"
    ).write.parquet(path)
    return docs.sparkSession.read.schema(POSTING_SCHEMA).parquet(path)


def find_phrases(
    postings: DataFrame,
    phrases: DataFrame,
    slack: int = 0,
    broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> ScratchTable:
    """Return ``phrase_id``, ``DOC_KEY``, ``first`` and ``last`` for each phrase occurrence.

    ``phrases`` has the columns ``phrase_id, words``. Matching is exact when ``slack`` is 0.
    Otherwise each word may be up to ``slack`` positions before or after its expected position,
    measured from the phrase's rarest term.
    """
    slots = phrases.select("phrase_id", F.posexplode("words").alias("offset", "word"))
    slots = slots.select("phrase_id", "offset", F.xxhash64("word").alias("term"))
    vocabulary = scratch_table(slots.select("term").distinct())
    relevant_postings = _join_postings(postings, vocabulary, broadcast_rows)
    ranked_slots = _order_slots_by_frequency(slots, relevant_postings)

    def match_positions(
        expected_terms: DataFrame, term_postings: DataFrame
    ) -> DataFrame:
        """Return a row for each position within ``slack`` of ``start + offset`` holding ``term``."""
        expected = F.col("start") + F.col("offset")
        expanded = expected_terms.withColumn(
            "position", F.explode(F.sequence(expected - slack, expected + slack))
        )
        return expanded.join(term_postings, ["term", *DOC_KEY, "position"], "left_semi")

    rare_terms = ranked_slots.rows.select(
        F.explode(F.slice("slots.term", 1, 2)).alias("term")
    ).distinct()
    rare_terms = scratch_table(rare_terms)
    rare_postings = scratch_table(_join_postings(postings, rare_terms, broadcast_rows))
    rarest = F.get("slots", 0)
    second_rarest = F.coalesce(F.get("slots", 1), F.get("slots", 0))
    probes = ranked_slots.rows.select(
        "phrase_id", rarest.alias("rarest"), second_rarest.alias("second")
    )
    probes = replace(ranked_slots, rows=probes.withColumn("term", F.col("rarest.term")))
    starts = (
        _join_postings(rare_postings.rows, probes, broadcast_rows)
        .withColumn("start", F.col("position") - F.col("rarest.offset"))
        .select(*_OCCURRENCE_KEY, "second.term", "second.offset")
    )
    candidates = scratch_table(
        match_positions(starts, rare_postings.rows).select(_OCCURRENCE_KEY).distinct()
    )

    candidate_docs = scratch_table(candidates.rows.select(DOC_KEY).distinct())
    if candidate_docs.count <= broadcast_rows:
        candidate_postings = postings.join(
            F.broadcast(candidate_docs.rows.select("doc_no")), "doc_no", "left_semi"
        )
        relevant_postings = _join_postings(
            candidate_postings, vocabulary, broadcast_rows
        )
    matched_term_count = F.count_distinct("offset") if slack else F.count("*")
    span_bounds = F.min("position").alias("first"), F.max("position").alias("last")
    matches = scratch_table(
        spread_join(
            candidates.rows, ranked_slots.rows, ["phrase_id"], [*DOC_KEY, "start"]
        )
        .select(*_OCCURRENCE_KEY, F.size("slots").alias("length"), F.inline("slots"))
        .transform(match_positions, relevant_postings)
        .groupBy(*_OCCURRENCE_KEY, "length")
        .agg(matched_term_count.alias("met"), *span_bounds)
        .filter("met = length")
        .select("phrase_id", *DOC_KEY, "first", "last")
    )
    for table in (
        vocabulary,
        ranked_slots,
        rare_terms,
        rare_postings,
        candidates,
        candidate_docs,
    ):
        table.discard()
    return matches


def scan_contamination(
    docs: DataFrame,
    items: DataFrame,
    window_words: int = WINDOW_WORDS,
    slack: int = 0,
    index: DataFrame | None = None,
    broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Add ``n_words``, ``hit_positions``, the matched ``item_ids`` and a ``contaminated`` flag.

    Searches for every n-gram of ``window_words`` words in each ``item_id, text`` row; shorter items
    are matched whole. A word is a hit if it lies within any match. Item ids are sorted as strings.
    An item with no words matches nothing; one with a null id produces hits but is not listed.
    Duplicate items count once. ``index`` is an optional ``write_index`` result for these documents.

    Null or empty text has no words, and long text is indexed in full. Ids may be null, duplicate
    rows get identical results, and empty input gives empty output. Existing columns with the output
    names are replaced.
    """
    with scratch_scope() as scope:
        postings = scratch_table(build_postings(docs)).rows if index is None else index
        windows = scratch_table(_build_item_windows(items, window_words)).rows
        matches = find_phrases(postings, windows, slack, broadcast_rows).rows
        summary = scope.keep(
            scratch_table(_summarize_matches(postings, windows, matches))
        ).rows
    defaults = {"n_words": F.lit(0), "hit_positions": F.array(), "item_ids": F.array()}
    return (
        join_results(docs, summary)
        .withColumns(
            {name: F.coalesce(name, value) for name, value in defaults.items()}
        )
        .withColumn("contaminated", F.size("hit_positions") > 0)
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, window_words: int = WINDOW_WORDS, slack: int = 0
) -> DataFrame:
    """Drop the rows that ``scan_contamination`` would flag, leaving the schema unchanged."""
    with scratch_scope() as scope:
        windows = scratch_table(_build_item_windows(items, window_words)).rows
        matches = find_phrases(
            scratch_table(build_postings(docs)).rows, windows, slack
        ).rows
        contaminated = scope.keep(scratch_table(matches.select(DOC_KEY).distinct()))
    return exclude_documents(docs, contaminated.rows)


def _summarize_matches(
    postings: DataFrame, windows: DataFrame, matches: DataFrame
) -> DataFrame:
    """Aggregate ``n_words, hit_positions, item_ids`` for each ``DOC_KEY`` with at least one word."""
    phrase_items = windows.select("phrase_id", "item_id")
    matched_items = spread_join(matches, phrase_items, ["phrase_id"], DOC_KEY).select(
        *DOC_KEY, "item_id"
    )
    hits = matches.select(*DOC_KEY, F.explode(F.sequence("first", "last")).alias("hit"))
    word_counts = postings.groupBy(DOC_KEY).agg(
        (F.max("position") + 1).cast("long").alias("n_words")
    )
    return (
        word_counts.unionByName(hits.distinct(), allowMissingColumns=True)
        .unionByName(matched_items.distinct(), allowMissingColumns=True)
        .groupBy(DOC_KEY)
        .agg(
            F.max("n_words").alias("n_words"),
            F.sort_array(F.collect_set("hit")).alias("hit_positions"),
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        )
    )


def _build_item_windows(items: DataFrame, window_words: int) -> DataFrame:
    """Return each item's distinct sliding windows as ``words``, with their hash as ``phrase_id``."""
    last_start = F.greatest(F.size("words") - window_words + 1, F.lit(1))
    return (
        items.select(
            F.col("item_id").cast("string"),
            tokenize_lowercase(text_or_empty()).alias("words"),
        )
        .filter(F.size("words") > 0)
        .withColumn("start", F.explode(F.sequence(F.lit(1), last_start)))
        .select("item_id", F.slice("words", "start", window_words).alias("words"))
        .distinct()
        .withColumn("phrase_id", F.xxhash64("words"))
    )


def _order_slots_by_frequency(slots: DataFrame, postings: DataFrame) -> ScratchTable:
    """Return ``phrase_id, slots``, rarest term first, for phrases with every term in the corpus."""
    term_counts = scratch_table(postings.groupBy("term").count())
    slot = F.struct(F.zeroifnull("count").alias("frequency"), "offset", "term")
    ranked_slots = scratch_table(
        spread_join(slots, term_counts.rows, ["term"], "phrase_id", "left")
        .groupBy("phrase_id")
        .agg(F.sort_array(F.collect_set(slot)).alias("slots"))
        .filter(F.col("slots")[0]["frequency"] > 0)
    )
    term_counts.discard()
    return ranked_slots


def _join_postings(
    postings: DataFrame, table: ScratchTable, broadcast_rows: int
) -> DataFrame:
    """Join on ``term``: broadcast a small table to avoid a shuffle, otherwise salt skewed terms."""
    if table.count <= broadcast_rows:
        return postings.join(F.broadcast(table.rows), "term")
    return spread_join(postings, table.rows, ["term"], [*DOC_KEY, "position"])
