"""Rule-based licence detection by sentence matching (after German, Manabe and Inoue, 2010).

Text is split into sentences. Each is normalised and mapped to the identifier of a known licence
sentence, reducing a document to a short sequence such as ``Copyright MitPermission MitNotice``.
Ordered rules then rewrite sequences of identifiers into licences. Order and context matter: three
BSD licences share the same opening sentence, and a licence name only counts in a grant or as the
title above the licence terms.

The scan is a single projection of column expressions, with no joins, shuffles or Python UDFs.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regtrail.llm import license_rules as known
from regtrail.llm.documents import text_or_empty

# Placeholder identifiers for ordinary prose and for unrecognised licence-like sentences.
PROSE, UNKNOWN = "-", "?"
# Maximum number of such sentences allowed between two consecutive sentences of a rule.
MAX_GAP = 3

_COMMENT_MARKS = r"(?m)^[ \t]*+(?:[/*#;%!>]++|--++)"
# A sentence ends at terminal punctuation, at a blank line, or at a line break before a typical
# notice opening or after an identifier line. Other line breaks are treated as line wrapping.
_SENTENCE_END = (
    r"[.!?](?<!\b[vV]\.)\s++|\n\s*\n"
    r"|\n(?=[ \t*-]*+(?:Copyright|SPDX|Licen[sc]ed? ?[u:]|Released|All [rR]ights|Permission"
    r"|Redistribution|Neither|This ))"
)


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Add the recognised ``license_sentences`` in order, sorted ``licenses`` and ``license_class``.

    The class is that of the most restrictive licence granted, even when a choice is offered.
    "All rights reserved" gives ``proprietary`` only if no licence is granted, since open-source
    notices also reserve rights. The class is ``unknown`` if licence sentences match no rule, and
    otherwise ``none``, including for null or empty text.

    Each row is scanned in full and independently, so duplicate rows get identical results and empty
    input gives empty output. Existing columns with the output names are replaced; there are no
    constraints on other columns.
    """
    text = text_or_empty()
    sentences = F.split(F.regexp_replace(text, _COMMENT_MARKS, ""), _SENTENCE_END)
    candidates = F.transform(
        sentences,
        lambda raw: F.when(_has_license_keyword(raw), _normalize_sentence(raw)),
    )
    sentences_col = F.col("license_sentences")
    # Titles such as "GNU GPL v3" have no keyword, so scan every sentence if licence terms appear.
    has_terms = F.exists(
        sentences_col, lambda sentence: sentence.rlike(known.SENTENCE_PATTERNS["Terms"])
    )
    normalized = F.when(
        has_terms, F.transform(sentences, _normalize_sentence)
    ).otherwise(sentences_col)
    return (
        docs.withColumn(
            "license_sentences",
            F.when(_has_license_keyword(text), candidates).otherwise(F.array()),
        )
        .withColumn("license_sentences", F.transform(normalized, _identify_sentence))
        .withColumns(
            {
                "license_sentences": F.filter(
                    sentences_col, lambda name: ~name.isin(PROSE, UNKNOWN)
                ),
                "licenses": _apply_rules(sentences_col),
            }
        )
        .withColumn(
            "license_class", _classify_licenses(F.col("licenses"), sentences_col)
        )
    )


def _has_license_keyword(text: Column) -> Column:
    def has_keyword(lowered: Column) -> Column:
        return reduce(or_, (lowered.contains(keyword) for keyword in known.KEYWORDS))

    # The one-element array makes Spark lowercase the text once instead of once per keyword.
    return F.exists(F.array(F.lower(text)), has_keyword)


def _normalize_sentence(sentence: Column) -> Column:
    normalized = F.lower(sentence)
    for pattern, replacement in known.SPELLING_REPLACEMENTS:
        normalized = F.regexp_replace(normalized, pattern, replacement)
    return F.trim(normalized)


def _identify_sentence(sentence: Column) -> Column:
    """Map a sentence to its identifier.

    Grants map to ``Grant:<licence>+<licence>`` and headings to ``Title:<licence>``.
    """

    def build_identifier(prefix: str, pattern: str) -> Column:
        mentions = F.split(
            F.regexp_extract(sentence, pattern, 1), known.NAME_SEPARATOR_PATTERN
        )
        names = F.array_join(F.transform(mentions, _match_license_name), "+")
        return F.when(sentence.rlike(pattern), F.concat(F.lit(f"{prefix}:"), names))

    denial, *others = (
        F.when(sentence.rlike(p), name) for name, p in known.SENTENCE_PATTERNS.items()
    )
    identifier = F.coalesce(
        denial,
        build_identifier("Grant", known.GRANT_PATTERN),
        *others,
        build_identifier("Title", known.TITLE_PATTERN),
        F.lit(UNKNOWN),
    )
    return F.when(sentence.isNull(), PROSE).otherwise(identifier)


def _match_license_name(mention: Column) -> Column:
    """Return the licence whose name matches the start of ``mention``."""
    patterns = known.build_license_name_patterns()
    return F.coalesce(
        *(F.when(mention.rlike(f"^{patterns[name]}"), name) for name in patterns)
    )


def _apply_rules(identifiers: Column) -> Column:
    """Rewrite each rule's matches as grants, in order, and return the sorted distinct licences."""
    gap = rf"(?: (?:\{PROSE}|\{UNKNOWN}|Copyright)){{0,{MAX_GAP}}} "
    sequence = F.array_join(identifiers, " ")
    sequence = F.regexp_replace(sequence, rf"Title:(\S+){gap}Terms", "Grant:$1")
    for rule in known.TEXT_RULES:
        rule_pattern = rf"\b{gap.join(rule.sentences)}\b"
        sequence = F.regexp_replace(sequence, rule_pattern, f"Grant:{rule.license}")
    granted = F.regexp_extract_all(sequence, F.lit(r"(?:Grant:|\G\+)([^ +]+)"), 1)
    return F.array_sort(F.array_distinct(granted))


def _classify_licenses(licenses: Column, sentences: Column) -> Column:
    classes = known.build_license_class_map()
    names_by_class = {
        label: [name for name in classes if classes[name] == label]
        for label in known.LICENSE_CLASSES
    }
    has_license_text = F.size(F.array_remove(sentences, "Copyright")) > 0
    return F.coalesce(
        *(
            F.when(F.arrays_overlap(licenses, F.lit(names_by_class[label])), label)
            for label in names_by_class
        ),
        F.when(has_license_text, "unknown").otherwise("none"),
    )
