"""Text cleaning shared by keys, codes and request options."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def digits_only(text: Column | str) -> Column:
    """Remove all characters except ASCII digits from ``text``."""
    return F.regexp_replace(text, "[^0-9]+", "")


def has_min_digits(text: Column | str, min_digits: int) -> Column:
    """Check that ``text`` has at least ``min_digits`` digits. Shorter strings skip the regex."""
    pattern = rf"\A(?:[^0-9]*+[0-9]){{{min_digits}}}"
    return (F.octet_length(text) >= min_digits) & F.rlike(text, F.lit(pattern))


def zero_pad(text: Column | str, width: int) -> Column:
    """Left-pad with zeros. Unlike ``lpad`` it never truncates, so overlong values stay invalid."""
    return F.lpad(text, F.greatest(F.lit(width), F.length(text)), "0")


def strip_space(text: Column | str) -> Column:
    """Strip surrounding Unicode whitespace; ``trim`` would leave tabs and non-breaking spaces."""
    return F.regexp_replace(text, r"(?U)\A\s++|(?<!\s)\s++\z", "")


def empty_to_null(text: Column) -> Column:
    return F.nullif(text, F.lit(""))


def normalize_label(text: Column | str) -> Column:
    """Trim and uppercase a status or state; return null if the result is empty."""
    return empty_to_null(F.upper(F.trim(text)))


def count_occurrences(text: Column, substring: str) -> Column:
    """Count the occurrences of ``substring`` in ``text``."""
    removed_length = F.length(text) - F.length(F.replace(text, F.lit(substring)))
    return (removed_length / len(substring)).cast("int")


def split_tokens(text: Column | str) -> Column:
    """Split free text into non-empty tokens on commas, semicolons and whitespace."""
    return F.regexp_extract_all(text, F.lit(r"(?U)[^\s,;]+"), 0)
