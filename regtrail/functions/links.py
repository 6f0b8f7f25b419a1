"""Extract month and shard links from the publisher's directory listings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from regtrail.functions.months import MONTH_PATTERN

# Month links match on a prefix; shard links must match the entire double-quoted href value.
MONTH_LINK = f'(?i)href="({MONTH_PATTERN})'
SHARD_LINK = r'(?i)href="(Estabelecimentos[0-9]+\.zip)"'


def month_links(html: Column | str) -> Column:
    """Return the distinct months that a page links to, in ascending order."""
    return _extract_distinct_matches(html, MONTH_LINK)


def shard_links(html: Column | str) -> Column:
    """Return the distinct shard names that a page links to, in ascending order, preserving case."""
    return _extract_distinct_matches(html, SHARD_LINK)


def extract_listing_month(url: Column, base_url: Column) -> Column:
    """Extract the month from a listing ``url`` on the mirror ``base_url``; null for other pages."""
    month = F.substring(url, F.length(base_url) + 1, 7)
    is_month_page = (url == F.concat(base_url, month, F.lit("/"))) & month.rlike(
        MONTH_PATTERN
    )
    return F.when(is_month_page, month)


def _extract_distinct_matches(html: Column | str, pattern: str) -> Column:
    return F.sort_array(F.array_distinct(F.regexp_extract_all(html, F.lit(pattern), 1)))
