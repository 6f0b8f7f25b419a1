"""Establishment lookups against the interval history.

``keys`` is always a table of distinct, normalized ``cnpj``; codes are returned as sorted arrays.
The history is filtered by key first. A small batch of keys is broadcast, which avoids shuffling the
history, while a large batch is joined on the same partitioning that the aggregation needs.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regtrail.functions.codes import collect_codes
from regtrail.functions.keys import BLANK_KEY, company_of
from regtrail.functions.months import (
    CURRENT,
    OPEN_END_MONTH,
    max_month,
    min_month,
    months_spanned,
    require_month,
)
from regtrail.operators.intervals import (
    History,
    covers_month,
    interval_end,
    is_open,
    merge_intervals,
)
from regtrail.operators.skew import spread_join
from regtrail.schemas import INTERVAL_COLUMNS, PAIR


def filter_by_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    return rows.join(keys, "cnpj", "left_semi")


def collect_codes_per_key(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("cnpj").agg(collect_codes().alias("cnaes"))


def fill_missing_keys(keys: DataFrame, matches: DataFrame) -> DataFrame:
    """Return one row per key, with an empty code array for keys missing from ``matches``."""
    return keys.join(matches, "cnpj", "left").withColumn(
        "cnaes", _coalesce_to_empty_array("cnaes")
    )


def lookup_codes(pairs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return ``cnpj, cnaes`` for every key, sorted by key. Unknown keys get an empty array."""
    return fill_missing_keys(
        keys, collect_codes_per_key(filter_by_keys(pairs, keys))
    ).orderBy("cnpj")


def lookup_codes_as_of(history: History, keys: DataFrame, month: str) -> DataFrame:
    """Run :func:`lookup_codes` on the pairs valid in ``month``."""
    return lookup_codes(history.as_of(month).intervals(), keys)


def earliest_month() -> Column:
    """Return the earliest ``as_of_month`` other than ``CURRENT``, or ``OPEN_END_MONTH`` if none."""
    month = F.col("as_of_month")
    return F.coalesce(min_month(F.when(month != CURRENT, month)), F.lit(OPEN_END_MONTH))


def lookup_request_items(
    history: History, items: DataFrame, min_as_of: str | None = None
) -> DataFrame:
    """Add ``cnaes`` to each request item as of its own ``as_of_month``.

    Each distinct key and month is looked up once across all requests. The join back to the items
    salts hot keys by request, since one establishment may dominate the traffic. An item with a
    null month gets null codes. ``items`` is read several times, so it should be materialized;
    :func:`earliest_month` can be computed in the same pass and supplied as ``min_as_of``.
    """
    month = F.col("as_of_month")
    lookup_keys = items.select("cnpj", "as_of_month").distinct()
    min_as_of = min_as_of or items.agg(earliest_month()).first()[0]
    # Join each table separately to use its bucketing by key. Joining their union would shuffle.
    open_matches, closed_matches = (
        table.select(INTERVAL_COLUMNS).join(lookup_keys, "cnpj")
        for table in (
            history.open,
            history.closed.filter(F.col("valid_to_month") >= min_as_of),
        )
    )
    results = (
        open_matches.union(closed_matches)
        .filter(F.when(month == CURRENT, is_open()).otherwise(covers_month(month)))
        .groupBy("cnpj", "as_of_month")
        .agg(collect_codes().alias("cnaes"))
    )
    enriched_items = spread_join(
        items, results, ["cnpj", "as_of_month"], "request_id", "left"
    )
    codes = F.when(month.isNotNull(), _coalesce_to_empty_array("cnaes"))
    return enriched_items.select(*items.columns, codes.alias("cnaes"))


def explain_empty_results(history: History, keys: DataFrame, month: str) -> DataFrame:
    """Return keys with no codes in ``month``, the reason, and the nearest months with codes."""
    start = F.col("valid_from_month")
    end = F.col("valid_to_month")
    coverage = (
        filter_by_keys(history.intervals(), keys)
        .groupBy("cnpj")
        .agg(
            F.bool_or(covers_month(require_month(month))).alias("has_codes"),
            max_month(F.when(end < month, end)).alias("last_month_before"),
            min_month(F.when(start > month, start)).alias("next_month_after"),
        )
    )
    prev_month = F.col("last_month_before")
    next_month = F.col("next_month_after")
    reason = (
        F.when(prev_month.isNotNull() & next_month.isNotNull(), "gap")
        .when(prev_month.isNotNull(), "ended")
        .when(next_month.isNotNull(), "not_yet")
        .when(F.col("cnpj") == BLANK_KEY, "blank")
        .otherwise("unknown")
    )
    return (
        keys.join(coverage, "cnpj", "left")
        .filter(~F.col("has_codes").eqNullSafe(True))
        .select("cnpj", reason.alias("reason"), prev_month, next_month)
    )


def lookup_codes_in_range(
    history: History, keys: DataFrame, start_month: str, end_month: str
) -> DataFrame:
    """Return each key's codes in the inclusive range, and for how many calendar months each held."""
    clipped = filter_by_keys(
        history.during(start_month, end_month).intervals(), keys
    ).select(
        *PAIR,
        F.greatest("valid_from_month", F.lit(start_month)).alias("valid_from_month"),
        F.least(interval_end(), F.lit(end_month)).alias("valid_to_month"),
    )
    interval_months = months_spanned("valid_from_month", "valid_to_month")
    range_months = months_spanned(F.lit(start_month), F.lit(end_month))
    return (
        merge_intervals(clipped)
        .groupBy(PAIR)
        .agg(
            min_month("valid_from_month").alias("first_month"),
            max_month("valid_to_month").alias("last_month"),
            F.sum(interval_months).cast("int").alias("months_valid"),
        )
        .withColumn("throughout", F.col("months_valid") == range_months)
    )


def get_code_changes_since(history: History, keys: DataFrame, month: str) -> DataFrame:
    """Return ``gained``, ``lost`` and ``kept`` codes for keys that now differ from ``month``."""
    intervals = History(history.open, history.as_of(month).closed).intervals()
    return (
        filter_by_keys(intervals, keys)
        .groupBy("cnpj")
        .agg(
            collect_codes(F.when(covers_month(month), F.col("cnae"))).alias(
                "held_then"
            ),
            collect_codes(F.when(is_open(), F.col("cnae"))).alias("held_now"),
        )
        .filter(F.col("held_then") != F.col("held_now"))
        .select(
            "cnpj",
            F.array_except("held_now", "held_then").alias("gained"),
            F.array_except("held_then", "held_now").alias("lost"),
            F.array_intersect("held_then", "held_now").alias("kept"),
        )
    )


def aggregate_company_codes(history: History, keys: DataFrame, month: str) -> DataFrame:
    """For each key's company, collect its codes in ``month`` and count the branches with any."""
    companies = keys.select(company_of("cnpj").alias("company")).distinct()
    pairs = (
        history.as_of(month)
        .intervals()
        .select(company_of("cnpj").alias("company"), *PAIR)
    )
    company_codes = (
        spread_join(pairs, companies, ["company"], "cnpj", "left_semi")
        .groupBy("company")
        .agg(F.count_distinct("cnpj").alias("branches"), collect_codes().alias("cnaes"))
    )
    return companies.join(company_codes, "company", "left").select(
        "company",
        F.zeroifnull("branches").alias("establishment_count"),
        _coalesce_to_empty_array("cnaes").alias("cnaes"),
    )


def find_code_holders(history: History, code_prefix: str) -> DataFrame:
    """Return every establishment that ever held a code starting with ``code_prefix``, and when."""
    return (
        history.intervals()
        .filter(F.col("cnae").startswith(code_prefix))
        .groupBy("cnpj")
        .agg(
            collect_codes().alias("cnaes"),
            collect_codes(F.when(is_open(), F.col("cnae"))).alias("current_cnaes"),
            min_month("valid_from_month").alias("first_month"),
            F.when(~F.bool_or(is_open()), max_month("valid_to_month")).alias(
                "last_month"
            ),
        )
    )


def _coalesce_to_empty_array(column: str) -> Column:
    return F.coalesce(column, F.array().cast("array<string>"))
