"""Co-occurrence analysis of activity codes. ``pairs`` are distinct ``cnpj, cnae`` rows.

Establishments with identical codes are first aggregated into one weighted set, so a million
identical branches cost the same as one, and establishments are never self-joined.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regtrail.functions.codes import collect_codes
from regtrail.operators.graph import connected_components
from regtrail.operators.lookups import collect_codes_per_key
from regtrail.operators.skew import spread_join
from regtrail.storage.scratch import materialize


def count_establishments_by_code_set(codes_per_key: DataFrame) -> DataFrame:
    """Count ``cnpj, cnaes`` rows per distinct code set, as ``holders``."""
    return codes_per_key.groupBy("cnaes").agg(F.count("*").alias("holders"))


def count_establishments_by_code(code_sets: DataFrame) -> DataFrame:
    codes = code_sets.select(F.explode("cnaes").alias("cnae"), "holders")
    return codes.groupBy("cnae").agg(F.sum("holders").alias("holders"))


def count_cooccurrences(code_sets: DataFrame) -> DataFrame:
    """For each code pair ``cnae_a < cnae_b``, sum ``holders`` over the sets containing both.

    With map-side aggregation, each task shuffles at most one row per code pair.
    """
    return (
        code_sets.select("*", F.posexplode("cnaes").alias("place", "cnae_a"))
        .select(
            "cnae_a",
            F.explode(_slice_after_position("cnaes")).alias("cnae_b"),
            "holders",
        )
        .groupBy("cnae_a", "cnae_b")
        .agg(F.sum("holders").alias("common_holders"))
    )


def compute_cooccurrence_metrics(pairs: DataFrame) -> DataFrame:
    """Compute ``common_holders``, ``jaccard`` and ``lift`` for each pair of co-occurring codes."""
    code_sets = materialize(
        count_establishments_by_code_set(collect_codes_per_key(pairs))
    )
    code_counts = count_establishments_by_code(code_sets)
    overlap = F.col("common_holders")
    count_a = F.col("holders_a")
    count_b = F.col("holders_b")
    return (
        count_cooccurrences(code_sets)
        .join(code_counts.toDF("cnae_a", "holders_a"), "cnae_a")
        .join(code_counts.toDF("cnae_b", "holders_b"), "cnae_b")
        .select(
            "cnae_a",
            "cnae_b",
            overlap,
            (overlap / (count_a + count_b - overlap)).alias("jaccard"),
            (
                overlap
                * float(_count_establishments(code_sets))
                / (count_a.cast("double") * count_b)
            ).alias("lift"),
        )
    )


def find_code_families(
    pairs: DataFrame, min_overlap: int = 2, min_jaccard: float = 0.1
) -> DataFrame:
    """Return ``cnae, family_id, family_size``: connected components of strong co-occurrences."""
    is_strong = (F.col("common_holders") >= min_overlap) & (
        F.col("jaccard") >= min_jaccard
    )
    edges = (
        compute_cooccurrence_metrics(pairs)
        .filter(is_strong)
        .select("cnae_a", "cnae_b")
        .toDF("a", "b")
    )
    nodes = pairs.select(F.col("cnae").alias("node")).distinct()
    return connected_components(nodes, edges).toDF("cnae", "family_id", "family_size")


def find_frequent_itemsets(
    pairs: DataFrame,
    min_size: int = 3,
    max_size: int = 5,
    support_divisor: int = 2000,
    min_count: int = 2,
) -> DataFrame:
    """Find itemsets of ``min_size`` to ``max_size`` codes with support >= ``1 / support_divisor``.

    Each pass extends the itemsets by one code, using only codes that were frequent extensions in
    the previous pass. An establishment with a hundred codes is therefore counted exactly without
    enumerating its 75 million five-code subsets.
    """
    code_sets = materialize(
        count_establishments_by_code_set(collect_codes_per_key(pairs))
    )
    establishment_count = _count_establishments(code_sets)
    count_threshold = max(min_count, -(-establishment_count // support_divisor))

    # Each row is an itemset from a code set, with the set's higher codes as candidate extensions.
    candidates = code_sets.filter(F.size("cnaes") >= min_size)
    candidates = candidates.withColumn("bundle", F.array().cast("array<string>"))
    results = []
    for size in range(1, max_size + 1):
        frequent_itemsets = materialize(
            candidates.withColumn("cnae", F.explode("cnaes"))
            .groupBy("bundle", "cnae")
            .agg(F.sum("holders").alias("holders"))
            .filter(F.col("holders") >= count_threshold)
        )
        if size >= min_size:
            results.append(frequent_itemsets.withColumn("bundle_size", F.lit(size)))
        if size < max_size:
            candidates = materialize(_extend_itemsets(candidates, frequent_itemsets))
    return reduce(DataFrame.union, results).select(
        F.array_append("bundle", F.col("cnae")).alias("cnaes"),
        "bundle_size",
        "holders",
        (F.col("holders") / establishment_count).alias("support"),
    )


def _extend_itemsets(candidates: DataFrame, frequent_itemsets: DataFrame) -> DataFrame:
    extensions = frequent_itemsets.groupBy("bundle").agg(
        collect_codes().alias("additions")
    )
    return (
        spread_join(candidates, extensions, ["bundle"], "cnaes")
        .withColumn("cnaes", F.array_intersect("additions", "cnaes"))
        .select("*", F.posexplode(_all_but_last("cnaes")).alias("place", "cnae"))
        .select(
            F.array_append("bundle", F.col("cnae")).alias("bundle"),
            _slice_after_position("cnaes").alias("cnaes"),
            "holders",
        )
    )


def _count_establishments(code_sets: DataFrame) -> int:
    return code_sets.agg(F.sum("holders")).first()[0] or 0


def _all_but_last(array_col: str) -> Column:
    return F.slice(array_col, 1, F.greatest(F.size(array_col) - 1, F.lit(0)))


def _slice_after_position(array_col: str) -> Column:
    return F.slice(array_col, F.col("place") + 2, F.size(array_col))
