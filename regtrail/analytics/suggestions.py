"""Recommend the codes an establishment is most likely to add, based on code co-occurrence.

The model is a list of association rules of the form "establishments with A also have B". A rule's
antecedent (``source``) is a code or a code group, so a rare code benefits from data on the rest of
its group. Each candidate code is ranked by the strongest rule that recommends it.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regtrail.analytics.bundles import (
    count_cooccurrences,
    count_establishments_by_code_set,
    count_establishments_by_code,
)
from regtrail.functions.codes import CODE_LEVELS
from regtrail.operators.lookups import collect_codes_per_key
from regtrail.operators.skew import spread_join
from regtrail.storage.scratch import materialize

# Source of the fallback rules, which recommend the most common codes to every establishment.
GLOBAL_SOURCE = ""
# Added to each source's total weight, so that a rule seen once does not get high confidence.
SMOOTHING = 10.0


def suggest_codes(pairs: DataFrame, top_k: int = 5) -> DataFrame:
    """Recommend up to ``top_k`` new codes per key of one snapshot, as ``cnpj, place, cnae``."""
    codes_per_key = materialize(collect_codes_per_key(pairs))
    code_sets = count_establishments_by_code_set(codes_per_key)
    groups = F.array_distinct(F.transform("cnaes", _group_of))
    sources = code_sets.withColumn(
        "source", F.explode(F.concat("cnaes", groups, F.lit([GLOBAL_SOURCE])))
    )
    # Prune early: only a source's top k codes not already in the set can be in the overall top k.
    candidate_codes = F.array_except(
        F.slice("offers", 1, F.size("cnaes") + top_k), "cnaes"
    )
    weakness = F.element_at(
        "weaknesses", F.array_position("offers", F.col("cnae")).cast("int")
    )
    ranked_candidates = F.sort_array(F.collect_list(F.struct("weakness", "cnae")))
    top_codes = (
        spread_join(
            sources,
            materialize(learn_association_rules(code_sets)),
            ["source"],
            "cnaes",
        )
        .withColumn("cnae", F.explode(F.slice(candidate_codes, 1, top_k)))
        .groupBy("cnaes", "cnae")
        .agg(F.min(weakness).alias("weakness"))
        .groupBy("cnaes")
        .agg(F.slice(ranked_candidates["cnae"], 1, top_k).alias("best"))
    )
    return (
        spread_join(codes_per_key, materialize(top_codes), ["cnaes"], "cnpj")
        .select("cnpj", F.posexplode("best").alias("place", "cnae"))
        .withColumn("place", F.col("place") + 1)
    )


def learn_association_rules(code_sets: DataFrame) -> DataFrame:
    """Return the recommended codes (``offers``) per ``source``, by ascending ``weaknesses``."""
    # Split a weight of 1 across each code's co-occurrences, so large code sets do not dominate.
    # Decimal sums do not depend on the order of addition, so tie-breaking is deterministic.
    weight = F.try_divide("holders", F.size("cnaes") - 1).cast("decimal(24, 8)")
    directed_pairs = F.array(
        F.struct(F.col("cnae_a").alias("held"), F.col("cnae_b").alias("cnae")),
        F.struct(F.col("cnae_b").alias("held"), F.col("cnae_a").alias("cnae")),
    )
    smoothed_total = F.sum("votes").over(Window.partitionBy("source")) + SMOOTHING
    learned_rules = (
        count_cooccurrences(code_sets.withColumn("holders", weight))
        .select(F.inline(directed_pairs), "common_holders")
        .withColumn("source", F.explode(F.array("held", _group_of("held"))))
        .groupBy("source", "cnae")
        .agg(F.sum("common_holders").alias("votes"))
        .select(
            "source", "cnae", (1 - F.col("votes") / smoothed_total).alias("weakness")
        )
    )
    fallback_rules = count_establishments_by_code(code_sets).select(
        F.lit(GLOBAL_SOURCE), "cnae", 1 + 1 / F.col("holders")
    )
    sorted_rules = F.sort_array(F.collect_list(F.struct("weakness", "cnae")))
    by_source = learned_rules.union(fallback_rules).groupBy("source")
    return by_source.agg(
        sorted_rules["cnae"].alias("offers"),
        sorted_rules["weakness"].alias("weaknesses"),
    )


def _group_of(code: Column | str) -> Column:
    return F.substring(code, 1, CODE_LEVELS["group"])
