"""K-means segmentation of establishments, represented as multi-hot vectors of their codes.

The vectors are sparse, so distances to all centroids are computed by joining a set's few codes
to a table of per-code means. Seeding from the most frequent codes makes the result deterministic
and avoids the outliers with dozens of codes that random initialization tends to pick as centroids.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regtrail.analytics.bundles import (
    count_establishments_by_code_set,
    count_establishments_by_code,
)
from regtrail.operators.lookups import collect_codes_per_key
from regtrail.operators.skew import spread_join
from regtrail.storage.scratch import materialize, scratch_scope, scratch_table

# Minimum distance improvement to reassign a set, so rounding errors cannot prevent convergence.
MIN_GAIN = 1e-9


def segment(pairs: DataFrame, segments: int = 20) -> DataFrame:
    """Cluster establishments, returning ``cnpj, segment, squared_distance`` to the centroid.

    Identical code sets are clustered once, weighted by establishment count, and so share a segment.
    Sets are reassigned to their nearest centroid until no assignment changes.
    """
    codes_per_key = materialize(collect_codes_per_key(pairs))
    code_sets = count_establishments_by_code_set(codes_per_key)
    top_codes = (
        count_establishments_by_code(code_sets)
        .orderBy(F.desc("holders"), "cnae")
        .take(segments - 1)
    )
    seeds = [
        F.when(F.array_contains("cnaes", row.cnae), segment_id)
        for segment_id, row in enumerate(top_codes)
    ]
    # Initialize by rarest seed code; otherwise a universal code would put all sets in one segment.
    code_sets = code_sets.withColumn(
        "segment", F.coalesce(*reversed(seeds), F.lit(segments - 1))
    )

    current_distance = F.get("distances", "segment")
    min_distance = F.array_min("distances")
    should_reassign = current_distance > min_distance + MIN_GAIN
    nearest_segment = F.array_position("distances", min_distance).cast("int") - 1
    updates = {
        "segment": F.when(should_reassign, nearest_segment).otherwise(F.col("segment")),
        "squared_distance": F.greatest(current_distance, F.lit(0.0)),
        "moved": should_reassign,
    }
    table = scratch_table(code_sets)
    while table.totals.get("moved") != 0:
        with scratch_scope() as scope:
            with_distances = _with_distances(
                table.rows.select(code_sets.columns), segments
            )
            reassigned = with_distances.withColumns(updates).drop("distances")
            previous, table = table, scope.keep(
                scratch_table(reassigned, moved=F.count_if("moved"))
            )
        previous.discard()
    assignments = table.rows.select("cnaes", "segment", "squared_distance")
    return spread_join(codes_per_key, assignments, ["cnaes"], "cnpj").drop("cnaes")


def _with_distances(code_sets: DataFrame, segments: int) -> DataFrame:
    """Add each set's squared ``distances`` to all centroids, with null for empty segments.

    For a set x and centroid m this is |x| - 2 x.m + |m|^2, where x.m sums m over x's codes.
    """
    exploded = code_sets.withColumn("cnae", F.explode("cnaes"))
    counts = exploded.groupBy("cnae", "segment").agg(
        F.sum("holders").alias("holders"),
        # Count each set only at its first code to avoid double counting segment members.
        F.sum(F.when(F.col("cnae") == F.get("cnaes", 0), F.col("holders"))).alias(
            "members"
        ),
    )
    # Materialize so the size estimate for the centroids scales with codes rather than code sets.
    counts = materialize(counts)
    segment_sizes, squared_norms = _compute_segment_stats(counts, segments)
    mean = F.col("holders") / F.get(F.lit(segment_sizes), "segment")
    centroids = (
        counts.groupBy("cnae").pivot("segment", list(range(segments))).agg(F.sum(mean))
    )
    distances = (
        F.size("cnaes")
        - 2 * F.zeroifnull(F.sum(str(segment_id)))
        + F.lit(squared_norm).cast("double")
        for segment_id, squared_norm in enumerate(squared_norms)
    )
    return (
        spread_join(exploded, centroids, ["cnae"], "cnaes")
        .groupBy(code_sets.columns)
        .agg(F.array(*distances).alias("distances"))
    )


def _compute_segment_stats(
    counts: DataFrame, segments: int
) -> tuple[list[float], list[float | None]]:
    """Return each segment's size and the squared norm of its centroid."""
    segment_sizes = [0.0] * segments
    squared_norms = [None] * segments
    totals = counts.groupBy("segment").agg(F.sum("members"), F.sum(F.pow("holders", 2)))
    for segment_id, size, sum_of_squares in totals.collect():
        segment_sizes[segment_id], squared_norms[segment_id] = (
            float(size),
            sum_of_squares / size**2,
        )
    return segment_sizes, squared_norms
