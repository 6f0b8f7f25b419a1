"""Approximate statistics from mergeable sketches, avoiding the full shuffles of exact queries."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regtrail.functions.codes import division_of
from regtrail.functions.keys import company_of, normalize_key
from regtrail.functions.months import months_spanned
from regtrail.operators.skew import estimate_frequent_values, group_for_partial_merge
from regtrail.operators.snapshots import Snapshots
from regtrail.schemas import PAIR, REGISTRY_FIELDS
from regtrail.storage.scratch import materialize

# 2^14 HyperLogLog registers: a standard error of 0.8% in at most 8 KB.
HLL_BITS = 14
# 2^16 Theta sketch entries: a standard error of 0.4%.
THETA_BITS = 16

HOLDER_SKETCH_SCHEMA = (
    "snapshot_month string, cnae string, establishments binary, companies binary"
)


def build_holder_sketches(pairs: DataFrame) -> DataFrame:
    """Build HyperLogLog sketches of ``establishments`` and ``companies`` per month and code."""
    return pairs.groupBy("snapshot_month", "cnae").agg(
        F.hll_sketch_agg("cnpj", HLL_BITS).alias("establishments"),
        F.hll_sketch_agg(company_of("cnpj"), HLL_BITS).alias("companies"),
    )


def estimate_holders_by_period(sketches: DataFrame, period: Column) -> DataFrame:
    """Estimate distinct holders per code and ``period`` from :func:`build_holder_sketches`."""
    return sketches.groupBy(period, "cnae").agg(
        F.hll_sketch_estimate(F.hll_union_agg("establishments")).alias(
            "establishment_count"
        ),
        F.hll_sketch_estimate(F.hll_union_agg("companies")).alias("company_count"),
    )


def quarter_of(month: Column | str) -> Column:
    """Return the calendar quarter of a month, formatted like ``2025-Q1``."""
    quarter = F.ceil(F.substring(month, 6, 2).cast("int") / 3)
    return F.concat(F.substring(month, 1, 5), F.lit("Q"), quarter.cast("string"))


def profile_fields(records: DataFrame) -> DataFrame:
    """Compute null count, max length and approximate cardinality per dump and field in one pass."""

    def aggregate_field_stats(field_name: str) -> Column:
        # Hash the values first, because the sketch ignores empty strings.
        value_hash = F.when(F.col(field_name).isNotNull(), F.xxhash64(field_name))
        return F.struct(
            F.lit(field_name).alias("field_name"),
            F.count(field_name).alias("filled"),
            F.max(F.length(field_name)).alias("max_length"),
            F.hll_sketch_agg(value_hash, HLL_BITS).alias("sketch"),
        )

    return (
        group_for_partial_merge(records, "dump_month")
        .agg(
            F.count("*").alias("records"),
            F.array(*map(aggregate_field_stats, REGISTRY_FIELDS)).alias("fields"),
        )
        .select("dump_month", "records", F.inline("fields"))
        .groupBy("dump_month", "field_name")
        .agg(
            F.sum("records").alias("records"),
            F.sum(F.col("records") - F.col("filled")).alias("null_count"),
            F.max("max_length").alias("max_length"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_values"),
        )
    )


def estimate_snapshot_overlap(snapshots: Snapshots) -> DataFrame:
    """Estimate the union size and Jaccard similarity of the key-code pairs of every two months."""
    sketch = F.theta_sketch_agg(F.xxhash64(*PAIR), THETA_BITS).alias("sketch")
    sketches = materialize(
        group_for_partial_merge(snapshots.rows, "snapshot_month")
        .agg(sketch)
        .groupBy("snapshot_month")
        .agg(F.theta_union_agg("sketch", THETA_BITS).alias("sketch"))
    )
    later_months = snapshots.months_from(
        snapshots.ordinal() + 1, len(snapshots.months) - 1
    )
    union_size = F.theta_sketch_estimate(
        F.theta_union("sketch", "sketch_b", THETA_BITS)
    )
    intersection_size = F.theta_sketch_estimate(
        F.theta_intersection("sketch", "sketch_b")
    )
    return (
        sketches.withColumn("month_b", F.explode(later_months))
        .join(sketches.toDF("month_b", "sketch_b"), "month_b")
        .select(
            F.col("snapshot_month").alias("month_a"),
            "month_b",
            union_size.alias("pairs_in_either"),
            F.least(intersection_size / union_size, F.lit(1.0)).alias("jaccard"),
        )
    )


def compute_duration_percentiles(
    closed_intervals: DataFrame, percentiles: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Compute percentiles of closed interval duration, in months, for each division.

    Durations have low cardinality, so a histogram is both exact and smaller than a quantile sketch.
    """
    division_window = Window.partitionBy("division")
    duration = months_spanned("valid_from_month", "valid_to_month")

    def aggregate_percentile(percentile: int) -> Column:
        reaches_percentile = (
            F.col("up_to") * 100 >= F.col("interval_count") * percentile
        )
        return F.min(F.when(reaches_percentile, F.col("length"))).alias(
            f"p{percentile}"
        )

    return (
        closed_intervals.groupBy(
            division_of("cnae").alias("division"), duration.alias("length")
        )
        .count()
        .withColumn("up_to", F.sum("count").over(division_window.orderBy("length")))
        .withColumn("interval_count", F.sum("count").over(division_window))
        .groupBy("division", "interval_count")
        .agg(*map(aggregate_percentile, percentiles))
    )


def find_hot_keys(items: DataFrame, min_share: float = 0.0045) -> DataFrame:
    """Return the keys estimated to account for at least ``min_share`` of all requested items."""
    frequent_keys = estimate_frequent_values(
        items, normalize_key("key_text"), min_share
    )
    return frequent_keys.select(F.col("value").alias("cnpj"), "row_count")
