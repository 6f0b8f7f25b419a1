"""Predict the near-term risk of a pair leaving the registry, based on historical outcomes.

The model is multiplicative: a closure rate for the pair's age times a factor for its code. Factors
with little data shrink towards their parent's (code to group, group to division). The model only
needs counts per month, age and code, so training is a single aggregation over the snapshots.
"""

from statistics import median

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from regtrail.functions.codes import CODE_LEVELS
from regtrail.operators.skew import spread_join
from regtrail.operators.snapshots import Snapshots, presence
from regtrail.schemas import PAIR
from regtrail.storage.scratch import materialize

# Prediction horizon, in published snapshots.
HORIZON_SNAPSHOTS = 2
# Age, in snapshots since first seen, at which a pair is considered mature.
MATURE_AGE = 4
# Prior strength, in closures: with this much data, an age or code weighs as much as its prior.
PRIOR_CLOSURES = 6.0
# A month whose closure rate exceeds this multiple of the median is treated as a faulty dump.
OUTLIER_RATIO = 2.0


def predict_closure_risk(snapshots: Snapshots) -> DataFrame:
    """Return ``cnpj, cnae, risk``: the probability a current pair is absent two snapshots later."""
    return _with_risk(presence(snapshots), len(snapshots.months)).select(*PAIR, "risk")


def backtest_closure_risk(snapshots: Snapshots) -> DataFrame:
    """Return the risk predicted as of two snapshots ago with the actual outcome, ``has_left``.

    The last two snapshots are held out from training.
    """
    num_train_months = max(len(snapshots.months) - HORIZON_SNAPSHOTS, 0)
    pairs = presence(snapshots).select(
        *PAIR,
        F.substring("presence", 1, num_train_months).alias("presence"),
        F.col("presence").endswith("0").alias("has_left"),
    )
    return _with_risk(pairs, num_train_months).select(*PAIR, "risk", "has_left")


def _with_risk(pairs: DataFrame, num_months: int) -> DataFrame:
    if num_months <= HORIZON_SNAPSHOTS:
        return pairs.withColumn("risk", F.lit(0.0)).limit(0)
    pairs = materialize(pairs)
    outcomes = materialize(_aggregate_outcomes(pairs, num_months))
    sums = [F.sum(name).alias(name) for name in ("pairs", "leavers")]
    valid_origins, age_rates = _estimate_closure_rates_by_age(
        outcomes.groupBy("origin", "age").agg(*sums).collect()
    )
    age_rate = F.get(F.lit(age_rates), "age")

    factors = (
        outcomes.filter(F.col("origin").isin(valid_origins))
        .groupBy("cnae")
        .agg(
            F.sum("leavers").alias("seen"),
            F.sum(F.col("pairs") * age_rate).alias("expected"),
        )
    )
    factor = F.lit(1.0)
    for level in ("division", "group", "subclass"):
        by_prefix = Window.partitionBy(F.substring("cnae", 1, CODE_LEVELS[level]))
        observed = F.sum("seen").over(by_prefix)
        expected = F.sum("expected").over(by_prefix)
        factor = (observed + PRIOR_CLOSURES * factor) / (expected + PRIOR_CLOSURES)

    factors = factors.select("cnae", factor.alias("factor"))
    return (
        spread_join(
            pairs.filter(F.col("presence").endswith("1")),
            factors,
            ["cnae"],
            "cnpj",
            "left",
        )
        .withColumn("age", _age_in_snapshots(F.lit(num_months - 1)))
        .withColumn("risk", 1 - F.pow(1 - age_rate, F.coalesce("factor", F.lit(1.0))))
    )


def _age_in_snapshots(ordinal: Column) -> Column:
    """Return a pair's age, capped at ``MATURE_AGE``. Pairs in the first snapshot count as mature."""
    first_seen = F.instr("presence", "1") - 1
    return F.least(F.when(first_seen > 0, ordinal - first_seen), F.lit(MATURE_AGE))


def _aggregate_outcomes(pairs: DataFrame, num_months: int) -> DataFrame:
    """Count ``pairs`` present and their closures (``leavers``) by ``origin`` month, age and code."""
    origin = F.col("origin")
    is_closed = F.substring("presence", origin + 1 + HORIZON_SNAPSHOTS, 1) == "0"
    return (
        pairs.withColumn(
            "origin",
            F.explode(F.sequence(F.lit(0), F.lit(num_months - HORIZON_SNAPSHOTS - 1))),
        )
        .filter(F.substring("presence", origin + 1, 1) == "1")
        .groupBy(origin, _age_in_snapshots(origin).alias("age"), "cnae")
        .agg(F.count("*").alias("pairs"), F.count_if(is_closed).alias("leavers"))
    )


def _estimate_closure_rates_by_age(totals: list[Row]) -> tuple[list[int], list[float]]:
    """Return non-outlier origins and closure rates by age, given totals per origin and age."""

    def estimate_rate(
        rows: list[Row], prior: float = 0.5, prior_weight: float = 1.0
    ) -> float:
        closure_count = sum(row.leavers for row in rows)
        pair_count = sum(row.pairs for row in rows)
        return (closure_count + prior_weight * prior) / (pair_count + prior_weight)

    origin_rates = {
        origin: estimate_rate([row for row in totals if row.origin == origin])
        for origin, *_ in totals
    }
    median_rate = median(origin_rates.values() or [0.0])
    valid_origins = [
        origin
        for origin, rate in origin_rates.items()
        if rate <= OUTLIER_RATIO * median_rate
    ]
    valid_rows = [row for row in totals if row.origin in valid_origins]
    overall_rate = estimate_rate(valid_rows)
    return valid_origins, [
        estimate_rate(
            [row for row in valid_rows if row.age == age],
            overall_rate,
            PRIOR_CLOSURES / overall_rate,
        )
        for age in range(MATURE_AGE + 1)
    ]
