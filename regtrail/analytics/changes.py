"""Change analysis across consecutive published snapshots of the registry."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regtrail.functions.codes import clean_primary_code, collect_codes, division_of
from regtrail.functions.text import normalize_label
from regtrail.operators.graph import page_rank
from regtrail.operators.records import filter_records_with_valid_key
from regtrail.operators.snapshots import (
    Snapshots,
    build_change_events,
    collect_distinct_months,
    explode_runs,
    presence,
    build_scd2_versions,
)
from regtrail.schemas import PAIR

# A snapshot missing more than this fraction of the expected keys is probably missing a shard.
SUSPECT_MISSING_RATIO = 0.02
_GAP_PATTERN = "10+1"


def detect_key_changes(snapshots: Snapshots) -> DataFrame:
    """Return ``cnpj, snapshot_month, change_type, gained, lost`` for each change to a key's codes.

    The type is ``appeared`` if the key had no codes before, ``vanished`` if it has none now.
    """
    changes = _count_changes_by_key(snapshots, *_code_change_aggregates()).filter(
        F.col("ordinal") > 0
    )
    month = snapshots.month_at("ordinal").alias("snapshot_month")
    return changes.select("cnpj", month, "change_type", "gained", "lost")


def _code_change_aggregates() -> list[Column]:
    return [
        collect_codes(F.when(F.col("step") > 0, F.col("cnae"))).alias("gained"),
        collect_codes(F.when(F.col("step") < 0, F.col("cnae"))).alias("lost"),
    ]


def _count_changes_by_key(snapshots: Snapshots, *extra_aggs: Column) -> DataFrame:
    """Count pairs ``added``, ``removed`` and ``held`` afterwards, per key and changed month."""
    net_change = F.col("added") - F.col("removed")
    change_type = (
        F.when(F.col("held") == net_change, "appeared")
        .when(F.col("held") == 0, "vanished")
        .otherwise("changed")
    )
    return (
        build_change_events(snapshots)
        .groupBy("cnpj", "ordinal")
        .agg(
            F.count_if(F.col("step") > 0).alias("added"),
            F.count_if(F.col("step") < 0).alias("removed"),
            *extra_aggs,
        )
        .withColumn(
            "held",
            F.sum(net_change).over(Window.partitionBy("cnpj").orderBy("ordinal")),
        )
        .withColumn("change_type", change_type)
    )


def compute_monthly_churn(snapshots: Snapshots) -> DataFrame:
    """Compute totals and churn counts of pairs and keys for each month after the first."""
    deltas = (
        _count_changes_by_key(snapshots)
        .groupBy(F.col("ordinal").alias("changed_at"))
        .agg(
            F.sum("added").alias("pairs_added"),
            F.sum("removed").alias("pairs_removed"),
            F.count_if(F.col("change_type") == "appeared").alias("keys_new"),
            F.count_if(F.col("change_type") == "vanished").alias("keys_gone"),
            F.count_if(F.col("change_type") == "changed").alias("keys_changed"),
        )
    )
    # Totals are cumulative sums of the deltas, which have only one row per month at this point.
    affected_ordinals = F.sequence("changed_at", F.lit(len(snapshots.months) - 1))
    is_change_month = F.col("changed_at") == F.col("ordinal")
    metrics = (
        deltas.withColumn("ordinal", F.explode(affected_ordinals))
        .groupBy("ordinal")
        .agg(
            F.sum(F.col("pairs_added") - F.col("pairs_removed")).alias("pair_count"),
            F.sum(F.col("keys_new") - F.col("keys_gone")).alias("key_count"),
            *(
                F.sum(F.when(is_change_month, F.col(name))).alias(name)
                for name in deltas.columns[1:]
            ),
        )
    )
    months = snapshots.sequence().filter(F.col("ordinal") > 0)
    return months.join(metrics, "ordinal", "left").drop("ordinal").fillna(0)


def incomplete_snapshots(
    snapshots: Snapshots, max_missing_ratio: float = SUSPECT_MISSING_RATIO
) -> DataFrame:
    """Count keys missing from each interior snapshot but present in both adjacent snapshots."""

    def is_present(offset: int) -> Column:
        return F.substring("presence", F.col("ordinal") + 1 + offset, 1) == "1"

    counts = (
        _explode_presence(presence(snapshots, ["cnpj"]).groupBy("presence").count())
        .filter(is_present(-1) & is_present(1))
        .groupBy("ordinal")
        .agg(
            F.sum("count").alias("expected_keys"),
            F.sum(F.when(~is_present(0), F.col("count"))).alias("missing_keys"),
        )
    )
    interior_months = snapshots.sequence().filter(
        F.col("ordinal").between(1, len(snapshots.months) - 2)
    )
    missing_ratio = F.coalesce(
        F.try_divide("missing_keys", "expected_keys"), F.lit(0.0)
    )
    return (
        interior_months.join(counts, "ordinal", "left")
        .fillna(0)
        .select("snapshot_month", "expected_keys", "missing_keys")
        .withColumns(
            {
                "missing_share": missing_ratio,
                "suspect": missing_ratio > max_missing_ratio,
            }
        )
    )


def compare_with_open_table(snapshots: Snapshots, open_table: DataFrame) -> DataFrame:
    """Reconcile the open table against each snapshot, counting missing and extra pairs."""
    combined = snapshots.rows.unionByName(
        open_table.select(PAIR), allowMissingColumns=True
    )
    in_open_table = F.bool_or(F.col("snapshot_month").isNull()).alias("is_open")
    patterns = presence(Snapshots(combined, snapshots.months), PAIR, in_open_table)
    in_snapshot = F.col("mark") == "1"
    is_open = F.col("is_open")
    conditions = {
        "snapshot_rows": in_snapshot,
        "open_rows": is_open,
        "missing_pairs": in_snapshot & ~is_open,
        "extra_pairs": is_open & ~in_snapshot,
    }
    totals = [
        F.sum(F.col("count") * c.cast("int")).alias(name)
        for name, c in conditions.items()
    ]
    return (
        _explode_presence(patterns.groupBy("presence", "is_open").count())
        .groupBy(snapshots.month_at("ordinal").alias("snapshot_month"))
        .agg(*totals)
        .withColumn("counts_match", F.col("snapshot_rows") == F.col("open_rows"))
        .withColumn("pairs_match", F.col("missing_pairs") + F.col("extra_pairs") == 0)
    )


def _explode_presence(patterns: DataFrame) -> DataFrame:
    return patterns.select(
        "*", F.posexplode(F.split("presence", "")).alias("ordinal", "mark")
    )


def find_presence_gaps(snapshots: Snapshots) -> DataFrame:
    """Return one row per gap in which a pair was absent before reappearing.

    ``key_absent`` distinguishes missing source data, where the whole establishment was absent for
    the entire gap, from a code that was removed and later re-added.
    """
    has_gap = F.col("presence").rlike(_GAP_PATTERN)
    keys_with_gaps = (
        presence(snapshots, ["cnpj"]).filter(has_gap).toDF("cnpj", "key_presence")
    )
    gap_start = F.col("last") + 2
    gap_length = F.instr(F.substr("presence", gap_start), "1") - 1
    key_absent = ~F.substring(
        "key_presence", gap_start, F.col("missed_snapshots")
    ).contains("1")
    return (
        explode_runs(presence(snapshots).filter(has_gap))
        .withColumn("missed_snapshots", gap_length)
        .filter(F.col("missed_snapshots") > 0)
        .join(keys_with_gaps, "cnpj", "left")
        .select(
            *PAIR,
            snapshots.month_at("last").alias("last_seen_month"),
            snapshots.month_at(F.col("last") + F.col("missed_snapshots") + 1).alias(
                "back_month"
            ),
            "missed_snapshots",
            F.coalesce(key_absent, F.lit(False)).alias("key_absent"),
        )
    )


def build_code_set_history(snapshots: Snapshots) -> DataFrame:
    """Build numbered SCD Type 2 versions of each key's code set, ``cnaes``."""
    code_sets = snapshots.rows.groupBy("cnpj", "snapshot_month").agg(
        collect_codes().alias("cnaes")
    )
    return build_scd2_versions(
        Snapshots(code_sets, snapshots.months), "cnpj", ["cnaes"]
    )


def build_attribute_intervals(records: DataFrame) -> DataFrame:
    """Build SCD Type 2 intervals of each key's ``status``, ``uf`` and ``primary_cnae``.

    Conflicting records for a key within a dump resolve to the maximum, so reruns are deterministic.
    """
    attributes = {
        "status": normalize_label("situacao_cadastral"),
        "uf": normalize_label("uf"),
        "primary_cnae": clean_primary_code("cnae_fiscal_principal"),
    }
    attribute_struct = F.struct(
        *(value.alias(name) for name, value in attributes.items())
    )
    deduplicated = (
        filter_records_with_valid_key(records)
        .groupBy("cnpj", F.col("dump_month").alias("snapshot_month"))
        .agg(F.max(attribute_struct).alias("state"))
        .select("cnpj", "snapshot_month", "state.*")
    )
    snapshots = Snapshots(deduplicated, collect_distinct_months(records, "dump_month"))
    return build_scd2_versions(snapshots, "cnpj", list(attributes)).drop("version_no")


def estimate_survival_by_division(snapshots: Snapshots) -> DataFrame:
    """Estimate Kaplan-Meier survival of newly added codes by division, measured in snapshots."""
    by_length = Window.partitionBy("division").orderBy("run_length")
    longer_runs = F.zeroifnull(
        F.sum("runs").over(by_length.rowsBetween(1, Window.unboundedFollowing))
    )
    return (
        explode_runs(presence(snapshots))
        .filter(F.col("first") > 0)
        .groupBy(
            division_of("cnae").alias("division"),
            (F.col("last") - F.col("first") + 1).alias("run_length"),
        )
        .agg(
            F.count("*").alias("runs"),
            F.count_if(F.col("last") < len(snapshots.months) - 1).alias("ended"),
        )
        .select(
            "division",
            "run_length",
            (F.col("ended") + longer_runs).alias("at_risk"),
            "ended",
        )
        .filter(F.col("ended") > 0)
        .withColumn(
            "survival", F.product(1 - F.col("ended") / F.col("at_risk")).over(by_length)
        )
    )


def count_code_transitions(snapshots: Snapshots) -> DataFrame:
    """Count, per code pair, how often a key lost one and gained the other in the same snapshot."""
    # Only changes with both lost and gained codes yield rows, one for each transition to count.
    by_source_code = Window.partitionBy("from_cnae")
    return (
        build_change_events(snapshots)
        .filter(F.col("ordinal") > 0)
        .groupBy("cnpj", "ordinal")
        .agg(*_code_change_aggregates())
        .withColumn("from_cnae", F.explode("lost"))
        .withColumn("to_cnae", F.explode("gained"))
        .groupBy("from_cnae", "to_cnae")
        .agg(
            F.count("*").alias("switches"),
            F.count_distinct("cnpj").alias("establishment_count"),
        )
        .withColumn(
            "switch_share", F.col("switches") / F.sum("switches").over(by_source_code)
        )
    )


def compute_transition_pagerank(snapshots: Snapshots) -> DataFrame:
    """Return ``cnae, score``: each code's PageRank in the :func:`count_code_transitions` graph."""
    nodes = snapshots.rows.select(F.col("cnae").alias("node")).distinct()
    edges = count_code_transitions(snapshots).select(
        "from_cnae", "to_cnae", "switch_share"
    )
    return page_rank(nodes, edges.toDF("node", "target", "share")).toDF("cnae", "score")
