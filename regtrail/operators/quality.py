"""Data quality reports on the records and codes that cleaning silently drops, pads or merges."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regtrail.functions.codes import CODE_WIDTH, clean_secondary_codes, collect_codes
from regtrail.functions.keys import key_parts_valid
from regtrail.functions.months import month_of
from regtrail.functions.text import digits_only
from regtrail.operators.records import (
    select_key_and_code_fields,
    filter_records_with_valid_key,
    record_codes,
    extract_pairs,
)
from regtrail.operators.skew import spread_join
from regtrail.operators.snapshots import collect_distinct_months
from regtrail.schemas import CODE_FIELDS, KEY_FIELDS, PAIR, REGISTRY_FIELDS
from regtrail.storage.scratch import materialize

SHARD_KEY = ["dump_month", "shard_name"]


def find_rejected_records(records: DataFrame) -> DataFrame:
    """Return the key and code fields of records that yield no valid pair, with the ``reason``."""
    reason = (
        F.when(F.concat(*KEY_FIELDS).isNull(), "null_key_part")
        .when(~key_parts_valid(*KEY_FIELDS), "long_key_part")
        .otherwise("no_valid_code")
    )
    return (
        select_key_and_code_fields(records, *SHARD_KEY)
        .filter(_is_rejected())
        .withColumn("reason", reason)
    )


def _is_rejected() -> Column:
    # Fast path: only parse the code list for the few records whose primary code fails this regex.
    has_valid_primary = F.col(CODE_FIELDS[0]).rlike(r"\A(?!0{7})[0-9]{7}\z")
    has_pair = key_parts_valid(*KEY_FIELDS) & (
        has_valid_primary | (F.size(record_codes()) > 0)
    )
    return ~has_pair.eqNullSafe(True)


def count_irregular_codes(records: DataFrame) -> DataFrame:
    """Count occurrences of each overlong, all-zero or short code value, per dump and field."""
    primary, secondary = CODE_FIELDS
    codes = F.concat_ws(
        ",",
        F.coalesce(digits_only(primary), F.lit("")),
        clean_secondary_codes(secondary),
    )
    digits = F.col("digits")
    length = F.octet_length("digits")
    outcome = (
        F.when(length > CODE_WIDTH, "too_long")
        .when(F.replace(digits, F.lit("0")) == "", "zero")
        .when(length < CODE_WIDTH, "padded")
    )
    source_field = F.when(F.col("place") == 0, "primary").otherwise("secondary")
    return (
        records.select(
            "dump_month", F.posexplode(F.split(codes, ",")).alias("place", "digits")
        )
        .filter((length > 0) & outcome.isNotNull())
        .groupBy(
            "dump_month",
            source_field.alias("source_field"),
            digits,
            outcome.alias("outcome"),
        )
        .agg(F.count("*").alias("occurrences"))
    )


def compute_shard_stats(records: DataFrame) -> DataFrame:
    """Count each shard's total, duplicate and rejected records, and its distinct keys and pairs."""
    # After deduplication, a window partition has at most one row per shard of the month.
    shards_per_pair = F.count("*").over(Window.partitionBy("dump_month", *PAIR))
    pair_counts = (
        extract_pairs(records, *SHARD_KEY)
        .distinct()
        .withColumn("shared", shards_per_pair > 1)
        .groupBy(SHARD_KEY)
        .agg(
            F.count_distinct("cnpj").alias("key_count"),
            F.count("*").alias("pair_count"),
            F.count_if("shared").alias("shared_pairs"),
        )
    )
    return _count_shard_records(records).join(pair_counts, SHARD_KEY, "left").fillna(0)


def _count_shard_records(records: DataFrame) -> DataFrame:
    """Count total, duplicate and rejected records per shard.

    Only the few records with matching hashes are shuffled in full to compare their fields.
    """
    hashed = records.withColumn("digest", F.xxhash64(*REGISTRY_FIELDS))
    key = [*SHARD_KEY, "digest"]
    rejected_count = F.count_if(_is_rejected()).alias("rejected")
    hash_counts = materialize(
        hashed.groupBy(key).agg(F.count("*").alias("count"), rejected_count)
    )
    duplicate_hashes = materialize(hash_counts.filter(F.col("count") > 1).select(key))
    duplicate_counts = (
        hashed.withColumn("origin", F.spark_partition_id())
        .transform(spread_join, duplicate_hashes, key, "origin", "left_semi")
        .groupBy(*SHARD_KEY, *REGISTRY_FIELDS)
        .count()
        .groupBy(SHARD_KEY)
        .agg(F.sum(F.col("count") - 1).alias("repeated_records"))
    )
    totals = hash_counts.groupBy(SHARD_KEY).agg(
        F.sum("count").alias("records"), F.sum("rejected").alias("rejected_records")
    )
    counts = totals.join(duplicate_counts, SHARD_KEY, "left")
    return counts.select(*SHARD_KEY, "records", "repeated_records", "rejected_records")


def classify_shard_arrivals(records: DataFrame) -> DataFrame:
    """Classify each shard as on time, late or missing for every month since it first appeared.

    A shard is late if it landed after its dump month, and missing if it never landed.
    """
    landed_shards = records.groupBy(SHARD_KEY).agg(
        F.count("*").alias("records"), F.to_date(F.max("landed_at")).alias("landed_on")
    )
    months = F.lit(collect_distinct_months(records, "dump_month")).cast("array<string>")
    expected_shards = (
        landed_shards.groupBy("shard_name")
        .agg(F.min("dump_month").alias("since"))
        .withColumn("dump_month", F.explode(months))
        .filter(F.col("dump_month") >= F.col("since"))
    )
    arrival = (
        F.when(F.col("records").isNull(), "missing")
        .when(month_of("landed_on") > F.col("dump_month"), "late")
        .otherwise("on_time")
    )
    return expected_shards.join(landed_shards, SHARD_KEY, "left").select(
        *SHARD_KEY,
        arrival.alias("arrival"),
        "landed_on",
        F.zeroifnull("records").alias("records")
    )


def find_conflicting_keys(records: DataFrame) -> DataFrame:
    """Return keys whose records have conflicting codes within a dump, and the codes that differ."""
    key = ["dump_month", "cnpj"]
    keyed = filter_records_with_valid_key(
        select_key_and_code_fields(records, "dump_month")
    )
    # Duplicate keys are rare, so find them before parsing any codes.
    duplicate_keys = materialize(
        keyed.groupBy(key).count().filter(F.col("count") > 1).select(key)
    )
    raw_variants = keyed.groupBy(*key, *CODE_FIELDS).count()
    variants = materialize(
        spread_join(raw_variants, duplicate_keys, key, CODE_FIELDS, "left_semi")
        .groupBy(*key, F.sort_array(record_codes()).alias("codes"))
        .agg(F.sum("count").alias("count"))
    )
    conflicts = (
        variants.groupBy(key)
        .agg(F.sum("count").alias("records"), F.count("*").alias("variants"))
        .filter(F.col("variants") > 1)
    )
    disputed_code = F.when(F.col("count") < F.col("variants"), F.col("cnae"))
    return (
        spread_join(variants.drop("count"), conflicts, key, "codes")
        .select(*conflicts.columns, F.explode("codes").alias("cnae"))
        .groupBy(*conflicts.columns, "cnae")
        .count()
        .groupBy(conflicts.columns)
        .agg(
            collect_codes().alias("cnaes"),
            collect_codes(disputed_code).alias("disputed_cnaes"),
        )
    )
