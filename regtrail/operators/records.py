"""Extract valid (establishment, activity code) pairs from raw registry records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regtrail.functions.codes import merge_code_fields, pad_code, parse_code_list
from regtrail.functions.keys import compose_key, key_parts_valid
from regtrail.schemas import CODE_FIELDS, KEY_FIELDS, PAIR_FIELDS


def record_key() -> Column:
    """Return the record's ``cnpj``, or null if its key is invalid."""
    return compose_key(*KEY_FIELDS)


def record_codes() -> Column:
    """Return the record's distinct valid codes from both the primary and secondary fields."""
    return parse_code_list(merge_code_fields(*CODE_FIELDS))


def select_key_and_code_fields(records: DataFrame, *keep_cols: str) -> DataFrame:
    """Select ``keep_cols`` and the five key and code fields, casting those fields to strings."""
    fields = [F.col(name).cast("string") for name in PAIR_FIELDS]
    return records.select(*keep_cols, *fields)


def filter_records_with_valid_key(records: DataFrame) -> DataFrame:
    """Filter to records with a valid key and add that key as ``cnpj``."""
    return records.filter(key_parts_valid(*KEY_FIELDS)).withColumn("cnpj", record_key())


def explode_codes(records: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode records with a valid key to ``keep_cols, cnpj, code_digits``; codes are unchecked."""
    codes = F.split(merge_code_fields(*CODE_FIELDS), ",")
    return filter_records_with_valid_key(records).select(
        *keep_cols, "cnpj", F.explode(codes).alias("code_digits")
    )


def normalize_pairs(raw_pairs: DataFrame) -> DataFrame:
    """Normalize ``code_digits`` to ``cnae``, dropping overlong and all-zero codes."""
    padded = raw_pairs.withColumn("cnae", pad_code(F.col("code_digits")))
    return padded.filter(F.col("cnae").isNotNull()).drop("code_digits")


def extract_pairs(records: DataFrame, *keep_cols: str) -> DataFrame:
    """Return ``keep_cols, cnpj, cnae`` for every valid code, without deduplicating or shuffling."""
    return normalize_pairs(explode_codes(records, *keep_cols))


def extract_monthly_pairs(records: DataFrame) -> DataFrame:
    """Run :func:`extract_pairs`, keeping each record's ``dump_month`` as ``snapshot_month``."""
    return extract_pairs(records, "dump_month").withColumnRenamed(
        "dump_month", "snapshot_month"
    )


def monthly_pairs(records: DataFrame) -> DataFrame:
    """Extract the distinct ``snapshot_month, cnpj, cnae`` rows from the records."""
    return extract_monthly_pairs(records).distinct()
