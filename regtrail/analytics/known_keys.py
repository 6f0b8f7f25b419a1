"""A persisted Bloom filter of all known keys, used to skip history reads for unknown keys.

The filter is a table of 64-bit words, and each key sets its bits within one word. It is built by
an aggregation and probed by a join, so it never has to fit on a single machine.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regtrail.errors import MissingDataError
from regtrail.storage.versions import Version

BLOOM_FILTER_NAME = "known_keys"
# 16 bits per key and six hashes give a false positive rate of about 0.4%.
KEYS_PER_WORD = 4
NUM_HASHES = 6


def write_bloom_filter(known_keys: DataFrame, root: str) -> None:
    """Build a Bloom filter on ``cnpj`` (duplicates allowed), overwriting the filter at ``root``."""
    (num_keys,) = known_keys.agg(F.approx_count_distinct("cnpj")).first()
    num_words = num_keys // KEYS_PER_WORD + 1
    bloom_filter = known_keys.groupBy(_word_index(num_words).alias("word_no")).agg(
        F.bit_or(_bit_mask()).alias("word")
    )
    version = Version.latest(known_keys.sparkSession, root).without(BLOOM_FILTER_NAME)
    version.with_rows(BLOOM_FILTER_NAME, bloom_filter).with_notes(
        words=num_words
    ).publish()


def probe_bloom_filter(keys: DataFrame, root: str) -> DataFrame:
    """Return ``cnpj, maybe_known`` from the filter alone: rare false positives, no false negatives."""
    version = Version.latest(keys.sparkSession, root)
    if BLOOM_FILTER_NAME not in version.tables:
        raise MissingDataError(f"there is no key filter at {root}")
    all_bits_set = F.zeroifnull("word").bitwiseAND(F.col("bits")) == F.col("bits")
    return (
        keys.withColumns(
            {"word_no": _word_index(version.notes["words"]), "bits": _bit_mask()}
        )
        .join(
            version.read(BLOOM_FILTER_NAME, "word_no bigint, word bigint"),
            "word_no",
            "left",
        )
        .select("cnpj", all_bits_set.alias("maybe_known"))
    )


def _word_index(num_words: int) -> Column:
    return F.pmod(F.xxhash64("cnpj"), F.lit(num_words))


def _bit_mask() -> Column:
    digest = F.xxhash64(F.lit("bits"), "cnpj")
    one = F.lit(1).cast("long")
    positions = (
        F.shiftright(digest, 6 * i).bitwiseAND(63).cast("int")
        for i in range(NUM_HASHES)
    )
    bits = (F.call_function("shiftleft", one, position) for position in positions)
    return reduce(lambda a, b: a.bitwiseOR(b), bits)
