"""Find each establishment's nearest neighbour in another company by code set similarity.

Code sets are deduplicated, then candidates are generated by prefix filtering: with codes sorted by
ascending frequency, the two rarest codes shared by two similar sets fall in the prefix of both.
Each set is bucketed by every code pair in its prefix, and only sets sharing a bucket can be
similar. No qualifying match is missed, and the most frequent codes produce very few buckets.

Large buckets are split into blocks. Each task compares two blocks by matrix multiplication and
keeps only the best match per set, so candidate pairs are never emitted as rows.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regtrail.functions.keys import COMPANY_WIDTH, KEY_WIDTH
from regtrail.operators.lookups import collect_codes_per_key
from regtrail.operators.skew import spread_join
from regtrail.storage.scratch import materialize

# Together, these thresholds guarantee that similar sets share at least two codes.
MIN_CODES = 3
MIN_SIMILARITY = 0.5
SETS_PER_BLOCK = 1024

_COMPANY_KEY_DIVISOR = 10 ** (KEY_WIDTH - COMPANY_WIDTH)
_MATCH_TYPE = pa.struct(
    {"low": pa.int64(), "similarity": pa.float64(), "peer": pa.int64()}
)


def find_peers(pairs: DataFrame, block_sets: int = SETS_PER_BLOCK) -> DataFrame:
    """Return ``cnpj, peer_cnpj, similarity`` for keys with three or more codes; nulls if unmatched.

    The peer is the one whose code set has the highest Jaccard similarity, which must be at least 0.5.
    """
    codes_per_key = collect_codes_per_key(pairs).filter(F.size("cnaes") >= MIN_CODES)
    establishments = materialize(
        codes_per_key.select(F.col("cnpj").cast("long").alias("key"), "cnaes")
    )
    # If any key with this code set is outside a given company, then the min or max key is too.
    code_sets = materialize(
        establishments.groupBy("cnaes").agg(
            F.min("key").alias("low"), F.max("key").alias("high")
        )
    )
    matched = code_sets.join(
        _find_nearest_sets(
            _build_candidate_blocks(_build_bucket_entries(code_sets), block_sets)
        ),
        "low",
        "left",
    )
    exact_match = _first_key_outside_company(F.col("key"), F.col("low"), F.col("high"))
    return spread_join(establishments, materialize(matched), ["cnaes"], "key").select(
        _format_key(F.col("key")).alias("cnpj"),
        _format_key(F.coalesce(exact_match, "peer")).alias("peer_cnpj"),
        F.when(exact_match.isNotNull(), 1.0)
        .otherwise(F.col("similarity"))
        .alias("similarity"),
    )


def _build_bucket_entries(code_sets: DataFrame) -> DataFrame:
    """Return ``low, high, size`` per set and ``bucket``, with the more frequent codes in ``rest``."""
    exploded = code_sets.select("low", "high", F.explode("cnaes").alias("cnae"))
    code_counts = materialize(exploded.groupBy("cnae").count())
    codes_by_frequency = F.sort_array(F.collect_list(F.struct("count", "cnae")))[
        "cnae"
    ].cast("array<int>")
    grouped = spread_join(exploded, code_counts, ["cnae"], "low").groupBy("low", "high")
    size, codes = F.size("codes"), F.col("codes")
    prefix_length = (size - F.ceil(size * MIN_SIMILARITY) + 2).cast("int")
    bucket_key = F.shiftleft(F.col("first_code").cast("long"), 32) + F.get(
        codes, "second"
    )
    return (
        materialize(grouped.agg(codes_by_frequency.alias("codes")))
        .withColumn("second", F.explode(F.sequence(F.lit(1), prefix_length - 1)))
        .withColumn("first_code", F.explode(F.slice(codes, 1, F.col("second"))))
        .select(
            bucket_key.alias("bucket"),
            "low",
            "high",
            size.alias("size"),
            F.slice(codes, F.col("second") + 2, size).alias("rest"),
        )
    )


def _build_candidate_blocks(entries: DataFrame, block_sets: int) -> DataFrame:
    """Return ``bucket, block, sets`` for buckets that span more than one company."""
    shared_buckets = (
        entries.groupBy("bucket")
        .agg(
            F.ceil(F.count("*") / block_sets).alias("blocks"),
            (_company_id(F.min("low")) != _company_id(F.max("high"))).alias(
                "is_shared"
            ),
        )
        .filter("is_shared")
    )
    return materialize(
        spread_join(entries, materialize(shared_buckets), ["bucket"], "low")
        .groupBy("bucket", F.pmod(F.xxhash64("low"), "blocks").alias("block"))
        .agg(F.collect_list(F.struct("low", "high", "size", "rest")).alias("sets"))
    )


def _find_nearest_sets(blocks: DataFrame) -> DataFrame:
    """Return ``low, similarity, peer``: each set's best match outside its minimum key's company."""

    @F.arrow_udf("array<struct<low: bigint, similarity: double, peer: bigint>>")
    def match_blocks(query_blocks: pa.Array, candidate_blocks: pa.Array) -> pa.Array:
        matches = [
            _find_best_matches(a.values, b.values)
            for a, b in zip(query_blocks, candidate_blocks)
        ]
        offsets = pa.array(np.cumsum([0, *map(len, matches)]), pa.int32())
        return pa.ListArray.from_arrays(
            offsets, pa.chunked_array(matches, _MATCH_TYPE).combine_chunks()
        )

    return (
        spread_join(
            blocks, blocks.toDF("bucket", "other_block", "others"), ["bucket"], "block"
        )
        .select(F.inline(match_blocks("sets", "others")))
        .groupBy("low")
        .agg(F.max(F.struct("similarity", "peer")).alias("best"))
        .select("low", "best.*")
    )


def _find_best_matches(
    queries: pa.StructArray, candidates: pa.StructArray
) -> pa.StructArray:
    """Find each query set's best match, using the bucket's two codes plus the ``rest`` overlap.

    This overlap is exact in the bucket of the two rarest shared codes and an undercount elsewhere.
    """
    min_keys, max_keys, sizes, suffixes = pa.concat_arrays(
        [queries, candidates]
    ).flatten()
    min_keys = min_keys.to_numpy()
    max_keys = max_keys.to_numpy()
    sizes = sizes.to_numpy()
    codes, code_indices = np.unique(suffixes.flatten().to_numpy(), return_inverse=True)
    multi_hot = np.zeros((len(min_keys), len(codes)), np.float32)
    multi_hot[suffixes.value_parent_indices().to_numpy(), code_indices] = 1

    left = slice(len(queries))
    right = slice(len(queries), None)
    overlap = (multi_hot[left] @ multi_hot[right].T).astype(np.int32) + 2
    company = min_keys[left, None] // _COMPANY_KEY_DIVISOR
    peers = np.where(
        min_keys[right] // _COMPANY_KEY_DIVISOR != company,
        min_keys[right],
        max_keys[right],
    )
    jaccard = (
        overlap
        / (sizes[left, None] + sizes[right] - overlap)
        * (peers // _COMPANY_KEY_DIVISOR != company)
    )
    max_jaccard = jaccard.max(axis=1)
    match_arrays = (
        min_keys[left],
        max_jaccard,
        np.where(jaccard == max_jaccard[:, None], peers, -1).max(axis=1),
    )
    return pa.StructArray.from_arrays(
        [v[max_jaccard >= MIN_SIMILARITY] for v in match_arrays], fields=_MATCH_TYPE
    )


def _company_id(key: Column) -> Column:
    return F.call_function("div", key, F.lit(_COMPANY_KEY_DIVISOR))


def _first_key_outside_company(key: Column, *candidates: Column) -> Column:
    return F.coalesce(
        *(F.when(_company_id(other) != _company_id(key), other) for other in candidates)
    )


def _format_key(key: Column) -> Column:
    return F.lpad(key.cast("string"), KEY_WIDTH, "0")
