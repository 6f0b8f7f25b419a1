"""Record linkage between establishments removed from the registry and their successor keys.

Comparing all pairs in a town or building would be quadratic. Instead, each establishment gets
several *blocking keys*, ranging from its full name and address to a single name token plus its
town. New establishments that share a blocking key and first month form a block of candidates, and
each removed establishment is scored by edit distance against all candidates in its blocks. An
oversized block, such as a shopping centre's, is hashed into chunks. Its removed establishments are
replicated to every chunk and keep the best candidate from each, which mitigates skew without losing
links. A link is kept only if it is the best for both sides.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regtrail.functions.text import digits_only, empty_to_null
from regtrail.operators.records import filter_records_with_valid_key
from regtrail.operators.skew import spread_join
from regtrail.operators.snapshots import Snapshots, collect_distinct_months
from regtrail.storage.scratch import materialize, scratch_table

# Portuguese letters with diacritics, their ASCII equivalents, and legal-form stop words.
ACCENTED = "ÁÀÂÃÄÉÈÊËÍÌÎÏÓÒÔÕÖÚÙÛÜÇÑ"
UNACCENTED = "AAAAAEEEEIIIIOOOOOUUUUCN"
LEGAL_FORMS = ("CIA", "EIRELI", "EPP", "LTDA", "ME", "MEI", "SA")

# Weight of name similarity in the score. The same name elsewhere in town matches (a relocation),
# while an unrelated name at the same address does not (a new tenant).
NAME_WEIGHT = 0.7
# Default similarity when a name is missing; a match then requires a nearly identical address.
MISSING_NAME_SIMILARITY = 0.6
MIN_SCORE = 0.7
# A block with more distinct candidates than this is split into chunks of about this size.
BLOCK_SIZE = 64


def link_successors(
    records: DataFrame,
    within_snapshots: int = 2,
    min_score: float = MIN_SCORE,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return one row per removed ``cnpj`` with a likely ``successor_cnpj``. Links are one-to-one.

    The successor must first appear within ``within_snapshots`` dumps after the last dump containing
    the old key. Ties are broken by earliest month, then by lowest key.
    ``block_size`` affects performance only, not the result.
    """
    dumps = Snapshots(records, collect_distinct_months(records, "dump_month"))
    latest_ordinal = len(dumps.months) - 1
    lifespans = materialize(
        _compute_key_lifespans(dumps).filter(
            (F.col("first") > 0) | (F.col("last") < latest_ordinal)
        )
    )
    next_ordinals = F.sequence(F.col("last") + 1, F.col("last") + within_snapshots)
    removed = _explode_blocking_keys(
        lifespans.filter(F.col("last") < latest_ordinal), "at_end", "last"
    )
    removed = removed.withColumn("first", F.explode(next_ordinals))
    # Candidates with the same name and address score equally, so deduplicate to the lowest key.
    candidates = (
        _explode_blocking_keys(
            lifespans.filter(F.col("first") > 0), "at_start", "first"
        )
        .groupBy("match_key", "first", "name", "address")
        .agg(F.min("cnpj").alias("cnpj"))
    )
    joined_chunks = _join_candidate_chunks(removed, materialize(candidates), block_size)
    name_similarity, address_similarity = _name_and_address_similarities(
        F.col("newcomer")
    )
    links = _with_best_candidate(joined_chunks, min_score).select(
        "cnpj",
        F.col("newcomer.cnpj").alias("successor_cnpj"),
        dumps.month_at("last").alias("last_seen_month"),
        dumps.month_at("first").alias("successor_first_month"),
        name_similarity.alias("name_similarity"),
        address_similarity.alias("address_similarity"),
        _match_score(name_similarity, address_similarity).alias("score"),
    )
    return _select_best_links(
        _select_best_links(links.filter(F.col("score") >= min_score), "cnpj"),
        "successor_cnpj",
    )


def _explode_blocking_keys(
    lifespans: DataFrame, details_column: str, ordinal_column: str
) -> DataFrame:
    blocking_key = F.explode(_blocking_keys(details_column)).alias("match_key")
    return lifespans.select(
        "cnpj",
        ordinal_column,
        f"{details_column}.name",
        f"{details_column}.address",
        blocking_key,
    )


def _join_candidate_chunks(
    removed: DataFrame, candidates: DataFrame, block_size: int
) -> DataFrame:
    """Join each ``removed`` row to every candidate chunk of its block, added as ``newcomers``."""
    block_columns = ["match_key", "first"]
    oversized_blocks = materialize(
        candidates.groupBy(*block_columns).count().filter(F.col("count") > block_size)
    )
    chunk_count = F.coalesce(F.ceil(F.col("count") / block_size), F.lit(1))
    chunks = (
        spread_join(candidates, oversized_blocks, block_columns, "cnpj", "left")
        .groupBy(*block_columns, F.pmod(F.xxhash64("cnpj"), chunk_count).alias("chunk"))
        .agg(F.collect_list(F.struct("cnpj", "name", "address")).alias("newcomers"))
    )
    # The explode can have a large fan-out, so repartition even if the input would fit one task.
    num_partitions = int(removed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    replicated = (
        spread_join(removed, oversized_blocks, block_columns, "cnpj", "left")
        .repartition(num_partitions, "cnpj")
        .select(
            *removed.columns,
            F.explode(F.sequence(F.lit(0), chunk_count - 1)).alias("chunk"),
        )
    )
    return spread_join(
        replicated, materialize(chunks), [*block_columns, "chunk"], "cnpj"
    )


def _with_best_candidate(joined_chunks: DataFrame, min_score: float) -> DataFrame:
    """Add the best candidate as ``newcomer``, dropping rows where none can reach ``min_score``."""

    def can_reach_min_score(candidate: Column) -> Column:
        name_similarity, _ = _name_and_address_similarities(candidate)
        return _match_score(name_similarity, address=F.lit(1.0)) >= min_score

    def with_sort_key(candidate: Column) -> Column:
        # Candidates in a chunk share a month, so ties are broken by their first field, the key.
        sort_key = -_match_score(*_name_and_address_similarities(candidate))
        return F.struct(sort_key.alias("order"), candidate.alias("newcomer"))

    ranked_candidates = F.sort_array(
        F.transform(F.filter("newcomers", can_reach_min_score), with_sort_key)
    )
    # Use a generator: a plain column would be re-evaluated for each reference in a later filter.
    return joined_chunks.select("*", F.inline(F.slice(ranked_candidates, 1, 1)))


def _compute_key_lifespans(dumps: Snapshots) -> DataFrame:
    """Return each key's ``first`` and ``last`` dump ordinals and its normalized details in both."""
    details = F.struct(
        "nome_fantasia", "logradouro", "numero", "cep", "municipio", "uf"
    )
    valid_records = filter_records_with_valid_key(dumps.rows).withColumnRenamed(
        "dump_month", "snapshot_month"
    )
    observation = F.struct(dumps.ordinal().alias("ordinal"), details.alias("details"))
    bounds = valid_records.groupBy("cnpj").agg(
        F.min(observation).alias("start"), F.max(observation).alias("end")
    )
    return bounds.select(
        "cnpj",
        F.col("start.ordinal").alias("first"),
        F.col("end.ordinal").alias("last"),
        _normalize_details(F.col("start.details")).alias("at_start"),
        _normalize_details(F.col("end.details")).alias("at_end"),
    )


def _normalize_details(raw: Column) -> Column:
    name_tokens = F.array_except(
        _tokenize(raw["nome_fantasia"]), F.lit(list(LEGAL_FORMS))
    )
    street, number = (
        F.array_join(_tokenize(raw[field]), " ") for field in ("logradouro", "numero")
    )
    postcode = digits_only(raw["cep"])
    details = {
        "name": F.array_join(name_tokens, " "),
        "street": street,
        "number": number,
        "postcode": postcode,
        "town": digits_only(raw["municipio"]),
        "address": F.when(street != "", F.concat_ws(" ", street, number, postcode)),
    }
    return F.struct(
        *(empty_to_null(value).alias(field) for field, value in details.items())
    )


def _tokenize(text: Column) -> Column:
    normalized = F.translate(F.upper(text), ACCENTED, UNACCENTED)
    return F.regexp_extract_all(normalized, F.lit(r"[\p{L}\p{N}]+"), 0)


def _blocking_keys(details_column: str) -> Column:
    details = F.col(details_column)

    def build_key(*fields: str) -> Column:
        return F.concat(
            *(F.concat(F.lit(f"|{field}="), details[field]) for field in fields)
        )

    name_tokens = F.coalesce(F.split(details["name"], " "), F.array())
    field_keys = F.array(
        build_key("name", "address"),
        build_key("name", "town"),
        build_key("name"),
        build_key("address"),
        build_key("street", "number"),
        build_key("postcode", "number"),
    )
    token_keys = [
        F.transform(name_tokens, lambda token: F.concat(token, build_key("address"))),
        F.transform(name_tokens, lambda token: F.concat(token, build_key("town"))),
        F.transform(name_tokens, lambda token: F.concat(token, build_key("postcode"))),
    ]
    return F.array_distinct(F.array_compact(F.concat(field_keys, *token_keys)))


def _match_score(name: Column, address: Column) -> Column:
    return (
        NAME_WEIGHT * F.coalesce(name, F.lit(MISSING_NAME_SIMILARITY))
        + (1 - NAME_WEIGHT) * address
    )


def _name_and_address_similarities(candidate: Column) -> tuple[Column, Column]:
    """Return the name and address similarities between the current row and ``candidate``."""
    name_similarity, address_similarity = (
        _levenshtein_similarity(F.col(field), candidate[field])
        for field in ("name", "address")
    )
    return name_similarity, F.zeroifnull(address_similarity)


def _levenshtein_similarity(a: Column, b: Column) -> Column:
    return 1 - F.levenshtein(a, b) / F.greatest(F.length(a), F.length(b))


def _select_best_links(links: DataFrame, key_column: str) -> DataFrame:
    sort_key = F.struct(
        -F.col("score"), "successor_first_month", "successor_cnpj", "cnpj"
    )
    best_link = F.min_by(F.struct(*links.columns), sort_key)
    return links.groupBy(key_column).agg(best_link.alias("best")).select("best.*")
