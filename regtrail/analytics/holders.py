"""Establishment counts per activity code, by month, hierarchy level and state."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regtrail.functions.codes import CODE_LEVELS, CODE_WIDTH
from regtrail.functions.keys import company_of
from regtrail.functions.months import month_from_number, month_number
from regtrail.functions.text import normalize_label
from regtrail.operators.intervals import History, merge_intervals
from regtrail.operators.records import extract_pairs
from regtrail.operators.skew import find_hot_keys

# The registration status of an active establishment.
ACTIVE_STATUS = "02"


def compute_stock_and_flow(history: History) -> DataFrame:
    """Count ``holders``, ``entrants`` and ``leavers`` per code and calendar month of the history.

    Only interval endpoints are counted, and the stock is their running sum, so the cost is
    independent of interval length.
    """
    months = history.named_months() or [None]
    calendar = F.sequence(
        *(month_number(F.lit(m).cast("string")) for m in (months[0], months[-1]))
    )
    merged_intervals = merge_intervals(
        history.intervals(), reach=lambda end: month_from_number(month_number(end) + 1)
    )
    endpoints = F.array(
        month_number("valid_from_month"), month_number("valid_to_month") + 1
    )
    flow = F.struct(
        F.count_if(F.col("end") == 0).alias("entrants"),
        F.count_if(F.col("end") == 1).alias("leavers"),
    )
    flows = (
        merged_intervals.select("cnae", F.posexplode(endpoints).alias("end", "month"))
        .filter(F.col("month").isNotNull())
        .groupBy("cnae", "month")
        .agg(flow.alias("flow"))
        .groupBy("cnae")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("month", "flow"))).alias("flows")
        )
    )
    month_flow = F.try_element_at("flows", "month")
    inflow = F.zeroifnull(month_flow["entrants"])
    outflow = F.zeroifnull(month_flow["leavers"])
    return (
        flows.withColumn("month", F.explode(calendar))
        .select("cnae", "month", inflow.alias("entrants"), outflow.alias("leavers"))
        .select(
            month_from_number(F.col("month")).alias("report_month"),
            "cnae",
            F.sum(F.col("entrants") - F.col("leavers"))
            .over(Window.partitionBy("cnae").orderBy("month"))
            .alias("holders"),
            "entrants",
            "leavers",
        )
    )


def roll_up_code_hierarchy(pairs: DataFrame) -> DataFrame:
    """Count pairs, establishments and companies per snapshot and code hierarchy node.

    Exploding each pair to five levels before the distinct counts would shuffle five times the data,
    twice. Instead, each establishment or company is counted at its lowest code under a node: the
    one whose predecessor in that entity's sorted codes falls outside the node.
    """
    levels = F.create_map(*(F.lit(x) for level in CODE_LEVELS.items() for x in level))

    def count_first_occurrences(entity: str, prefix_length: Column | int) -> Column:
        return F.sum(F.when(F.col(f"{entity}_shared") < prefix_length, F.col("count")))

    return (
        _with_common_prefix_lengths(pairs)
        .groupBy("snapshot_month", "cnae", "cnpj_shared", "company_shared")
        .count()
        .select("*", F.explode(levels).alias("code_level", "digits"))
        .groupBy(
            "snapshot_month",
            "code_level",
            F.substring("cnae", 1, "digits").alias("code_prefix"),
        )
        .agg(
            count_first_occurrences("cnpj", CODE_WIDTH).alias("pair_count"),
            count_first_occurrences("cnpj", F.col("digits")).alias(
                "establishment_count"
            ),
            count_first_occurrences("company", F.col("digits")).alias("company_count"),
        )
    )


def _with_common_prefix_lengths(pairs: DataFrame) -> DataFrame:
    """Add each code's common prefix length with the previous code, per establishment and company.

    Each establishment belongs to one company, so one shuffle by company serves both windows. Only
    skewed companies are partitioned by establishment, with their distinct codes ranked separately.
    """
    month = "snapshot_month"
    company = company_of("cnpj")
    pairs = pairs.select(month, "cnpj", "cnae")
    hot_keys = find_hot_keys(pairs.withColumn("company", company), [month, "company"])
    is_hot = F.xxhash64(month, company).isin(*hot_keys)
    # Each task buffers two sorts at once, so double the partition count. Range partitioning limits
    # each task to a few months, which keeps its partial aggregates small.
    num_partitions = 2 * int(
        pairs.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    regular_pairs = pairs.filter(~is_hot).repartitionByRange(
        num_partitions, month, company
    )
    regular_pairs = _with_company_prefix_length(
        _with_establishment_prefix_length(regular_pairs.withColumn("company", company))
    )
    if not hot_keys:
        return regular_pairs
    skewed_pairs = pairs.filter(is_hot).withColumn("company", company)
    establishments = _with_establishment_prefix_length(skewed_pairs)
    companies = _with_company_prefix_length(skewed_pairs.drop("cnpj").distinct())
    return regular_pairs.unionByName(
        establishments.unionByName(companies, allowMissingColumns=True)
    )


def _with_establishment_prefix_length(pairs: DataFrame) -> DataFrame:
    by_code = Window.partitionBy("snapshot_month", "company", "cnpj").orderBy("cnae")
    ranked = pairs.withColumn("previous", F.lag("cnae").over(by_code))
    return ranked.select(*pairs.columns, _common_prefix_length().alias("cnpj_shared"))


def _with_company_prefix_length(pairs: DataFrame) -> DataFrame:
    by_code = Window.partitionBy("snapshot_month", "company").orderBy("cnae")
    ranked = pairs.withColumns(
        {"previous": F.lag("cnae").over(by_code), "place": F.row_number().over(by_code)}
    )
    # Null codes sort first. Count a company once even if several of its rows have a null code.
    is_repeated_null = F.col("cnae").isNull() & (F.col("place") > 1)
    prefix_length = F.when(is_repeated_null, CODE_WIDTH).otherwise(
        _common_prefix_length()
    )
    return ranked.select(*pairs.columns, prefix_length.alias("company_shared"))


def _common_prefix_length() -> Column:
    def match_prefix(length: int) -> Column:
        return F.when(
            F.col("previous").startswith(F.substring("cnae", 1, length)), length
        )

    return F.coalesce(
        *map(match_prefix, sorted(CODE_LEVELS.values(), reverse=True)), F.lit(-1)
    )


def top_codes_by_state(records: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each state's top codes by active establishment count, breaking ties by lowest code."""
    active = records.filter(F.trim("situacao_cadastral") == ACTIVE_STATUS)
    with_state = active.withColumn(
        "uf", F.coalesce(normalize_label("uf"), F.lit("UNKNOWN"))
    )
    rank_window = Window.partitionBy("uf").orderBy(F.desc("holders"), "cnae")
    return (
        extract_pairs(with_state, "uf")
        .groupBy("uf", "cnae")
        .agg(F.count_distinct("cnpj").alias("holders"))
        .select(
            "uf", F.row_number().over(rank_window).alias("place"), "cnae", "holders"
        )
        .filter(F.col("place") <= top_n)
    )
