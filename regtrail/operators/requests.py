"""Normalize lookup requests from lists, pasted text and uploads to a common schema.

A *request table* has distinct rows of ``request_id, as_of_month, cnpj, status, detail``. Rows with
status ``ok`` are valid lookups. An invalid request instead gets a row with a null key and an error
status, so that it is reported without failing the other requests.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regtrail.functions.cells import column_texts, data_rows, stored_cells
from regtrail.functions.keys import KEY_WIDTH, normalize_key
from regtrail.functions.months import as_of_month
from regtrail.functions.text import has_min_digits, split_tokens
from regtrail.operators.skew import rank_by_position, spread_join

OK = "ok"


def get_requested_keys(items: DataFrame, column: str = "key_text") -> DataFrame:
    """Return the distinct normalized ``cnpj`` values from a column of user-entered keys."""
    return items.select(normalize_key(column).alias("cnpj")).distinct()


def get_ordered_keys(items: DataFrame) -> DataFrame:
    """Return each list request's distinct keys, numbered in order of first occurrence."""
    keys = items.groupBy("request_id", normalize_key("key_text").alias("cnpj")).agg(
        F.min("item_no").alias("first_item_no"),
        F.count_distinct("item_no").alias("mentions"),
        (F.count_if(has_min_digits("key_text", KEY_WIDTH + 1)) > 0).alias("truncated"),
    )
    ranked = rank_by_position(keys, "request_id", "first_item_no", "key_order")
    return ranked.select(
        "request_id", "cnpj", "first_item_no", "key_order", "mentions", "truncated"
    )


def parse_list_requests(items: DataFrame) -> DataFrame:
    """Build a request table from ``request_id, key_text, as_of`` rows."""
    return _build_request_table(items, F.array("key_text"))


def parse_text_requests(texts: DataFrame) -> DataFrame:
    """Build a request table from ``request_id, pasted_text, as_of`` rows."""
    return _build_request_table(texts, split_tokens("pasted_text"))


def parse_upload_requests(blocks: DataFrame, detect_column: bool = False) -> DataFrame:
    """Build a request table from the output of :func:`regtrail.sources.uploads.read_uploads`.

    Keys are read from the user-specified column. If none is given, the first column is used, or
    with ``detect_column`` the column with the most key-like values.
    """
    default_index = F.lit(0)
    if detect_column:
        detected_columns = choose_key_columns(score_key_columns(blocks)).filter(
            "chosen"
        )
        detected_columns = detected_columns.select("request_id", "column_no")
        blocks = spread_join(
            blocks, detected_columns, ["request_id"], "block_no", "left"
        )
        default_index = F.zeroifnull(F.col("column_no") - 1)

    header = F.col("header")
    requested_column = F.col("cnpj_col")
    key_header = F.coalesce(requested_column, F.get(header, default_index))
    indices = F.array_compact(
        F.transform(header, lambda name, i: F.when(name == key_header, i))
    )
    # With duplicate headers, workbooks use every matching column, while text files use only one.
    key_columns = (
        F.when(F.col("is_workbook") & key_header.isNotNull(), indices)
        .when(requested_column.isNull(), F.array(default_index))
        .otherwise(F.slice(indices, 1, 1))
    )
    is_unknown_column = F.size("key_columns") == 0
    error_code = F.coalesce("fault", F.when(is_unknown_column, "unknown_column"))
    error_detail = F.format_string(
        "no column '%s' among %s", requested_column, F.to_json(header)
    )
    raw_keys = column_texts(F.col("key_columns"))
    blocks = blocks.withColumn("key_columns", key_columns)
    return _build_request_table(
        blocks, raw_keys, error_code, F.when(is_unknown_column, error_detail)
    )


def _build_request_table(
    requests: DataFrame,
    raw_keys: Column,
    error_code: Column | None = None,
    error_detail: Column | None = None,
) -> DataFrame:
    parsed = requests.withColumns(
        {
            "as_of_month": as_of_month("as_of"),
            "fault": F.lit(error_code).cast("string"),
            "detail": F.lit(error_detail).cast("string"),
        }
    )
    is_invalid_month = F.col("as_of_month").isNull()
    status = F.coalesce(
        F.when(is_invalid_month, "bad_month"),
        "fault",
        F.when(F.col("place").isNull(), "no_keys").otherwise(OK),
    )
    return (
        parsed.select("*", F.posexplode_outer(raw_keys).alias("place", "typed_key"))
        .select(
            "request_id",
            "as_of_month",
            F.when(status == OK, normalize_key("typed_key")).alias("cnpj"),
            status.alias("status"),
            F.when(is_invalid_month, F.col("as_of"))
            .otherwise(F.col("detail"))
            .alias("detail"),
        )
        .distinct()
    )


def get_valid_requests(requests: DataFrame) -> DataFrame:
    return requests.filter(F.col("status") == OK).select(
        "request_id", "as_of_month", "cnpj"
    )


def get_rejected_requests(requests: DataFrame) -> DataFrame:
    return requests.filter(F.col("status") != OK).select(
        "request_id", "status", "detail"
    )


def summarize_request_status(requests: DataFrame) -> DataFrame:
    """Return each request's status and, for valid requests, the number of distinct keys."""
    key_count = F.when(F.col("status") == OK, F.count("cnpj"))
    return requests.groupBy("request_id", "status").agg(key_count.alias("key_count"))


def score_key_columns(blocks: DataFrame, min_digits: int = KEY_WIDTH) -> DataFrame:
    """Count the cells with at least ``min_digits`` digits as ``hits``, per upload and column."""
    # When min_digits is 0, every row counts as a hit, even if its cell is missing.
    base_hits = F.lit(0) if min_digits else data_rows()
    matches = F.filter(
        stored_cells(), lambda cell: has_min_digits(cell["text"], min_digits)
    )

    def make_entry(index: Column, name: Column, hits: Column) -> Column:
        return F.struct(
            (index + 1).alias("column_no"), name.alias("name"), hits.alias("hits")
        )

    entries = F.transform(
        "header", lambda name, index: make_entry(index, name, base_hits)
    )
    if min_digits:
        null_name = F.lit(None).cast("string")
        hits = F.transform(
            matches, lambda cell: make_entry(cell["place"], null_name, F.lit(1))
        )
        entries = F.concat(entries, hits)
    return (
        blocks.select("request_id", F.inline(entries))
        .groupBy("request_id", "column_no")
        .agg(F.max("name").alias("column_name"), F.sum("hits").alias("hits"))
        .filter(F.col("column_name").isNotNull())
    )


def choose_key_columns(scores: DataFrame) -> DataFrame:
    """Flag each upload's column with the most hits as ``chosen``, taking the leftmost on a tie."""
    rank_window = Window.partitionBy("request_id").orderBy(F.desc("hits"), "column_no")
    return scores.withColumn("chosen", F.row_number().over(rank_window) == 1)
