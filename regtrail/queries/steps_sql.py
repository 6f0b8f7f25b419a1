"""DuckDB SQL equivalents of the queries in :mod:`regtrail.queries.steps`."""

from regtrail.queries.common_sql import (
    CLEAN_RECORDS,
    DUMP_PAIRS,
    IN_DEFAULT_MONTH,
    INTERVALS,
    KEYS,
    MONTHS,
    RECORD_PAIRS,
    SECOND_MONTH,
    SECONDARY_CODE_TOKENS,
    code_list,
    extract_digits,
    pad_digits,
    valid_code,
)
from regtrail.queries.history_sql import INITIAL_OPEN_INTERVALS, NEXT_STEP
from regtrail.queries.reports_sql import SNAPSHOT_CHANGES

_KEY_FIELD_WIDTHS = {"cnpj_basico": 8, "cnpj_ordem": 4, "cnpj_dv": 2}
_KEY_FIELDS = ", ".join(_KEY_FIELD_WIDTHS)
_CODE_FIELDS = "cnae_fiscal_principal, cnae_fiscal_secundaria"
_SECONDARY_DIGITS = f"array_to_string([{extract_digits('piece')} FOR piece IN {SECONDARY_CODE_TOKENS}], ',')"
_MERGED_CODES = (
    f"concat_ws(',', {extract_digits('cnae_fiscal_principal')}, {_SECONDARY_DIGITS})"
)


def _select_per_record(*columns: str) -> str:
    return f"SELECT dump_month, {', '.join(columns)} FROM {CLEAN_RECORDS}"


PROJECT_KEY_FIELDS = _select_per_record(_KEY_FIELDS, _CODE_FIELDS)

DIGITS_ONLY = _select_per_record(
    _KEY_FIELDS,
    *(f"{extract_digits(field)} AS {field}_digits" for field in _KEY_FIELD_WIDTHS),
)

ZERO_PAD = _select_per_record(
    _KEY_FIELDS,
    *(
        f"coalesce({pad_digits(field, width)}, {extract_digits(field)}) AS {field}_padded"
        for field, width in _KEY_FIELD_WIDTHS.items()
    ),
)

COMPOSE_KEY = _select_per_record(_KEY_FIELDS, "cnpj")

CLEAN_PRIMARY_CODE = _select_per_record(
    "cnae_fiscal_principal", f"{valid_code('cnae_fiscal_principal')} AS cnae"
)

CLEAN_SECONDARY_CODES = _select_per_record(
    "cnae_fiscal_secundaria", f"{_SECONDARY_DIGITS} AS listed"
)

MERGE_CODE_FIELDS = _select_per_record(_CODE_FIELDS, f"{_MERGED_CODES} AS listed")

PARSE_CODE_LIST = _select_per_record(
    _CODE_FIELDS, "coalesce(array_to_string(codes, ','), '') AS cnaes"
)

EXPLODE_CODES = f"""
{_select_per_record("cnpj", f"unnest(string_split({_MERGED_CODES}, ',')) AS code_digits")}
WHERE cnpj IS NOT NULL"""

FILTER_VALID_PAIRS = f"""
SELECT dump_month, cnpj, {valid_code("code_digits")} AS cnae FROM ({EXPLODE_CODES})
WHERE cnae IS NOT NULL"""

RECORDS_TO_PAIRS = f"SELECT dump_month, cnpj, cnae FROM {RECORD_PAIRS}"

DISTINCT_PAIRS = f"FROM {DUMP_PAIRS}"

SNAPSHOT_SEQUENCE = (
    f"SELECT (n - 1)::INT AS ordinal, snapshot_month, prev_month FROM {MONTHS}"
)

WRITE_TABLE = "SELECT snapshot_month, cnpj, cnae FROM monthly_pairs"

FILTER_MONTH_RANGE = (
    f"{WRITE_TABLE} WHERE snapshot_month BETWEEN '2025-03' AND '2025-10'"
)

STAMP_OPEN_INTERVAL = f"FROM {INITIAL_OPEN_INTERVALS}"

_CHANGES = f"SELECT * EXCLUDE change_type FROM ({SNAPSHOT_CHANGES})"

PAIRS_ADDED = f"{_CHANGES} WHERE change_type = 'added'"

PAIRS_REMOVED = f"{_CHANGES} WHERE change_type = 'removed'"

CLOSE_INTERVALS = f"FROM ({NEXT_STEP}) WHERE valid_to_month IS NOT NULL"

RETAIN_OPEN = f"""
FROM open_intervals
SEMI JOIN (FROM monthly_pairs WHERE snapshot_month = {SECOND_MONTH}) USING (cnpj, cnae)"""

UNION_OPEN_ROWS = f"FROM ({NEXT_STEP}) WHERE valid_to_month IS NULL"

DEDUPE_OPEN = f"""
SELECT cnpj, cnae, min(valid_from_month) AS valid_from_month, NULL::VARCHAR AS valid_to_month
FROM (FROM {INTERVALS} WHERE {IN_DEFAULT_MONTH}) GROUP BY cnpj, cnae"""

ROW_COUNT = """
SELECT (SELECT count(*) FROM open_intervals) AS open_rows,
       (SELECT count(*) FROM closed_intervals) AS closed_rows,
       (SELECT count(*) FROM monthly_pairs) AS snapshot_rows"""

CHECK_TABLE_READABLE = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, true AS readable, count(*) AS row_count FROM {name}"
    for name in ("open_intervals", "closed_intervals", "monthly_pairs")
)

SCAN_STORED_TABLE = "FROM open_intervals"

SCAN_HISTORY_PARTS = "FROM closed_intervals"

WRITE_HISTORY_PART = SCAN_HISTORY_PARTS

FILTER_REQUESTED_KEYS = f"FROM {INTERVALS} SEMI JOIN {KEYS} USING (cnpj)"

FILTER_OPEN_AS_OF = f"FROM open_intervals WHERE {IN_DEFAULT_MONTH}"

FILTER_CLOSED_AS_OF = f"FROM closed_intervals WHERE {IN_DEFAULT_MONTH}"

UNION_OPEN_CLOSED = f"FROM {INTERVALS} WHERE {IN_DEFAULT_MONTH}"

CODES_PER_KEY = f"SELECT cnpj, {code_list()} AS cnaes FROM open_intervals GROUP BY cnpj"
