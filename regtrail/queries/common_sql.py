"""Shared DuckDB SQL fragments for the reference queries.

The SQL uses the simplest approach rather than mirroring the library, so it is an independent check.
"""

WHITESPACE_CHARS = r"\s\p{Z}\x0B\x{85}"
MONTH = "20[0-9]{2}-[0-9]{2}"


def extract_digits(expr: str) -> str:
    return f"regexp_replace({expr}, '[^0-9]', '', 'g')"


def pad_digits(expr: str, width: int) -> str:
    """Build SQL that zero-pads the digits of ``expr`` to ``width``, or yields null if too long."""
    digits = extract_digits(expr)
    return (
        f"CASE WHEN length({digits}) <= {width} THEN lpad({digits}, {width}, '0') END"
    )


def valid_code(expr: str) -> str:
    return f"nullif({pad_digits(expr, 7)}, '0000000')"


def normalize_key(expr: str) -> str:
    return f"lpad(right(coalesce({extract_digits(expr)}, ''), 14), 14, '0')"


def code_list(code: str = "cnae", where: str = "true") -> str:
    return f"coalesce(string_agg(DISTINCT {code}, ',' ORDER BY {code}) FILTER ({where}), '')"


def month_number(month: str) -> str:
    return f"(left({month}, 4)::INT * 12 + right({month}, 2)::INT - 1)"


def covers_month(month: str) -> str:
    return f"valid_from_month <= {month} AND coalesce(valid_to_month >= {month}, true)"


def numbered_months(source: str, column: str = "snapshot_month") -> str:
    return f"""(
    SELECT snapshot_month, row_number() OVER w AS n, lag(snapshot_month) OVER w AS prev_month,
           lead(snapshot_month) OVER w AS next_month
    FROM (SELECT DISTINCT {column} AS snapshot_month FROM {source})
    WINDOW w AS (ORDER BY snapshot_month))"""


def build_intervals(source: str, months: str, keys: str = "cnpj, cnae") -> str:
    """Build a gaps-and-islands interval query over distinct ``keys, snapshot_month`` rows."""
    return f"""(
    SELECT {keys}, min(snapshot_month) AS valid_from_month,
           CASE WHEN count(next_month) = count(*) THEN max(snapshot_month) END AS valid_to_month
    FROM (SELECT *, n - row_number() OVER (PARTITION BY {keys} ORDER BY n) AS island
          FROM {source} JOIN {months} USING (snapshot_month))
    GROUP BY {keys}, island)"""


def build_lookup_query(requests: str, columns: str) -> str:
    """Build a query for ``columns`` and the codes valid for each ``cnpj`` at its ``as_of_month``."""
    return f"""
    SELECT {columns}, CASE WHEN as_of_month IS NOT NULL THEN {code_list()} END AS cnaes
    FROM (SELECT q.*, i.cnae FROM {requests} q LEFT JOIN {INTERVALS} i
          ON q.cnpj = i.cnpj AND CASE WHEN as_of_month = 'current' THEN valid_to_month IS NULL
                                      ELSE {covers_month("as_of_month")} END)
    GROUP BY {columns}"""


RECORD_KEY = f"{pad_digits('cnpj_basico', 8)} || {pad_digits('cnpj_ordem', 4)} || {pad_digits('cnpj_dv', 2)}"
SECONDARY_CODE_TOKENS = "regexp_split_to_array(cnae_fiscal_secundaria, '[,;|]')"
RECORD_CODES = f"""list_sort(list_distinct([
    {valid_code("piece")}
    FOR piece IN list_concat([cnae_fiscal_principal], {SECONDARY_CODE_TOKENS})]))"""
CLEAN_RECORDS = (
    f"(SELECT *, {RECORD_KEY} AS cnpj, {RECORD_CODES} AS codes FROM establishments)"
)
RECORD_PAIRS = (
    f"(SELECT *, unnest(codes) AS cnae FROM {CLEAN_RECORDS} WHERE cnpj IS NOT NULL)"
)
DUMP_PAIRS = (
    f"(SELECT DISTINCT dump_month AS snapshot_month, cnpj, cnae FROM {RECORD_PAIRS})"
)
DUMP_MONTHS = numbered_months("establishments", "dump_month")
IN_LATEST_DUMP = "dump_month = (SELECT max(dump_month) FROM establishments)"

PAIRS = "(SELECT DISTINCT * FROM monthly_pairs)"
MONTHS = numbered_months("monthly_pairs")
FIRST_MONTH = "(SELECT min(snapshot_month) FROM monthly_pairs)"
SECOND_MONTH = f"(SELECT snapshot_month FROM {MONTHS} WHERE n = 2)"

INTERVALS = "(FROM open_intervals UNION ALL FROM closed_intervals)"
IN_DEFAULT_MONTH = covers_month("'2024-11'")

_STRIPPED_AS_OF = (
    f"regexp_replace(as_of, '^[{WHITESPACE_CHARS}]+|[{WHITESPACE_CHARS}]+$', '', 'g')"
)
AS_OF_MONTH = f"""CASE WHEN coalesce(as_of, '') = '' THEN 'current'
    WHEN regexp_full_match({_STRIPPED_AS_OF}, '{MONTH}') THEN {_STRIPPED_AS_OF} END"""
ITEMS = f"""(
    SELECT *, {normalize_key("key_text")} AS cnpj, {AS_OF_MONTH} AS as_of_month FROM request_keys)"""
KEYS = f"(SELECT DISTINCT cnpj FROM {ITEMS})"
