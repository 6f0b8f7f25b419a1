"""DuckDB reference SQL for the :mod:`regtrail.queries.intake` queries that do not parse files."""

from regtrail.queries.common_sql import (
    AS_OF_MONTH,
    ITEMS,
    KEYS,
    WHITESPACE_CHARS,
    extract_digits,
    normalize_key,
)

NORMALIZE_REQUEST_KEY = f"SELECT request_id, item_no, key_text, cnpj FROM {ITEMS}"

DISTINCT_REQUEST_KEYS = f"FROM {KEYS}"

VALIDATE_MONTH = (
    f"SELECT as_of, count(*) AS item_count, as_of_month FROM {ITEMS} GROUP BY ALL"
)

NORMALIZE_REQUEST_KEYS = f"""
SELECT request_id, cnpj, min(item_no) AS first_item_no,
       (row_number() OVER (PARTITION BY request_id ORDER BY min(item_no)))::INT AS key_order,
       count(DISTINCT item_no) AS mentions,
       count(*) FILTER (length({extract_digits("key_text")}) > 14) > 0 AS truncated
FROM {ITEMS} GROUP BY request_id, cnpj"""

KEYS_FROM_TEXT = f"""
SELECT DISTINCT request_id, {AS_OF_MONTH} AS as_of_month, {normalize_key("token")} AS cnpj
FROM (SELECT *, unnest(regexp_split_to_array(pasted_text, '[{WHITESPACE_CHARS},;]+')) AS token
      FROM request_texts)
WHERE token <> '' AND as_of_month IS NOT NULL"""
