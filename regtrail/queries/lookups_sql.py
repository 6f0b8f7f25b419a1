"""DuckDB reference SQL for the :mod:`regtrail.queries.lookups` queries that do not parse files."""

from regtrail.queries.common_sql import (
    DUMP_PAIRS,
    IN_DEFAULT_MONTH,
    INTERVALS,
    ITEMS,
    KEYS,
    build_lookup_query,
    code_list,
    covers_month,
)
from regtrail.queries.intake_sql import KEYS_FROM_TEXT

LOOKUP_CURRENT = f"""
SELECT cnpj, {code_list()} AS cnaes
FROM {KEYS} LEFT JOIN open_intervals USING (cnpj) GROUP BY cnpj"""

LOOKUP_AS_OF = f"""
SELECT cnpj, {code_list(where=IN_DEFAULT_MONTH)} AS cnaes
FROM {KEYS} LEFT JOIN {INTERVALS} USING (cnpj) GROUP BY cnpj"""

EXPORT_LOOKUP_CSV = f"""
SELECT cnpj, cnpj || ',' || if(contains(cnaes, ','), '"' || cnaes || '"', cnaes) AS line
FROM ({LOOKUP_CURRENT})"""

DUMPS_TO_LOOKUP = f"""
WITH around AS (
    SELECT max(dump_month) FILTER (dump_month <= '2026-04') AS earlier,
           coalesce(min(dump_month) FILTER (dump_month >= '2026-04'), earlier) AS later
    FROM establishments),
valid AS (
    SELECT cnpj, cnae FROM {DUMP_PAIRS} WHERE snapshot_month = (SELECT earlier FROM around)
    INTERSECT SELECT cnpj, cnae FROM {DUMP_PAIRS} WHERE snapshot_month = (SELECT later FROM around))
SELECT cnpj, {code_list()} AS cnaes FROM {KEYS} LEFT JOIN valid USING (cnpj) GROUP BY cnpj"""

SERVE_LOOKUP_REQUESTS = build_lookup_query(
    f"(FROM {ITEMS} WHERE as_of_month IS NOT NULL)", "request_id, as_of_month, cnpj"
)

LOOKUP_PASTED_TEXT = build_lookup_query(
    f"({KEYS_FROM_TEXT})", "request_id, cnpj, as_of_month"
)

EXPLAIN_EMPTY_LOOKUPS = f"""
WITH nearest AS (
    SELECT cnpj, max(valid_to_month) FILTER (valid_to_month < '2024-11') AS last_month_before,
           min(valid_from_month) FILTER (valid_from_month > '2024-11') AS next_month_after
    FROM ({LOOKUP_AS_OF}) LEFT JOIN {INTERVALS} USING (cnpj) WHERE cnaes = '' GROUP BY cnpj)
SELECT cnpj,
       CASE WHEN last_month_before IS NOT NULL THEN if(next_month_after IS NULL, 'ended', 'gap')
            WHEN next_month_after IS NOT NULL THEN 'not_yet'
            WHEN cnpj = repeat('0', 14) THEN 'blank' ELSE 'unknown' END AS reason,
       last_month_before, next_month_after
FROM nearest"""

LOOKUP_MONTH_RANGE = f"""
SELECT cnpj, cnae, min(m) AS first_month, max(m) AS last_month,
       count(DISTINCT m)::INT AS months_valid, months_valid = 12 AS throughout
FROM {KEYS} JOIN {INTERVALS} USING (cnpj)
JOIN (SELECT printf('2024-%02d', range) AS m FROM range(1, 13)) ON {covers_month("m")}
GROUP BY cnpj, cnae"""

_AS_OF_AND_CURRENT_PAIRS = f"""(
    SELECT cnpj, cnae, min(valid_from_month) FILTER ({IN_DEFAULT_MONTH}) AS held_since,
           bool_or(valid_to_month IS NULL) AS held_now
    FROM {INTERVALS} GROUP BY ALL)"""

REGISTRY_AS_OF = f"FROM {_AS_OF_AND_CURRENT_PAIRS} WHERE held_since IS NOT NULL"

LOOKUP_CHANGES_SINCE = f"""
SELECT cnpj, {code_list(where="held_now AND held_since IS NULL")} AS gained,
       {code_list(where="NOT held_now AND held_since IS NOT NULL")} AS lost,
       {code_list(where="held_now AND held_since IS NOT NULL")} AS kept
FROM {KEYS} JOIN {_AS_OF_AND_CURRENT_PAIRS} USING (cnpj) GROUP BY cnpj HAVING gained <> '' OR lost <> ''"""

LOOKUP_COMPANY_CODES = f"""
SELECT company, count(DISTINCT cnpj) AS establishment_count, {code_list()} AS cnaes
FROM (SELECT DISTINCT left(cnpj, 8) AS company FROM {KEYS})
LEFT JOIN (FROM {INTERVALS} WHERE {IN_DEFAULT_MONTH}) ON left(cnpj, 8) = company GROUP BY company"""

LOOKUP_HOLDERS_OF_CODES = f"""
SELECT cnpj, {code_list()} AS cnaes, {code_list(where="valid_to_month IS NULL")} AS current_cnaes,
       min(valid_from_month) AS first_month,
       nullif(max(coalesce(valid_to_month, '9')), '9') AS last_month
FROM {INTERVALS} WHERE cnae LIKE '47%' GROUP BY cnpj"""
