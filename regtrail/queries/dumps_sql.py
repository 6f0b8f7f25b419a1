"""DuckDB reference SQL for the :mod:`regtrail.queries.dumps` queries that do not unpack files."""

from regtrail.queries.common_sql import (
    CLEAN_RECORDS,
    DUMP_PAIRS,
    MONTH,
    RECORD_PAIRS,
    SECONDARY_CODE_TOKENS,
    code_list,
    extract_digits,
)
from regtrail.schemas import REGISTRY_FIELDS

LIST_MONTH_SHARDS = f"""
SELECT folder_name, file_name FROM shard_archives
WHERE regexp_full_match(folder_name, '{MONTH}') AND file_name ILIKE 'estabelecimentos%.zip'"""

SNAPSHOTS_FROM_RECORDS = f"FROM {DUMP_PAIRS}"

QUARANTINE_REJECTED_RECORDS = f"""
SELECT dump_month, shard_name, cnpj_basico, cnpj_ordem, cnpj_dv,
       cnae_fiscal_principal, cnae_fiscal_secundaria,
       CASE WHEN cnpj_basico IS NULL OR cnpj_ordem IS NULL OR cnpj_dv IS NULL THEN 'null_key_part'
            WHEN cnpj IS NULL THEN 'long_key_part' ELSE 'no_valid_code' END AS reason
FROM {CLEAN_RECORDS} WHERE cnpj IS NULL OR len(codes) = 0"""

IRREGULAR_CODE_VALUES = f"""
WITH listed AS (
    SELECT dump_month, 'primary' AS source_field, cnae_fiscal_principal AS piece FROM establishments
    UNION ALL SELECT dump_month, 'secondary', unnest({SECONDARY_CODE_TOKENS}) FROM establishments),
judged AS (
    SELECT dump_month, source_field, {extract_digits("piece")} AS digits,
           CASE WHEN length(digits) > 7 THEN 'too_long'
                WHEN regexp_full_match(digits, '0+') THEN 'zero'
                WHEN length(digits) BETWEEN 1 AND 6 THEN 'padded' END AS outcome
    FROM listed)
SELECT *, count(*) AS occurrences FROM judged WHERE outcome IS NOT NULL GROUP BY ALL"""

SHARD_LOAD_REPORT = f"""
WITH record_counts AS (
    SELECT dump_month, shard_name, count(*) AS records,
           count(*) - count(DISTINCT [{", ".join(REGISTRY_FIELDS)}]) AS repeated_records,
           count(*) FILTER (cnpj IS NULL OR len(codes) = 0) AS rejected_records
    FROM {CLEAN_RECORDS} GROUP BY ALL),
pairs AS (
    SELECT *, count(*) OVER (PARTITION BY dump_month, cnpj, cnae) AS givers
    FROM (SELECT DISTINCT dump_month, shard_name, cnpj, cnae FROM {RECORD_PAIRS}))
SELECT r.*, count(DISTINCT cnpj) AS key_count, count(cnpj) AS pair_count,
       count(*) FILTER (givers > 1) AS shared_pairs
FROM record_counts r LEFT JOIN pairs USING (dump_month, shard_name) GROUP BY ALL"""

SHARD_ARRIVALS = """
WITH landed AS (
    SELECT dump_month, shard_name, count(*) AS n, max(landed_at)::DATE AS landed_on
    FROM establishments GROUP BY ALL),
expected AS (
    SELECT DISTINCT a.dump_month, b.shard_name
    FROM landed a JOIN landed b ON a.dump_month >= b.dump_month)
SELECT dump_month, shard_name,
       CASE WHEN n IS NULL THEN 'missing' WHEN strftime(landed_on, '%Y-%m') > dump_month THEN 'late'
            ELSE 'on_time' END AS arrival, landed_on, coalesce(n, 0) AS records
FROM expected LEFT JOIN landed USING (dump_month, shard_name)"""

CONFLICTING_RECORDS = f"""
WITH conflicts AS (
    SELECT dump_month, cnpj, count(*) AS records, count(DISTINCT codes) AS variants
    FROM {CLEAN_RECORDS} WHERE cnpj IS NOT NULL GROUP BY ALL HAVING variants > 1),
mentions AS (SELECT dump_month, cnpj, cnae, count(*) AS n FROM {RECORD_PAIRS} GROUP BY ALL)
SELECT c.*, {code_list()} AS cnaes, {code_list(where="n < records")} AS disputed_cnaes
FROM conflicts c JOIN mentions USING (dump_month, cnpj) GROUP BY ALL"""
