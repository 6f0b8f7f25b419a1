"""DuckDB reference SQL for :mod:`regtrail.queries.history`."""

from regtrail.queries.common_sql import (
    DUMP_MONTHS,
    DUMP_PAIRS,
    FIRST_MONTH,
    INTERVALS,
    MONTHS,
    PAIRS,
    RECORD_PAIRS,
    SECOND_MONTH,
    covers_month,
    month_number,
    numbered_months,
    build_intervals,
)


def _build_filtered_history(condition: str) -> str:
    filtered_pairs = f"(FROM {PAIRS} WHERE {condition})"
    return build_intervals(filtered_pairs, numbered_months(filtered_pairs))


def _advance_one_month(open_table: str) -> str:
    return f"""
    SELECT cnpj, cnae, coalesce(valid_from_month, snapshot_month) AS valid_from_month,
           CASE WHEN snapshot_month IS NULL THEN {FIRST_MONTH} END AS valid_to_month
    FROM {open_table}
    FULL JOIN (FROM {PAIRS} WHERE snapshot_month = {SECOND_MONTH}) USING (cnpj, cnae)"""


def _merge_intervals(intervals: str, extra_merge_condition: str = "false") -> str:
    """Build SQL that merges a pair's intervals if they overlap or meet ``extra_merge_condition``."""
    return f"""
    WITH pooled AS ({intervals}),
    leaders AS (
        SELECT DISTINCT cnpj, cnae, valid_from_month AS run_start FROM pooled b
        WHERE NOT EXISTS (
            FROM pooled a WHERE a.cnpj = b.cnpj AND a.cnae = b.cnae
            AND a.valid_from_month < b.valid_from_month
            AND (coalesce(a.valid_to_month, '9') >= b.valid_from_month OR {extra_merge_condition})))
    SELECT p.cnpj, p.cnae, run_start AS valid_from_month,
           nullif(max(coalesce(valid_to_month, '9')), '9') AS valid_to_month,
           count(*) AS source_rows
    FROM pooled p ASOF JOIN leaders l
    ON p.cnpj = l.cnpj AND p.cnae = l.cnae AND p.valid_from_month >= run_start
    GROUP BY ALL"""


_EARLIER_CLOSURES = f"FROM closed_intervals WHERE valid_to_month < {FIRST_MONTH}"
SNAPSHOT_HISTORY = build_intervals(PAIRS, MONTHS)
NEXT_STEP = _advance_one_month("open_intervals")
INITIAL_OPEN_INTERVALS = f"""(
    SELECT cnpj, cnae, snapshot_month AS valid_from_month, NULL::VARCHAR AS valid_to_month
    FROM {PAIRS} WHERE snapshot_month = {FIRST_MONTH})"""

BOOTSTRAP_HISTORY = f"""
SELECT cnpj, cnae, snapshot_month AS valid_from_month, NULL::VARCHAR AS valid_to_month
FROM {DUMP_PAIRS} WHERE snapshot_month = (SELECT min(dump_month) FROM establishments)"""

BACKFILL_HISTORY = f"FROM {build_intervals(DUMP_PAIRS, DUMP_MONTHS)}"

ADVANCE_HISTORY = f"{NEXT_STEP} UNION ALL {_EARLIER_CLOSURES}"

ADVANCE_AFTER_LOST_OPEN_TABLE = (
    f"{_advance_one_month(INITIAL_OPEN_INTERVALS)} UNION ALL {_EARLIER_CLOSURES}"
)

_OPEN_AND_PENDING_PAIRS = f"""(
    SELECT cnpj, cnae, {FIRST_MONTH} AS snapshot_month FROM open_intervals
    UNION ALL BY NAME FROM {PAIRS} WHERE snapshot_month > {FIRST_MONTH})"""
CATCH_UP_HISTORY = f"""
SELECT cnpj, cnae, CASE WHEN r.valid_from_month = {FIRST_MONTH} THEN o.valid_from_month
                        ELSE r.valid_from_month END AS valid_from_month, r.valid_to_month
FROM {build_intervals(_OPEN_AND_PENDING_PAIRS, MONTHS)} r LEFT JOIN open_intervals o USING (cnpj, cnae)
UNION ALL {_EARLIER_CLOSURES}"""

RESUME_INTERRUPTED_ADVANCE = f"""
SELECT 'stopped' AS phase, *
FROM {_build_filtered_history("snapshot_month < (SELECT max(snapshot_month) FROM monthly_pairs)")}
WHERE valid_to_month IS NULL
UNION ALL SELECT 'resumed', * FROM {SNAPSHOT_HISTORY}"""

REBUILD_OPEN_TABLE = f"FROM {SNAPSHOT_HISTORY} WHERE valid_to_month IS NULL"

RERUN_HISTORY_FOR_RANGE = "FROM " + _build_filtered_history(
    "snapshot_month BETWEEN '2025-03' AND '2025-10'"
)

AUDIT_INTERVAL_OVERLAPS = f"""
SELECT cnpj, cnae, a.valid_from_month AS first_from, a.valid_to_month AS first_to,
       b.valid_from_month AS second_from, b.valid_to_month AS second_to,
       {month_number("first_to")} - {month_number("greatest(first_from, second_from)")} + 1
       AS overlap_months
FROM {INTERVALS} a JOIN {INTERVALS} b USING (cnpj, cnae)
WHERE first_to < coalesce(second_to, '9') AND overlap_months > 0"""

COMPACT_HISTORY = _merge_intervals(f"FROM {INTERVALS}")

ROLLBACK_HISTORY = f"""
FROM closed_intervals WHERE valid_to_month < '2024-07'
UNION ALL SELECT cnpj, cnae, min(valid_from_month), NULL
FROM {INTERVALS} WHERE {covers_month("'2024-07'")} GROUP BY cnpj, cnae"""

_WITHOUT_AUGUST = f"""
    SELECT cnpj, cnae, replace(valid_from_month, '2024-08', '2024-09') AS valid_from_month,
           replace(valid_to_month, '2024-08', '2024-07') AS valid_to_month
    FROM {INTERVALS} i
    WHERE i.valid_from_month <> '2024-08' OR i.valid_to_month IS DISTINCT FROM '2024-08'"""
_SPANS_AUGUST_GAP = "a.valid_to_month = '2024-07' AND b.valid_from_month = '2024-09'"
WITHDRAW_FAULTY_MONTH = f"""
SELECT * EXCLUDE source_rows FROM ({_merge_intervals(_WITHOUT_AUGUST, _SPANS_AUGUST_GAP)})"""

_ON_TIME_PAIRS = f"""(
    SELECT DISTINCT dump_month AS snapshot_month, cnpj, cnae FROM {RECORD_PAIRS}
    WHERE strftime(landed_at, '%Y-%m') <= dump_month)"""
MERGE_LATE_SHARDS = f"""
WITH punctual AS {build_intervals(_ON_TIME_PAIRS, DUMP_MONTHS)}, complete AS ({BACKFILL_HISTORY})
SELECT *, 'delete' AS correction FROM (FROM punctual EXCEPT FROM complete)
UNION ALL SELECT *, 'insert' FROM (FROM complete EXCEPT FROM punctual)"""
