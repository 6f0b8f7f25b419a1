"""DuckDB reference SQL for :mod:`regtrail.queries.reports`, except the iterative PageRank query."""

from regtrail.queries.common_sql import (
    CLEAN_RECORDS,
    DUMP_MONTHS,
    FIRST_MONTH,
    IN_LATEST_DUMP,
    INTERVALS,
    MONTHS,
    PAIRS,
    RECORD_PAIRS,
    code_list,
    covers_month,
    extract_digits,
    month_number,
    pad_digits,
    build_intervals,
    valid_code,
)
from regtrail.queries.history_sql import SNAPSHOT_HISTORY

SNAPSHOT_CHANGES = f"""
WITH now AS (SELECT snapshot_month, cnpj, cnae, prev_month
             FROM monthly_pairs JOIN {MONTHS} USING (snapshot_month) WHERE n > 1),
earlier AS (SELECT m.snapshot_month, cnpj, cnae, prev_month
            FROM monthly_pairs p JOIN {MONTHS} m ON p.snapshot_month = prev_month)
SELECT *, 'added' AS change_type FROM (FROM now EXCEPT FROM earlier)
UNION ALL SELECT *, 'removed' FROM (FROM earlier EXCEPT FROM now)"""

_CODE_SETS = (
    f"(SELECT cnpj, snapshot_month, {code_list()} AS cnaes FROM {PAIRS} GROUP BY ALL)"
)

# Compare each key's codes with the previous published month, skipping the first month.
CODE_SET_TRANSITIONS = f"""(
    SELECT snapshot_month, prev_month, cnpj,
           coalesce(string_split(a.cnaes, ','), []) AS now,
           coalesce(string_split(b.cnaes, ','), []) AS earlier,
           [c FOR c IN now IF c NOT IN earlier] AS gained,
           [c FOR c IN earlier IF c NOT IN now] AS lost
    FROM {_CODE_SETS} a
    FULL JOIN (SELECT cnpj, next_month AS snapshot_month, cnaes
               FROM {_CODE_SETS} JOIN {MONTHS} USING (snapshot_month)) b
    USING (cnpj, snapshot_month)
    JOIN {MONTHS} USING (snapshot_month) WHERE n > 1)"""

MONTHLY_CHURN = f"""
SELECT snapshot_month, prev_month, sum(len(now))::BIGINT AS pair_count,
       count(*) FILTER (now <> []) AS key_count,
       sum(len(gained))::BIGINT AS pairs_added, sum(len(lost))::BIGINT AS pairs_removed,
       count(*) FILTER (earlier = []) AS keys_new, count(*) FILTER (now = []) AS keys_gone,
       count(*) FILTER (now <> [] AND earlier <> [] AND now <> earlier) AS keys_changed
FROM {CODE_SET_TRANSITIONS} GROUP BY ALL"""

RECONCILE_OPEN_TABLE = f"""
WITH counted AS (
    SELECT snapshot_month, count(*) AS snapshot_rows, count(valid_from_month) AS common,
           (SELECT count(*) FROM open_intervals) AS open_rows
    FROM {PAIRS} LEFT JOIN open_intervals USING (cnpj, cnae) GROUP BY snapshot_month)
SELECT snapshot_month, snapshot_rows, open_rows, snapshot_rows - common AS missing_pairs,
       open_rows - common AS extra_pairs, snapshot_rows = open_rows AS counts_match,
       missing_pairs = 0 AND extra_pairs = 0 AS pairs_match
FROM counted"""

DETECT_INCOMPLETE_SNAPSHOTS = f"""
SELECT snapshot_month, count(cnpj) AS expected_keys,
       count(*) FILTER (NOT list_contains(seen, snapshot_month)) AS missing_keys,
       missing_keys / greatest(expected_keys, 1) AS missing_share,
       missing_keys * 50 > expected_keys AS suspect
FROM {MONTHS}
LEFT JOIN (SELECT cnpj, list(DISTINCT snapshot_month) AS seen FROM monthly_pairs GROUP BY cnpj)
ON list_contains(seen, prev_month) AND list_contains(seen, next_month)
WHERE prev_month IS NOT NULL AND next_month IS NOT NULL GROUP BY snapshot_month"""

RETURNING_PAIRS = f"""
WITH gaps AS (
    SELECT cnpj, cnae, snapshot_month AS last_seen_month, lead(snapshot_month) OVER w AS back_month,
           (lead(n) OVER w - n - 1)::INT AS missed_snapshots
    FROM monthly_pairs JOIN {MONTHS} USING (snapshot_month)
    WINDOW w AS (PARTITION BY cnpj, cnae ORDER BY n) QUALIFY missed_snapshots > 0)
SELECT *, NOT EXISTS (FROM monthly_pairs p WHERE p.cnpj = gaps.cnpj
                      AND snapshot_month > last_seen_month AND snapshot_month < back_month)
          AS key_absent
FROM gaps"""

CODE_SET_VERSIONS = f"""
SELECT cnpj, (row_number() OVER (PARTITION BY cnpj ORDER BY valid_from_month))::INT AS version_no,
       valid_from_month, valid_to_month, cnaes
FROM {build_intervals(_CODE_SETS, MONTHS, "cnpj, cnaes")}"""

_MONTHLY_ATTRIBUTES = f"""(
    FROM (SELECT cnpj, dump_month AS snapshot_month,
                 nullif(upper(trim(situacao_cadastral, ' ')), '') AS status,
                 nullif(upper(trim(uf, ' ')), '') AS uf,
                 {valid_code("cnae_fiscal_principal")} AS primary_cnae
          FROM {CLEAN_RECORDS} WHERE cnpj IS NOT NULL)
    QUALIFY 1 = row_number() OVER (PARTITION BY cnpj, snapshot_month
        ORDER BY status DESC NULLS LAST, uf DESC NULLS LAST, primary_cnae DESC NULLS LAST))"""
ATTRIBUTE_HISTORY = f"""
SELECT cnpj, valid_from_month, valid_to_month, status, uf, primary_cnae
FROM {build_intervals(_MONTHLY_ATTRIBUTES, DUMP_MONTHS, "cnpj, status, uf, primary_cnae")}"""

PAIR_SURVIVAL = f"""
WITH lengths AS (
    SELECT left(cnae, 2) AS division, count(*)::INT AS run_length,
           valid_to_month IS NOT NULL AS done
    FROM {SNAPSHOT_HISTORY} JOIN {MONTHS} ON {covers_month("snapshot_month")}
    WHERE valid_from_month > {FIRST_MONTH} GROUP BY cnpj, cnae, valid_from_month, valid_to_month),
endings AS (SELECT division, run_length, count(*) AS ended FROM lengths WHERE done GROUP BY ALL),
risks AS (
    SELECT division, run_length, ended + (
        SELECT count(*) FROM lengths l WHERE l.division = e.division AND l.run_length > e.run_length
    ) AS at_risk, ended FROM endings e)
SELECT *, product(1 - ended / at_risk) OVER (PARTITION BY division ORDER BY run_length) AS survival
FROM risks"""

CODE_SWITCHES = f"""
WITH feed AS ({SNAPSHOT_CHANGES})
SELECT a.cnae AS from_cnae, b.cnae AS to_cnae, count(*) AS switches,
       count(DISTINCT cnpj) AS establishment_count,
       count(*) / sum(count(*)) OVER (PARTITION BY a.cnae) AS switch_share
FROM feed a JOIN feed b USING (cnpj, snapshot_month)
WHERE a.change_type = 'removed' AND b.change_type = 'added' GROUP BY a.cnae, b.cnae"""

CODE_STOCK_AND_FLOW = f"""
WITH calendar AS (
    SELECT n, printf('%d-%02d', n // 12, n % 12 + 1) AS report_month FROM (
        SELECT unnest(generate_series(
            {month_number("min(valid_from_month)")},
            {month_number("max(coalesce(valid_to_month, valid_from_month))")})) AS n
        FROM {INTERVALS})),
valid AS (SELECT DISTINCT cnpj, cnae, n FROM {INTERVALS} JOIN calendar ON {covers_month("report_month")}),
steps AS (
    FROM (SELECT *, true AS now FROM valid)
    FULL JOIN (SELECT cnpj, cnae, n + 1 AS n, true AS earlier FROM valid) USING (cnpj, cnae, n))
SELECT report_month, cnae, count(now) AS holders, count(now) FILTER (earlier IS NULL) AS entrants,
       count(earlier) FILTER (now IS NULL) AS leavers
FROM (FROM calendar, (SELECT DISTINCT cnae FROM valid))
LEFT JOIN steps USING (cnae, n) GROUP BY ALL"""

CODE_HIERARCHY_ROLLUP = f"""
SELECT snapshot_month, code_level, left(cnae, width) AS code_prefix, count(*) AS pair_count,
       count(DISTINCT cnpj) AS establishment_count, count(DISTINCT left(cnpj, 8)) AS company_count
FROM {PAIRS}, (VALUES ('all', 0), ('division', 2), ('group', 3), ('class', 5), ('subclass', 7))
     levels(code_level, width)
GROUP BY ALL"""

TOP_CODES_BY_STATE = f"""
WITH counted AS (
    SELECT coalesce(nullif(upper(trim(uf, ' ')), ''), 'UNKNOWN') AS state, cnae,
           count(DISTINCT cnpj) AS holders
    FROM {RECORD_PAIRS} WHERE {IN_LATEST_DUMP} AND trim(situacao_cadastral, ' ') = '02'
    GROUP BY ALL)
SELECT state AS uf,
       (row_number() OVER (PARTITION BY state ORDER BY holders DESC, cnae))::INT AS place,
       cnae, holders
FROM counted QUALIFY place <= 10"""

_ESTABLISHMENT_COUNT = "(SELECT count(DISTINCT cnpj) FROM open_intervals)"

CODE_COOCCURRENCE = f"""
WITH held AS (SELECT cnpj, cnae, count(*) OVER (PARTITION BY cnae) AS holders FROM open_intervals)
SELECT a.cnae AS cnae_a, b.cnae AS cnae_b, count(*) AS common_holders,
       count(*) / (a.holders + b.holders - count(*)) AS jaccard,
       count(*) * {_ESTABLISHMENT_COUNT} / (a.holders * b.holders) AS lift
FROM held a JOIN held b ON a.cnpj = b.cnpj AND a.cnae < b.cnae
GROUP BY a.cnae, b.cnae, a.holders, b.holders"""

_IS_FREQUENT = (
    f"count(*) OVER (PARTITION BY bundle) >= greatest(2, {_ESTABLISHMENT_COUNT} / 2000)"
)
_ITEMSET_CTES = ", ".join(f"""size{size} AS (
    FROM (SELECT o.cnpj, list_append(s.bundle, cnae) AS bundle
          FROM size{size - 1} s JOIN open_intervals o ON s.cnpj = o.cnpj AND cnae > s.bundle[-1])
    QUALIFY {_IS_FREQUENT})""" for size in range(2, 6))
FREQUENT_CODE_BUNDLES = f"""
WITH size1 AS (FROM (SELECT cnpj, [cnae] AS bundle FROM open_intervals) QUALIFY {_IS_FREQUENT}),
{_ITEMSET_CTES}
SELECT array_to_string(bundle, ',') AS cnaes, len(bundle)::INT AS bundle_size, count(*) AS holders,
       count(*) / {_ESTABLISHMENT_COUNT} AS support
FROM (FROM size3 UNION ALL FROM size4 UNION ALL FROM size5) GROUP BY bundle"""


def _connected_components(nodes: str, edges: str) -> str:
    """Build SQL for ``node, group_id, group_size`` by min-label propagation over ``a, b`` edges."""
    return f"""(
    WITH RECURSIVE given AS ({edges}), links AS (FROM given UNION SELECT b, a FROM given),
    labels(node, group_id) USING KEY (node) AS (
        SELECT node, node FROM ({nodes})
        UNION ALL
        SELECT b, min(changed.group_id)
        FROM labels changed JOIN links ON changed.node = a JOIN recurring.labels old ON old.node = b
        WHERE changed.group_id < old.group_id GROUP BY b)
    SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size FROM labels)"""


_STRONG_EDGES = f"""
    SELECT cnae_a AS a, cnae_b AS b FROM ({CODE_COOCCURRENCE})
    WHERE common_holders >= 2 AND jaccard >= 0.1"""
CODE_FAMILIES = f"""
SELECT node AS cnae, group_id AS family_id, group_size AS family_size
FROM {_connected_components("SELECT DISTINCT cnae AS node FROM open_intervals", _STRONG_EDGES)}"""


def _normalize_phone(phone_index: int) -> str:
    area_code = extract_digits(f"ddd_{phone_index}")
    number = extract_digits(f"telefone_{phone_index}")
    return f"""CASE WHEN {area_code} <> '' AND length({number}) >= 8 AND trim({number}, '0') <> ''
               THEN {area_code} || '-' || {number} END"""


_CONTACTS = f"""(
    SELECT {pad_digits("cnpj_basico", 8)} AS company, unnest([
        CASE WHEN correio_eletronico LIKE '%@%' THEN lower(trim(correio_eletronico, ' ')) END,
        {_normalize_phone(1)}, {_normalize_phone(2)}]) AS contact
    FROM establishments WHERE {IN_LATEST_DUMP} AND company IS NOT NULL)"""
_SHARED_CONTACTS = f"""
    SELECT company AS a, min(company) OVER (PARTITION BY contact) AS b
    FROM {_CONTACTS} WHERE contact IS NOT NULL"""
COMPANY_GROUPS_BY_CONTACT = f"""
SELECT node AS company, group_id, group_size
FROM {_connected_components(f"SELECT DISTINCT company AS node FROM {_CONTACTS}", _SHARED_CONTACTS)}"""
