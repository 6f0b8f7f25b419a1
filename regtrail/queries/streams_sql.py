"""DuckDB SQL equivalents of the final output tables of :mod:`regtrail.queries.streams`."""

from regtrail.queries.common_sql import DUMP_PAIRS, ITEMS, KEYS, build_lookup_query
from regtrail.queries.history_sql import SNAPSHOT_HISTORY
from regtrail.queries.reports_sql import CODE_SET_TRANSITIONS

STREAM_SNAPSHOT_PAIRS = f"FROM {DUMP_PAIRS}"

STREAM_HISTORY_UPKEEP = f"FROM {SNAPSHOT_HISTORY}"

STREAM_WATCHLIST_ALERTS = f"""
SELECT cnpj, snapshot_month,
       CASE WHEN earlier = [] THEN 'appeared' WHEN now = [] THEN 'vanished' ELSE 'changed' END
       AS alert_type,
       coalesce(array_to_string(gained, ','), '') AS gained,
       coalesce(array_to_string(lost, ','), '') AS lost
FROM {CODE_SET_TRANSITIONS} JOIN {KEYS} USING (cnpj) WHERE now <> earlier"""

STREAM_LOOKUP_REQUESTS = build_lookup_query(
    ITEMS, "request_id, item_no, cnpj, as_of_month"
)

STREAM_DAILY_REQUEST_STATS = f"""
SELECT request_date, count(DISTINCT request_id) AS requests, count(*) AS item_count,
       count(DISTINCT cnpj) AS key_count,
       count(*) FILTER (cnpj NOT IN (SELECT cnpj FROM open_intervals)) AS unmatched_items
FROM (SELECT DISTINCT request_id, item_no, cnpj, submitted_at::DATE AS request_date FROM {ITEMS})
GROUP BY request_date"""
