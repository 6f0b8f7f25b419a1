"""DuckDB SQL reference queries for :mod:`regtrail.queries.catalog`."""

from regtrail.queries.common_sql import MONTH

_MONTH_LINKS = f"""regexp_extract_all(html, '(?i)href="({MONTH})', 1)"""
_SHARD_LINKS = (
    r"""regexp_extract_all(html, '(?i)href="(Estabelecimentos[0-9]+\.zip)"', 1)"""
)
_MIRROR_COLUMNS = "crawl_id, mirror_rank, base_url"

_LISTED_MONTHS = f"""(
    SELECT {_MIRROR_COLUMNS}, release_month, shard_count
    FROM (SELECT DISTINCT *, base_url || release_month || '/' AS url
          FROM (SELECT {_MIRROR_COLUMNS}, unnest({_MONTH_LINKS}) AS release_month
                FROM index_pages WHERE url = base_url))
    LEFT JOIN (SELECT {_MIRROR_COLUMNS}, url,
                      len(list_distinct(flatten(list({_SHARD_LINKS})))) AS shard_count
               FROM index_pages WHERE html IS NOT NULL GROUP BY ALL) USING ({_MIRROR_COLUMNS}, url))"""

MONTHS_WITH_SHARDS = f"FROM {_LISTED_MONTHS} WHERE shard_count > 0"

DISCOVER_RELEASES = f"""
WITH chosen AS (
    SELECT {_MIRROR_COLUMNS} FROM {_LISTED_MONTHS} GROUP BY {_MIRROR_COLUMNS}
    HAVING count(shard_count) = count(*) AND max(shard_count) > 0
    QUALIFY row_number() OVER (PARTITION BY crawl_id ORDER BY mirror_rank, base_url) = 1)
SELECT crawl_id, release_month, base_url, shard_count,
       lag(release_month) OVER (PARTITION BY crawl_id ORDER BY release_month) AS prev_month
FROM ({MONTHS_WITH_SHARDS}) JOIN chosen USING ({_MIRROR_COLUMNS})"""

RELEASE_CATALOG = f"FROM ({DISCOVER_RELEASES}) QUALIFY crawl_id = max(crawl_id) OVER ()"

EXTRACT_INDEX_LINKS = f"""
SELECT url, kind, link, count(DISTINCT crawl_id) AS crawls,
       min(fetched_at)::DATE AS first_seen, max(fetched_at)::DATE AS last_seen
FROM (SELECT *, 'month' AS kind, unnest({_MONTH_LINKS}) AS link FROM index_pages
      UNION ALL SELECT *, 'shard', unnest({_SHARD_LINKS}) FROM index_pages)
GROUP BY ALL"""

_LINKS_PER_FETCH = """
SELECT crawl_id, url, fetched_at, CASE WHEN html IS NOT NULL THEN
    coalesce(array_to_string(list_sort(list_distinct({})), ','), '') END AS links
FROM index_pages"""
EXTRACT_MONTH_LINKS = _LINKS_PER_FETCH.format(_MONTH_LINKS)
EXTRACT_SHARD_LINKS = _LINKS_PER_FETCH.format(_SHARD_LINKS)

FIND_MISSING_SHARDS = f"""
WITH listed AS (
    SELECT url, mirror_rank, url[-8:-2] AS release_month, unnest({_SHARD_LINKS}) AS file_name
    FROM index_pages
    WHERE starts_with(url, base_url) AND regexp_full_match(url[length(base_url) + 1:], '{MONTH}/'))
SELECT release_month, l.file_name,
       CASE WHEN size IS NULL THEN 'missing'
            WHEN size = 0 THEN 'zero_bytes' ELSE 'present' END AS state,
       CASE WHEN state <> 'present' THEN url || l.file_name END AS fetch_url
FROM listed l
LEFT JOIN (SELECT folder_name, file_name, octet_length(file_bytes) AS size FROM shard_archives) a
ON folder_name = release_month AND a.file_name = l.file_name
QUALIFY row_number() OVER (PARTITION BY release_month, l.file_name ORDER BY mirror_rank, url) = 1"""
