"""DuckDB reference SQL for the queries in `crawl` that do not parse HTML."""

FETCH_LOG_HEALTH = """
SELECT lower(nullif(regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.-]*://([^/?#:]*)', 1), '')) AS host,
    (fetched_at AT TIME ZONE 'UTC')::DATE AS fetch_day,
    count(*) AS n_attempts, count(DISTINCT url) AS n_urls,
    count(html) FILTER (status = 200) AS n_good, count(*) - count(status) AS n_unanswered,
    count(*) FILTER (status // 100 = 4) AS n_client_errors,
    count(*) FILTER (status // 100 = 5) AS n_server_errors,
    n_attempts - n_good - n_unanswered - n_client_errors - n_server_errors AS n_other
FROM (SELECT DISTINCT * FROM crawl_pages) GROUP BY 1, 2"""

REFETCHED_PAGES = """
WITH good AS (
    SELECT DISTINCT fetch_id, url, html, fetched_at AT TIME ZONE 'UTC' AS seen_at
    FROM crawl_pages WHERE status = 200 AND html IS NOT NULL),
compared AS (
    SELECT *, html <> lag(html) OVER (PARTITION BY url ORDER BY seen_at, fetch_id) AS is_new
    FROM good)
SELECT url, count(*) AS n_fetches, count(DISTINCT html) AS n_versions,
    min(seen_at) AS first_fetched_at, max(seen_at) AS last_fetched_at,
    max(seen_at) FILTER (is_new) AS changed_at
FROM compared GROUP BY url HAVING n_fetches > 1"""
