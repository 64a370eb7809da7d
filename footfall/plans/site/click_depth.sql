-- The fewest moves from the home page to each requested page.
WITH RECURSIVE pages AS (
    SELECT *, regexp_extract(url, '^[^?#]*') AS page
    FROM access_events
    WHERE http_method = 'GET' AND ip IS NOT NULL AND url IS NOT NULL AND ts_ms IS NOT NULL
      AND NOT regexp_matches(
          page, '\.([cC][sS][sS]|[jJ][sS]|[iI][cC][oO]|[pP][nN][gG]|[jJ][pP][gG]|[gG][iI][fF])$')
),
steps AS (
    SELECT lag(page) OVER visit AS from_page, page AS to_page
    FROM pages
    WINDOW visit AS (PARTITION BY ip ORDER BY ts_ms, arrival_no)
    QUALIFY from_page <> to_page AND ts_ms - lag(ts_ms) OVER visit <= 1800000
),
links AS MATERIALIZED (
    SELECT DISTINCT * FROM steps
),
reached(page, depth) USING KEY (page) AS (
    SELECT '/', 0::BIGINT
    UNION ALL
    SELECT DISTINCT to_page, depth + 1
    FROM reached JOIN links ON from_page = page
    WHERE to_page NOT IN (SELECT page FROM recurring.reached)
)
SELECT page, depth FROM (SELECT DISTINCT page FROM pages) LEFT JOIN reached USING (page)
