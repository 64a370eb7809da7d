-- The visits that start at, end at or consist of each page.
WITH pages AS (
    SELECT *, regexp_extract(url, '^[^?#]*') AS page
    FROM access_events
    WHERE http_method = 'GET' AND ip IS NOT NULL AND url IS NOT NULL AND ts_ms IS NOT NULL
      AND NOT regexp_matches(
          page, '\.([cC][sS][sS]|[jJ][sS]|[iI][cC][oO]|[pP][nN][gG]|[jJ][pP][gG]|[gG][iI][fF])$')
),
marked AS (
    SELECT page, coalesce(ts_ms - lag(ts_ms) OVER visit > 1800000, true) AS enters,
           coalesce(lead(ts_ms) OVER visit - ts_ms > 1800000, true) AS leaves
    FROM pages
    WINDOW visit AS (PARTITION BY ip ORDER BY ts_ms, arrival_no)
)
SELECT page, count(*) FILTER (enters) AS entries, count(*) FILTER (leaves) AS exits,
       count(*) FILTER (enters AND leaves) AS bounces, bounces / nullif(entries, 0) AS bounce_rate
FROM marked
GROUP BY page
