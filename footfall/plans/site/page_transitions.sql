-- The moves from each page to each other page.
WITH pages AS (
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
)
SELECT from_page, to_page, count(*) AS moves,
       count(*) / sum(count(*)) OVER (PARTITION BY from_page) AS share
FROM steps
GROUP BY from_page, to_page
