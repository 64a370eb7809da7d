-- For each page, the five pairs of moves by which most clients reached it.
WITH pages AS (
    SELECT *, regexp_extract(url, '^[^?#]*') AS page
    FROM access_events
    WHERE http_method = 'GET' AND ip IS NOT NULL AND url IS NOT NULL AND ts_ms IS NOT NULL
      AND NOT regexp_matches(
          page, '\.([cC][sS][sS]|[jJ][sS]|[iI][cC][oO]|[pP][nN][gG]|[jJ][pP][gG]|[gG][iI][fF])$')
),
arrivals AS (
    SELECT ip, page, lag(page, 2) OVER visit AS first_page, lag(page) OVER visit AS second_page
    FROM pages
    WINDOW visit AS (PARTITION BY ip ORDER BY ts_ms, arrival_no)
    QUALIFY first_page <> second_page AND second_page <> page
        AND lag(ts_ms) OVER visit - lag(ts_ms, 2) OVER visit <= 1800000
        AND ts_ms - lag(ts_ms) OVER visit <= 1800000
),
routes AS (
    SELECT page, first_page, second_page, count(DISTINCT ip) AS clients FROM arrivals GROUP BY ALL
)
SELECT page,
       row_number() OVER (PARTITION BY page ORDER BY clients DESC, first_page, second_page) AS rk,
       first_page, second_page, clients
FROM routes
QUALIFY rk <= 5
