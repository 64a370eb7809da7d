-- The minutes in which a URL's requests jump above its last ten minutes.
WITH counts AS (
    SELECT (floor(ts_ms / 60000)::BIGINT + 1) * 60000 AS window_end, url, count(*) AS cnt
    FROM access_events
    WHERE http_method = 'GET' AND url IS NOT NULL AND ts_ms IS NOT NULL
    GROUP BY ALL
)
SELECT *, coalesce(sum(cnt) OVER earlier, 0)::BIGINT AS previous_cnt
FROM counts
WINDOW earlier AS (
    PARTITION BY url ORDER BY window_end RANGE BETWEEN 600000 PRECEDING AND 60000 PRECEDING
)
QUALIFY cnt >= 5 AND 10 * cnt > 3 * previous_cnt
