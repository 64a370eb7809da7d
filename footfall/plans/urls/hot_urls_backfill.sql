-- The five most requested URLs of each sliding window, over all stored requests.
WITH requests AS (
    SELECT * FROM access_events WHERE http_method = 'GET' AND url IS NOT NULL AND ts_ms IS NOT NULL
),
windowed AS (
    SELECT *, (floor(ts_ms / 5000)::BIGINT + i) * 5000 AS window_end
    FROM requests, range(1, 121) AS offsets(i)
),
counts AS (
    SELECT window_end, url, count(*) AS cnt
    FROM windowed
    GROUP BY ALL
)
SELECT window_end,
       row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, url) AS rk,
       url, cnt
FROM counts
QUALIFY rk <= 5
