-- The ranks at which a window's first firing and its complete data name different URLs.
WITH clocked AS (
    SELECT *, max(ts_ms) OVER earlier - 1000 AS watermark_ms
    FROM access_events
    WINDOW earlier AS (ORDER BY arrival_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
requests AS (
    SELECT * FROM clocked WHERE http_method = 'GET' AND url IS NOT NULL AND ts_ms IS NOT NULL
),
windowed AS (
    SELECT *, (floor(ts_ms / 5000)::BIGINT + i) * 5000 AS window_end
    FROM requests, range(1, 121) AS offsets(i)
),
first_counts AS (
    SELECT window_end, url, count(*) AS cnt
    FROM windowed
    WHERE watermark_ms IS NULL OR watermark_ms < window_end - 1
    GROUP BY ALL
),
full_counts AS (
    SELECT window_end, url, count(*) AS cnt
    FROM windowed
    GROUP BY ALL
),
first_ranking AS (
    SELECT window_end,
           row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, url) AS rk,
           url, cnt
    FROM first_counts
    QUALIFY rk <= 5
),
full_ranking AS (
    SELECT window_end,
           row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, url) AS rk,
           url, cnt
    FROM full_counts
    QUALIFY rk <= 5
)
SELECT window_end, rk, a.url AS first_url, a.cnt AS first_cnt, b.url AS full_url, b.cnt AS full_cnt
FROM full_ranking AS b LEFT JOIN first_ranking AS a USING (window_end, rk)
WHERE a.url IS DISTINCT FROM b.url
