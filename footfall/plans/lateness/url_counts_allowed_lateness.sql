-- Requests per URL and sliding window, without those that came after it expired.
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
)
SELECT window_end, url, count(*) AS cnt
FROM windowed
WHERE watermark_ms IS NULL OR watermark_ms < window_end + 59999
GROUP BY ALL
