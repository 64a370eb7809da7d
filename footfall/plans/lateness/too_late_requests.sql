-- The requests that came after all their windows had expired.
WITH clocked AS (
    SELECT *, max(ts_ms) OVER earlier - 1000 AS watermark_ms
    FROM access_events
    WINDOW earlier AS (ORDER BY arrival_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
requests AS (
    SELECT * FROM clocked WHERE http_method = 'GET' AND url IS NOT NULL AND ts_ms IS NOT NULL
)
SELECT * FROM requests WHERE watermark_ms >= floor(ts_ms / 5000)::BIGINT * 5000 + 659999
