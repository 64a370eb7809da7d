-- Each hour's requests by class of lateness.
WITH clocked AS (
    SELECT *, max(ts_ms) OVER earlier - 1000 AS watermark_ms
    FROM access_events
    WINDOW earlier AS (ORDER BY arrival_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
requests AS (
    SELECT * FROM clocked WHERE http_method = 'GET' AND url IS NOT NULL AND ts_ms IS NOT NULL
),
delays AS (
    SELECT ts_ms, watermark_ms - floor(ts_ms / 5000)::BIGINT * 5000 AS delay FROM requests
),
counts AS (
    SELECT (floor(ts_ms / 3600000)::BIGINT + 1) * 3600000 AS window_end,
           CASE WHEN delay >= 659999 THEN 'too_late'
                WHEN delay >= 64999 THEN 'partly_dropped'
                WHEN delay >= 4999 THEN 'late_accepted'
                ELSE 'on_time'
           END AS lateness,
           count(*) AS requests
    FROM delays
    GROUP BY ALL
)
SELECT *, requests / sum(requests) OVER (PARTITION BY window_end) AS share FROM counts
