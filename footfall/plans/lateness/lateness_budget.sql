-- What each candidate allowed lateness would lose.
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
candidates AS (
    SELECT unnest([0, 10, 60, 300, 900, 3600])::BIGINT AS lateness_s
),
misses AS (
    SELECT lateness_s, arrival_no,
           count(*) FILTER (watermark_ms >= window_end + 1000 * lateness_s - 1) AS missed
    FROM windowed, candidates
    GROUP BY ALL
)
SELECT lateness_s, count(*) FILTER (missed = 0) AS complete,
       count(*) FILTER (missed BETWEEN 1 AND 119) AS partly_dropped,
       count(*) FILTER (missed = 120) AS too_late,
       coalesce(sum(missed), 0)::BIGINT AS missed_windows
FROM candidates LEFT JOIN misses USING (lateness_s)
GROUP BY lateness_s
