-- Hourly views and visitors before each hour closed, and the views that came after.
WITH clocked AS (
    SELECT *, max(ts) OVER earlier AS clock
    FROM behavior_events
    WINDOW earlier AS (ORDER BY arrival_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
views AS (
    SELECT user_id, (floor(ts / 3600)::BIGINT + 1) * 3600000 AS window_end,
           clock IS NULL OR clock * 1000 < window_end AS kept
    FROM clocked
    WHERE behavior = 'pv' AND ts IS NOT NULL
)
SELECT window_end, count(*) FILTER (kept) AS pv, count(DISTINCT user_id) FILTER (kept) AS uv,
       count(*) FILTER (NOT kept) AS dropped
FROM views
GROUP BY window_end
