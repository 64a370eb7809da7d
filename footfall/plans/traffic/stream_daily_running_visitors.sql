-- Each day's views and visitors up to the end of each hour.
WITH views AS (
    SELECT * FROM behavior_events
    WHERE behavior = 'pv' AND ts IS NOT NULL
),
hours AS (
    SELECT DISTINCT (floor(ts / 3600)::BIGINT + 1) * 3600000 AS window_end,
           floor(ts / 86400) AS day_no
    FROM views
)
SELECT window_end, count(*) AS day_pv, count(DISTINCT user_id) AS day_uv
FROM hours JOIN views ON floor(ts / 86400) = day_no AND ts * 1000 < window_end
GROUP BY window_end
