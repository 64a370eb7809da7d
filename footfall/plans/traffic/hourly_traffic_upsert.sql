-- Hourly views and visitors, in one pass over all events.
WITH views AS (
    SELECT * FROM behavior_events
    WHERE behavior = 'pv' AND ts IS NOT NULL
)
SELECT (floor(ts / 3600)::BIGINT + 1) * 3600000 AS window_end,
       count(*) AS pv, count(DISTINCT user_id) AS uv
FROM views
GROUP BY ALL
