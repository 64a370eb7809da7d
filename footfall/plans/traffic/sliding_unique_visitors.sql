-- Views and visitors of each sliding hour.
WITH views AS (
    SELECT * FROM behavior_events
    WHERE behavior = 'pv' AND ts IS NOT NULL
)
SELECT (floor(ts / 300)::BIGINT + i) * 300000 AS window_end,
       count(*) AS pv, count(DISTINCT user_id) AS uv
FROM views, range(1, 13) AS offsets(i)
GROUP BY ALL
