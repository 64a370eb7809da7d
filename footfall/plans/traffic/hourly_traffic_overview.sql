-- Per hour: views, visitors, the hottest item and the change against the day before.
WITH views AS (
    SELECT * FROM behavior_events
    WHERE behavior = 'pv' AND ts IS NOT NULL
),
hours AS (
    SELECT (floor(ts / 3600)::BIGINT + 1) * 3600000 AS window_end,
           count(*) AS pv, count(DISTINCT user_id) AS uv
    FROM views
    GROUP BY ALL
),
counts AS (
    SELECT (floor(ts / 3600)::BIGINT + 1) * 3600000 AS window_end, item_id, count(*) AS cnt
    FROM views
    WHERE item_id IS NOT NULL
    GROUP BY ALL
),
hottest AS (
    SELECT * FROM counts
    QUALIFY row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, item_id) = 1
)
SELECT today.window_end, today.pv, today.uv, today.pv / nullif(today.uv, 0) AS pv_per_visitor,
       item_id AS top_item_id, cnt / today.pv AS top_item_share,
       today.pv / yesterday.pv - 1 AS pv_change
FROM hours AS today
LEFT JOIN hottest ON hottest.window_end = today.window_end
LEFT JOIN hours AS yesterday ON yesterday.window_end = today.window_end - 86400000
