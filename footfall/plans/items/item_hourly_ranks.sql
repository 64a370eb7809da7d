-- The position of every viewed item in each hour.
WITH views AS (
    SELECT * FROM behavior_events
    WHERE behavior = 'pv' AND item_id IS NOT NULL AND ts IS NOT NULL
),
counts AS (
    SELECT (floor(ts / 3600)::BIGINT + 1) * 3600000 AS window_end, item_id, count(*) AS cnt
    FROM views
    GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, item_id) AS rk
FROM counts
