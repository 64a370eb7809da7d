-- The five most viewed items inside every category and hour.
WITH views AS (
    SELECT * FROM behavior_events
    WHERE behavior = 'pv' AND category_id IS NOT NULL AND item_id IS NOT NULL AND ts IS NOT NULL
),
counts AS (
    SELECT (floor(ts / 3600)::BIGINT + 1) * 3600000 AS window_end, category_id, item_id,
           count(*) AS cnt
    FROM views
    GROUP BY ALL
)
SELECT window_end, category_id, row_number() OVER (category ORDER BY cnt DESC, item_id) AS rk,
       item_id, cnt, (sum(cnt) OVER category)::BIGINT AS category_pv
FROM counts
WINDOW category AS (PARTITION BY window_end, category_id)
QUALIFY rk <= 5
