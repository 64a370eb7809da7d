-- The fewest items that cover half of each category's hourly views.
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
SELECT window_end, category_id, row_number() OVER best_first AS rk, item_id, cnt,
       (sum(cnt) OVER best_first)::BIGINT AS covered
FROM counts
WINDOW best_first AS (PARTITION BY window_end, category_id ORDER BY cnt DESC, item_id)
QUALIFY 2 * (covered - cnt) < sum(cnt) OVER (PARTITION BY window_end, category_id)
