-- The five items with the most distinct viewers in each sliding hour.
WITH views AS (
    SELECT * FROM behavior_events
    WHERE behavior = 'pv' AND user_id IS NOT NULL AND item_id IS NOT NULL AND ts IS NOT NULL
),
counts AS (
    SELECT (floor(ts / 300)::BIGINT + i) * 300000 AS window_end, item_id,
           count(DISTINCT user_id) AS uv, count(*) AS pv
    FROM views, range(1, 13) AS offsets(i)
    GROUP BY ALL
)
SELECT window_end, row_number() OVER (PARTITION BY window_end ORDER BY uv DESC, item_id) AS rk,
       item_id, uv, pv
FROM counts
QUALIFY rk <= 5
