-- The five most viewed items of each sliding hour, from stored events.
WITH views AS (
    SELECT * FROM behavior_events
    WHERE behavior = 'pv' AND item_id IS NOT NULL AND ts IS NOT NULL
),
counts AS (
    SELECT (floor(ts / 300)::BIGINT + i) * 300000 AS window_end, item_id, count(*) AS cnt
    FROM views, range(1, 13) AS offsets(i)
    GROUP BY ALL
)
SELECT window_end,
       row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, item_id) AS rk,
       item_id, cnt
FROM counts
QUALIFY rk <= 5
