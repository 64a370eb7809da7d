-- The events of items while they held each leaderboard rank, or none.
WITH views AS (
    SELECT * FROM behavior_events
    WHERE behavior = 'pv' AND item_id IS NOT NULL AND ts IS NOT NULL
),
counts AS (
    SELECT (floor(ts / 300)::BIGINT + i) * 300000 AS window_end, item_id, count(*) AS cnt
    FROM views, range(1, 13) AS offsets(i)
    GROUP BY ALL
),
ranking AS (
    SELECT window_end,
           row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, item_id) AS rk,
           item_id, cnt
    FROM counts
    QUALIFY rk <= 5
)
SELECT r.rk AS hot_rk,
       count(*) FILTER (behavior = 'pv') AS pv, count(*) FILTER (behavior = 'cart') AS carts,
       count(*) FILTER (behavior = 'fav') AS favs, count(*) FILTER (behavior = 'buy') AS buys,
       buys / nullif(pv, 0) AS buys_per_view
FROM behavior_events AS e
LEFT JOIN ranking AS r
  ON r.item_id = e.item_id AND r.window_end = floor(e.ts / 300)::BIGINT * 300000
WHERE e.item_id IS NOT NULL AND e.ts IS NOT NULL
GROUP BY r.rk
