-- Each purchase with the buyer's latest view of the item and the item's rank.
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
),
purchases AS (
    SELECT * FROM behavior_events
    WHERE behavior = 'buy' AND user_id IS NOT NULL AND item_id IS NOT NULL AND ts IS NOT NULL
)
SELECT p.arrival_no, p.user_id, p.item_id, p.ts, v.arrival_no AS view_arrival_no,
       p.ts - v.ts AS seconds_to_buy, r.rk AS hot_rk
FROM purchases AS p
LEFT JOIN views AS v ON v.user_id = p.user_id AND v.item_id = p.item_id AND v.ts <= p.ts
LEFT JOIN ranking AS r
  ON r.item_id = p.item_id AND r.window_end = floor(p.ts / 300)::BIGINT * 300000
QUALIFY row_number() OVER (PARTITION BY p.arrival_no ORDER BY v.ts DESC, v.arrival_no DESC) = 1
