-- Each item's chance of leading to a purchase within 20 steps.
WITH RECURSIVE used AS (
    SELECT * FROM behavior_events
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND ts IS NOT NULL
),
followed AS (
    SELECT item_id, behavior, lead(ts) OVER history - ts <= 1800 AS goes_on,
           lead(behavior) OVER history AS next_behavior, lead(item_id) OVER history AS next_item
    FROM used
    WHERE behavior IN ('pv', 'buy')
    WINDOW history AS (PARTITION BY user_id ORDER BY ts, arrival_no)
),
outcomes AS MATERIALIZED (
    SELECT * FROM followed WHERE behavior = 'pv'
),
chances AS (
    SELECT 0 AS step, item_id, count(*) AS pv, 0::DOUBLE AS chance FROM outcomes GROUP BY item_id
    UNION ALL
    SELECT own.step + 1, o.item_id, count(*),
           avg(CASE WHEN goes_on AND next_behavior = 'buy' THEN 1
                    WHEN goes_on THEN target.chance
                    ELSE 0 END)
    FROM outcomes AS o
    JOIN chances AS own ON own.item_id = o.item_id
    LEFT JOIN chances AS target ON target.item_id = o.next_item
    WHERE own.step < 20
    GROUP BY own.step, o.item_id
)
SELECT item_id, pv, chance FROM chances WHERE step = 20
