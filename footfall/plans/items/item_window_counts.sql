-- The views of every item in every sliding hour.
WITH views AS (
    SELECT * FROM behavior_events
    WHERE behavior = 'pv' AND item_id IS NOT NULL AND ts IS NOT NULL
),
counts AS (
    SELECT (floor(ts / 300)::BIGINT + i) * 300000 AS window_end, item_id, count(*) AS cnt
    FROM views, range(1, 13) AS offsets(i)
    GROUP BY ALL
)
SELECT item_id, window_end, cnt FROM counts
