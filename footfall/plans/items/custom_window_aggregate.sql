-- The sum of the items' squared shares of each category's hourly views.
WITH views AS (
    SELECT * FROM behavior_events
    WHERE behavior = 'pv' AND category_id IS NOT NULL AND item_id IS NOT NULL AND ts IS NOT NULL
),
counts AS (
    SELECT (floor(ts / 3600)::BIGINT + 1) * 3600000 AS window_end, category_id, item_id,
           count(*) AS cnt
    FROM views
    GROUP BY ALL
),
shares AS (
    SELECT *, cnt / sum(cnt) OVER (PARTITION BY window_end, category_id) AS share FROM counts
)
SELECT window_end, category_id, sum(cnt)::BIGINT AS pv, sum(share * share) AS concentration
FROM shares
GROUP BY ALL
