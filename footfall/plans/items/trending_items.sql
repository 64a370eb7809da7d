-- The five items of each sliding hour whose views rose most against the hour before.
WITH views AS (
    SELECT * FROM behavior_events
    WHERE behavior = 'pv' AND item_id IS NOT NULL AND ts IS NOT NULL
),
counts AS (
    SELECT (floor(ts / 300)::BIGINT + i) * 300000 AS window_end, item_id, count(*) AS cnt
    FROM views, range(1, 13) AS offsets(i)
    GROUP BY ALL
),
gains AS (
    SELECT later.*, coalesce(earlier.cnt, 0) AS previous_cnt, later.cnt - previous_cnt AS gain
    FROM counts AS later
    LEFT JOIN counts AS earlier
      ON earlier.item_id = later.item_id AND earlier.window_end = later.window_end - 3600000
)
SELECT window_end, row_number() OVER (PARTITION BY window_end ORDER BY gain DESC, item_id) AS rk,
       item_id, cnt, previous_cnt, gain
FROM gains
WHERE gain > 0
QUALIFY rk <= 5
