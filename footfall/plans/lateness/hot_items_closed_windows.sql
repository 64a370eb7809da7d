-- The sliding item ranking over the views that came before each window closed.
WITH clocked AS (
    SELECT *, max(ts) OVER earlier AS clock
    FROM behavior_events
    WINDOW earlier AS (ORDER BY arrival_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
views AS (
    SELECT * FROM clocked
    WHERE behavior = 'pv' AND item_id IS NOT NULL AND ts IS NOT NULL
),
counts AS (
    SELECT (floor(ts / 300)::BIGINT + i) * 300000 AS window_end, item_id, count(*) AS cnt
    FROM views, range(1, 13) AS offsets(i)
    WHERE clock IS NULL OR clock * 1000 < window_end
    GROUP BY ALL
)
SELECT window_end,
       row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, item_id) AS rk,
       item_id, cnt
FROM counts
QUALIFY rk <= 5
