-- Each unbroken stay of an item in the top five.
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
marked AS (
    SELECT *, lag(window_end) OVER stays IS DISTINCT FROM window_end - 300000 AS enters
    FROM ranking
    WINDOW stays AS (PARTITION BY item_id ORDER BY window_end)
),
numbered AS (
    SELECT *, sum(enters::INTEGER) OVER (PARTITION BY item_id ORDER BY window_end) AS streak
    FROM marked
)
SELECT item_id, min(window_end) AS first_window_end, max(window_end) AS last_window_end,
       count(*) AS n_windows, min(rk) AS best_rk, max(cnt) AS peak_cnt
FROM numbered
GROUP BY item_id, streak
