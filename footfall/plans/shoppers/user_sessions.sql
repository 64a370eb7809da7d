-- Each shopper's sessions, cut after 30 idle minutes.
WITH marked AS (
    SELECT *, coalesce(ts - lag(ts) OVER history > 1800, true) AS opens
    FROM behavior_events
    WHERE user_id IS NOT NULL AND ts IS NOT NULL
    WINDOW history AS (PARTITION BY user_id ORDER BY ts)
),
numbered AS (
    SELECT *, sum(opens::INTEGER) OVER (PARTITION BY user_id ORDER BY ts) AS session_no FROM marked
)
SELECT user_id, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS n_events,
       count(*) FILTER (behavior = 'pv') AS pv, count(*) FILTER (behavior = 'buy') AS buys,
       count(DISTINCT item_id) AS n_items
FROM numbered
GROUP BY user_id, session_no
