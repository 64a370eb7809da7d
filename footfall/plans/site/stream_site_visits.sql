-- Each client's visits, cut after 30 idle minutes.
WITH marked AS (
    SELECT *, coalesce(ts_ms - lag(ts_ms) OVER history > 1800000, true) AS opens
    FROM access_events
    WHERE ip IS NOT NULL AND ts_ms IS NOT NULL
    WINDOW history AS (PARTITION BY ip ORDER BY ts_ms)
),
numbered AS (
    SELECT *, sum(opens::INTEGER) OVER (PARTITION BY ip ORDER BY ts_ms) AS visit_no FROM marked
)
SELECT ip, min(ts_ms) AS start_ms, max(ts_ms) AS end_ms, count(*) AS requests,
       count(*) FILTER (http_method = 'GET') AS gets
FROM numbered
GROUP BY ip, visit_no
