-- The rows of both typed feeds that fail each check.
WITH shop AS (
    SELECT 'behavior_events' AS feed, count(*) AS total,
           count(*) - count(user_id) AS null_user_id,
           count(*) - count(item_id) AS null_item_id,
           count(*) - count(category_id) AS null_category_id,
           count(*) - count(behavior) AS null_behavior,
           count(*) - count(ts) AS null_ts,
           count(*) FILTER (copy_no > 1) AS repeated,
           count(*) FILTER (ts < newest) AS out_of_order,
           count(*) FILTER (
               behavior NOT IN ('pv', 'cart', 'fav', 'buy')
           ) AS unknown_code
    FROM (
        SELECT *, max(ts) OVER (ORDER BY arrival_no) AS newest,
               row_number() OVER (
                   PARTITION BY user_id, item_id, category_id, behavior, ts ORDER BY arrival_no
               ) AS copy_no
        FROM behavior_events
    )
),
web AS (
    SELECT 'access_events' AS feed, count(*) AS total,
           count(*) - count(ip) AS null_ip,
           count(*) - count(user_id) AS null_user_id,
           count(*) - count(ts_ms) AS null_ts_ms,
           count(*) - count(http_method) AS null_http_method,
           count(*) - count(url) AS null_url,
           count(*) FILTER (copy_no > 1) AS repeated,
           count(*) FILTER (ts_ms < newest) AS out_of_order,
           count(*) FILTER (
               http_method NOT IN ('GET', 'POST', 'HEAD', 'PUT', 'OPTIONS', 'DELETE')
           ) AS unknown_code
    FROM (
        SELECT *, max(ts_ms) OVER (ORDER BY arrival_no) AS newest,
               row_number() OVER (
                   PARTITION BY ip, user_id, ts_ms, http_method, url ORDER BY arrival_no
               ) AS copy_no
        FROM access_events
    )
)
SELECT feed, check_name, failed, total
FROM (UNPIVOT shop ON COLUMNS(* EXCLUDE (feed, total)) INTO NAME check_name VALUE failed)
UNION ALL
SELECT feed, check_name, failed, total
FROM (UNPIVOT web ON COLUMNS(* EXCLUDE (feed, total)) INTO NAME check_name VALUE failed)
