-- Each hour's views and visitors in ten buckets.
WITH views AS (
    SELECT * FROM behavior_events
    WHERE behavior = 'pv' AND ts IS NOT NULL
)
SELECT (floor(ts / 3600)::BIGINT + 1) * 3600000 AS window_end,
       ((arrival_no % 10 + 10) % 10)::INTEGER AS salt,
       count(*) AS pv, count(DISTINCT user_id) AS set_size,
       coalesce(array_to_string(list_sort(list_distinct(list(user_id))), ','), '') AS user_ids
FROM views
GROUP BY window_end, salt
