-- The size of the union of each hour's visitor sets.
WITH members AS (
    SELECT window_end, unnest(list_append(coalesce(users, []), NULL)) AS user_id
    FROM visitor_sets
    WHERE window_end IS NOT NULL
)
SELECT window_end, count(DISTINCT user_id) AS uv FROM members GROUP BY window_end
