-- How many visitors viewed each category once, twice and so on in each sliding hour.
WITH per_user AS (
    SELECT (floor(ts / 300)::BIGINT + i) * 300000 AS window_end, category_id, user_id,
           count(*) AS n_views
    FROM behavior_events, range(1, 13) AS offsets(i)
    WHERE behavior = 'pv' AND user_id IS NOT NULL AND category_id IS NOT NULL AND ts IS NOT NULL
    GROUP BY ALL
),
bars AS (
    SELECT window_end, category_id, n_views, count(*) AS visitors FROM per_user GROUP BY ALL
)
SELECT *, visitors / sum(visitors) OVER (PARTITION BY window_end, category_id) AS share
FROM bars
