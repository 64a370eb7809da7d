-- Views and visitors by hour, day and overall, per category and overall.
WITH views AS (
    SELECT * FROM behavior_events
    WHERE behavior = 'pv' AND ts IS NOT NULL
),
spans AS (
    SELECT user_id, category_id,
           unnest([strftime(epoch_ms(ts * 1000), '%Y-%m-%d %H'),
                   strftime(epoch_ms(ts * 1000), '%Y-%m-%d'), 'all']) AS span
    FROM views
),
cells AS (
    SELECT user_id, span, unnest([coalesce(category_id::VARCHAR, 'unknown'), 'all']) AS category
    FROM spans
)
SELECT span, category, count(*) AS pv, count(DISTINCT user_id) AS uv FROM cells GROUP BY ALL
