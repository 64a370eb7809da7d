-- Daily, new, trailing-week and cumulative visitors.
WITH views AS (
    SELECT * FROM behavior_events
    WHERE behavior = 'pv' AND user_id IS NOT NULL AND ts IS NOT NULL
),
active AS (
    SELECT DISTINCT user_id, epoch_ms(ts * 1000)::DATE AS seen_on FROM views
),
members AS (
    SELECT user_id, min(seen_on) AS cohort_date FROM active GROUP BY user_id
),
dates AS (
    SELECT DISTINCT seen_on AS event_date FROM active
)
SELECT event_date, count(DISTINCT user_id) FILTER (seen_on = event_date) AS uv,
       count(DISTINCT user_id) FILTER (cohort_date = event_date) AS new_uv,
       count(DISTINCT user_id) FILTER (seen_on >= event_date - 6) AS week_uv,
       count(DISTINCT user_id) AS total_uv
FROM active JOIN members USING (user_id) JOIN dates ON seen_on <= event_date
GROUP BY event_date
