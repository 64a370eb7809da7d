-- How many of each day's new visitors are active on later days.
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
sizes AS (
    SELECT cohort_date, count(*) AS cohort_size FROM members GROUP BY cohort_date
)
SELECT cohort_date, seen_on - cohort_date AS day_offset, count(*) AS active_users, cohort_size,
       count(*) / cohort_size AS retention
FROM active JOIN members USING (user_id) JOIN sizes USING (cohort_date)
GROUP BY cohort_date, day_offset, cohort_size
