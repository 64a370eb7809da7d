-- Each hour's peak of online users. The number can only rise at a view or as an hour begins.
WITH views AS (
    SELECT * FROM behavior_events
    WHERE behavior = 'pv' AND user_id IS NOT NULL AND ts IS NOT NULL
),
moments AS (
    SELECT ts AS moment FROM views
    UNION
    SELECT (floor(ts / 3600)::BIGINT + 1) * 3600 FROM views
),
online AS (
    SELECT moment, count(DISTINCT user_id) AS users
    FROM moments JOIN views ON ts <= moment AND moment < ts + 300
    GROUP BY moment
)
SELECT (floor(moment / 3600)::BIGINT + 1) * 3600000 AS window_end, users AS peak_users,
       moment AS peak_ts
FROM online
QUALIFY row_number() OVER (PARTITION BY window_end ORDER BY users DESC, moment) = 1
