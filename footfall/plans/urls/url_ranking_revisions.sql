-- Each window's top five after each of its revisions.
WITH updates AS (
    SELECT DISTINCT * FROM url_count_updates
    WHERE url IS NOT NULL AND window_end IS NOT NULL AND cnt IS NOT NULL
),
revisions AS (
    SELECT DISTINCT window_end, revision FROM updates
),
counts AS (
    SELECT r.window_end, r.revision, u.url, arg_max(u.cnt, (u.revision, u.update_no)) AS cnt
    FROM revisions AS r
    JOIN updates AS u ON u.window_end = r.window_end AND u.revision <= r.revision
    GROUP BY ALL
)
SELECT window_end, revision,
       row_number() OVER (PARTITION BY window_end, revision ORDER BY cnt DESC, url) AS rk,
       url, cnt
FROM counts
QUALIFY rk <= 5
