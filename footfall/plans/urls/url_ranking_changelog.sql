-- The additions and retractions that lead from each revision's ranking to the next.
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
),
ranking AS (
    SELECT window_end, revision,
           row_number() OVER (PARTITION BY window_end, revision ORDER BY cnt DESC, url) AS rk,
           url, cnt
    FROM counts
    QUALIFY rk <= 5
),
changed AS (
    SELECT *, lag(url) OVER slot AS old_url, lag(cnt) OVER slot AS old_cnt
    FROM ranking
    WINDOW slot AS (PARTITION BY window_end, rk ORDER BY revision)
    QUALIFY old_url IS NULL OR old_url <> url OR old_cnt <> cnt
)
SELECT window_end, revision, rk, true AS is_add, url, cnt FROM changed
UNION ALL
SELECT window_end, revision, rk, false, old_url, old_cnt FROM changed WHERE old_url IS NOT NULL
