-- For every item, the five items that most users viewed close to it.
WITH views AS (
    SELECT * FROM behavior_events
    WHERE behavior = 'pv' AND user_id IS NOT NULL AND item_id IS NOT NULL AND ts IS NOT NULL
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts, arrival_no) AS view_no FROM views
),
reaching AS (
    SELECT *, view_no + i AS other_no FROM numbered, range(-3, 4) AS offsets(i)
),
links AS (
    SELECT a.item_id, b.item_id AS other_item_id, count(DISTINCT a.user_id) AS n_users
    FROM reaching AS a JOIN numbered AS b ON a.user_id = b.user_id AND a.other_no = b.view_no
    WHERE a.item_id <> b.item_id AND abs(a.ts - b.ts) <= 1800
    GROUP BY ALL
    HAVING n_users >= 2
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY n_users DESC, other_item_id) AS rk,
       other_item_id, n_users
FROM links
QUALIFY rk <= 5
