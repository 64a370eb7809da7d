-- The views and visitors that each hour has when the first line passes its end.
WITH split AS (
    SELECT arrival_no, string_split(raw_line, ',') AS f FROM behavior_lines
),
valid AS (
    SELECT arrival_no, TRY_CAST(f[1] AS BIGINT) AS user_id, TRY_CAST(f[2] AS BIGINT) AS item_id,
           TRY_CAST(f[3] AS INTEGER) AS category_id, f[4] AS behavior,
           TRY_CAST(f[5] AS BIGINT) AS ts
    FROM split
    WHERE regexp_full_match(f[1] || ',' || f[2] || ',' || f[3] || ',' || f[5] || ',',
                            '([+-]?[0-9]+,){4}')
      AND user_id IS NOT NULL AND item_id IS NOT NULL AND category_id IS NOT NULL
      AND ts BETWEEN 0 AND 9999999999
),
clocked AS (
    SELECT *, max(ts) OVER earlier AS clock
    FROM valid
    WINDOW earlier AS (ORDER BY arrival_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
hours AS (
    SELECT (ts // 3600 + 1) * 3600000 AS window_end, count(*) AS pv, count(DISTINCT user_id) AS uv
    FROM clocked
    WHERE behavior = 'pv' AND (clock IS NULL OR clock * 1000 < window_end)
    GROUP BY ALL
)
SELECT *, (SELECT min(arrival_no) FROM valid WHERE ts * 1000 >= window_end) AS closed_by
FROM hours
