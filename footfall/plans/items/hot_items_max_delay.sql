-- Item rankings of windows that close a minute after their end, and the views that came later.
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
windowed AS (
    SELECT arrival_no, item_id, (ts // 300 + i) * 300000 AS window_end,
           coalesce(window_end + 60000 <= clock * 1000, false) AS missed
    FROM clocked, range(1, 13) AS offsets(i)
    WHERE behavior = 'pv'
),
counts AS (
    SELECT window_end, item_id, count(*) AS cnt FROM windowed WHERE NOT missed GROUP BY ALL
)
SELECT 'rank' AS kind, window_end,
       row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, item_id) AS rk,
       NULL::BIGINT AS arrival_no, item_id, cnt
FROM counts
QUALIFY rk <= 5
UNION ALL
SELECT 'late', max(window_end), NULL, arrival_no, item_id, count(*)
FROM windowed
WHERE missed
GROUP BY arrival_no, item_id
