-- The sliding item ranking that the changelog folds into.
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
counts AS (
    SELECT (floor(ts / 300)::BIGINT + i) * 300000 AS window_end, item_id, count(*) AS cnt
    FROM valid, range(1, 13) AS offsets(i)
    WHERE behavior = 'pv'
    GROUP BY ALL
),
ranking AS (
    SELECT window_end,
           row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, item_id) AS rk,
           item_id, cnt
    FROM counts
    QUALIFY rk <= 5
)
SELECT rk, item_id, cnt, epoch_ms(window_end) AS window_end FROM ranking
