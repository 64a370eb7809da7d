-- The valid shop lines as typed events.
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
)
SELECT *, epoch_ms(ts * 1000) AS event_time FROM valid
