-- Each shop line as loaded, as repaired, or as left in the quarantine.
WITH trimmed AS (
    SELECT arrival_no,
           [trim(field, ' "') FOR field IN string_split(replace(raw_line, ';', ','), ',')] AS f
    FROM behavior_lines
),
readings AS (
    SELECT arrival_no, 'loaded' AS status, string_split(raw_line, ',') AS f FROM behavior_lines
    UNION ALL
    SELECT arrival_no, 'repaired',
           f[:4] || [CASE WHEN regexp_full_match(f[5], '[0-9]{13}') THEN f[5][:10] ELSE f[5] END]
    FROM trimmed
),
valid AS (
    SELECT arrival_no, status, TRY_CAST(f[1] AS BIGINT) AS user_id,
           TRY_CAST(f[2] AS BIGINT) AS item_id, TRY_CAST(f[3] AS INTEGER) AS category_id,
           f[4] AS behavior, TRY_CAST(f[5] AS BIGINT) AS ts
    FROM readings
    WHERE regexp_full_match(f[1] || ',' || f[2] || ',' || f[3] || ',' || f[5] || ',',
                            '([+-]?[0-9]+,){4}')
      AND user_id IS NOT NULL AND item_id IS NOT NULL AND category_id IS NOT NULL
      AND ts BETWEEN 0 AND 9999999999
    QUALIFY row_number() OVER (PARTITION BY arrival_no ORDER BY status) = 1
)
SELECT arrival_no, coalesce(status, 'quarantined') AS status, user_id, item_id, category_id,
       behavior, ts, CASE WHEN valid.status IS NULL THEN raw_line END AS raw_line
FROM behavior_lines LEFT JOIN valid USING (arrival_no)
