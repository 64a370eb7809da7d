-- The malformed lines of both raw feeds, with the first reason that applies.
WITH shop AS (
    SELECT 'behavior_lines' AS feed, arrival_no, raw_line, string_split(raw_line, ',') AS f,
           CASE WHEN len(f) < 5 THEN 'short'
                WHEN NOT regexp_full_match(concat_ws(',', f[1], f[2], f[3], f[5], ''),
                                           '([+-]?[0-9]+,){4}')
                     OR TRY_CAST(f[1] AS BIGINT) IS NULL OR TRY_CAST(f[2] AS BIGINT) IS NULL
                     OR TRY_CAST(f[3] AS INTEGER) IS NULL OR TRY_CAST(f[5] AS BIGINT) IS NULL
                     THEN 'number'
                WHEN TRY_CAST(f[5] AS BIGINT) NOT BETWEEN 0 AND 9999999999 THEN 'time'
           END AS reason
    FROM behavior_lines
),
web AS (
    SELECT 'access_lines' AS feed, arrival_no, raw_line, string_split(raw_line, ' ') AS f,
           CASE WHEN len(f) < 7 OR f[7] = '' THEN 'short'
                WHEN NOT regexp_full_match(f[4], '\d\d/\d\d/\d{4}:([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
                     OR try_strptime(f[4], '%d/%m/%Y:%H:%M:%S') IS NULL THEN 'time'
           END AS reason
    FROM access_lines
)
SELECT feed, arrival_no, raw_line, reason
FROM (SELECT * FROM shop UNION ALL SELECT * FROM web)
WHERE reason IS NOT NULL
