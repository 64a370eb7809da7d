-- The valid log lines as typed requests, with the zone-corrected time.
WITH split AS (
    SELECT arrival_no, string_split(raw_line, ' ') AS f FROM access_lines
),
valid AS (
    SELECT arrival_no, f[1] AS ip, f[2] AS user_id, f[5] AS offset_text, f[6] AS http_method,
           f[7] AS url, epoch_ms(try_strptime(f[4], '%d/%m/%Y:%H:%M:%S')) AS ts_ms
    FROM split
    WHERE url <> '' AND ts_ms IS NOT NULL
      AND regexp_full_match(f[4], '\d\d/\d\d/\d{4}:([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
),
zoned AS (
    SELECT *,
           CASE WHEN regexp_full_match(offset_text, '[+-]\d\d[0-5]\d') AND offset_text[2:] <= '1800'
                THEN (offset_text[1] || '1')::BIGINT
                     * (offset_text[2:3]::BIGINT * 60 + offset_text[4:5]::BIGINT)
           END AS offset_minutes
    FROM valid
)
SELECT arrival_no, ip, user_id, ts_ms, http_method, url, epoch_ms(ts_ms) AS event_time,
       ts_ms - offset_minutes * 60000 AS zoned_ts_ms
FROM zoned
