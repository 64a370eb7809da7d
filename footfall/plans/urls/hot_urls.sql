-- The five most requested URLs of each sliding window, after a minute of lateness.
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
clocked AS (
    SELECT *, max(ts_ms) OVER earlier - 1000 AS watermark_ms
    FROM valid
    WINDOW earlier AS (ORDER BY arrival_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
requests AS (
    SELECT * FROM clocked WHERE http_method = 'GET'
),
windowed AS (
    SELECT *, (floor(ts_ms / 5000)::BIGINT + i) * 5000 AS window_end
    FROM requests, range(1, 121) AS offsets(i)
),
counts AS (
    SELECT window_end, url, count(*) AS cnt
    FROM windowed
    WHERE watermark_ms IS NULL OR watermark_ms < window_end + 60000
    GROUP BY ALL
)
SELECT window_end,
       row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, url) AS rk,
       url, cnt
FROM counts
QUALIFY rk <= 5
