-- Every published version of each sliding window's five most requested URLs.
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
    SELECT *, max(ts_ms) OVER earlier AS clock
    FROM valid
    WINDOW earlier AS (ORDER BY arrival_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
-- The end of input acts as one last rise of the clock.
rises AS (
    SELECT arrival_no, ts_ms FROM clocked WHERE clock IS NULL OR ts_ms > clock
    UNION ALL
    SELECT 9223372036854775807, 9223372036854775807
),
counted AS (
    SELECT arrival_no, url, (floor(ts_ms / 5000)::BIGINT + i) * 5000 AS window_end
    FROM clocked, range(1, 121) AS offsets(i)
    WHERE http_method = 'GET' AND (clock IS NULL OR clock < window_end + 61000)
),
added AS (
    SELECT window_end, url, greatest(soonest.arrival_no, due.arrival_no) AS published_by,
           count(*) AS cnt
    FROM counted
    ASOF JOIN rises AS soonest ON counted.arrival_no <= soonest.arrival_no
    ASOF JOIN rises AS due ON window_end + 1000 < due.ts_ms
    GROUP BY ALL
),
publications AS (
    SELECT *, row_number() OVER (PARTITION BY window_end ORDER BY published_by) - 1 AS revision
    FROM (SELECT DISTINCT window_end, published_by FROM added)
),
counts AS (
    SELECT window_end, revision, url, sum(cnt)::BIGINT AS cnt
    FROM publications JOIN added USING (window_end)
    WHERE added.published_by <= publications.published_by
    GROUP BY ALL
)
SELECT window_end, revision,
       row_number() OVER (PARTITION BY window_end, revision ORDER BY cnt DESC, url) AS rk,
       url, cnt
FROM counts
QUALIFY rk <= 5
