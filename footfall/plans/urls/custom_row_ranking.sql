-- The five most requested pages of each sliding window.
WITH pages AS (
    SELECT *, regexp_extract(url, '^[^?#]*') AS page
    FROM access_events
    WHERE http_method = 'GET' AND url IS NOT NULL AND ts_ms IS NOT NULL
      AND NOT regexp_matches(
          page, '\.([cC][sS][sS]|[jJ][sS]|[iI][cC][oO]|[pP][nN][gG]|[jJ][pP][gG]|[gG][iI][fF])$')
),
windowed AS (
    SELECT *, (floor(ts_ms / 5000)::BIGINT + i) * 5000 AS window_end
    FROM pages, range(1, 121) AS offsets(i)
),
counts AS (
    SELECT window_end, page, count(*) AS cnt
    FROM windowed
    GROUP BY ALL
)
SELECT window_end,
       row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, page) AS rk,
       page, cnt
FROM counts
QUALIFY rk <= 5
