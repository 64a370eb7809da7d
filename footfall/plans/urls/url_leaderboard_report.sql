-- Each window's final URL ranking as text.
WITH updates AS (
    SELECT DISTINCT * FROM url_count_updates
    WHERE url IS NOT NULL AND window_end IS NOT NULL AND cnt IS NOT NULL
),
counts AS (
    SELECT window_end, url, cnt, revision, update_no
    FROM updates
    QUALIFY row_number() OVER (
        PARTITION BY window_end, url ORDER BY revision DESC, update_no DESC
    ) = 1
),
ranking AS (
    SELECT window_end,
           row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, url) AS rk,
           url, cnt
    FROM counts
    QUALIFY rk <= 5
)
SELECT window_end,
       repeat('=', 18) || ' ' || strftime(epoch_ms(window_end), '%Y-%m-%d %H:%M:%S.%g')[:-3]
       || ' ' || repeat('=', 24) || E'\n\n'
       || string_agg('No: ' || rk || E'\tpage: ' || url || E'\tcount: ' || cnt
                     || E'\twindowEnd: ' || window_end || E'\n\n', '' ORDER BY rk)
       || repeat('=', 60) || E'\n\n' AS report
FROM ranking
GROUP BY window_end
