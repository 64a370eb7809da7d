-- Each sliding hour's item ranking as text.
WITH views AS (
    SELECT * FROM behavior_events
    WHERE behavior = 'pv' AND item_id IS NOT NULL AND ts IS NOT NULL
),
counts AS (
    SELECT (floor(ts / 300)::BIGINT + i) * 300000 AS window_end, item_id, count(*) AS cnt
    FROM views, range(1, 13) AS offsets(i)
    GROUP BY ALL
),
ranking AS (
    SELECT window_end,
           row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, item_id) AS rk,
           item_id, cnt
    FROM counts
    QUALIFY rk <= 5
)
SELECT window_end,
       repeat('=', 18) || ' ' || strftime(epoch_ms(window_end), '%Y-%m-%d %H:%M:%S.%g')[:-3]
       || ' ' || repeat('=', 24) || E'\n\n'
       || string_agg('No: ' || rk || E'\titemId: ' || item_id || E'\tcount: ' || cnt
                     || E'\twindowEnd: ' || window_end || E'\n\n', '' ORDER BY rk)
       || repeat('=', 60) || E'\n\n' AS report
FROM ranking
GROUP BY window_end
