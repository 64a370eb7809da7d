-- Each request's place in a feed of ascending time that waits for the slowest server.
WITH used AS (
    SELECT arrival_no, server_id, ts_ms
    FROM server_requests
    WHERE server_id IS NOT NULL AND ts_ms IS NOT NULL
),
clocks AS (
    SELECT arrival_no,
           max(CASE WHEN server_id = id THEN ts_ms END) OVER (PARTITION BY id ORDER BY arrival_no)
               AS clock
    FROM used, (SELECT DISTINCT server_id AS id FROM used)
),
watermarks AS (
    SELECT arrival_no, max(min(clock) - 1000) OVER (ORDER BY arrival_no) AS watermark
    FROM clocks
    GROUP BY arrival_no
),
judged AS (
    SELECT used.*, coalesce(ts_ms <= lag(watermark) OVER (ORDER BY arrival_no), false) AS is_late
    FROM used JOIN watermarks USING (arrival_no)
),
rises AS (
    SELECT watermark, min(arrival_no) AS reached_by FROM watermarks GROUP BY watermark
)
SELECT arrival_no, server_id, ts_ms,
       CASE WHEN NOT is_late
           THEN row_number() OVER (PARTITION BY is_late ORDER BY ts_ms, arrival_no)
       END AS seq_no,
       CASE WHEN NOT is_late THEN reached_by END AS released_by
FROM judged ASOF LEFT JOIN rises ON ts_ms <= watermark
