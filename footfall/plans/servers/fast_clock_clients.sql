-- The clients whose times lead their neighbours' in the log, and the requests they make look late.
WITH judged AS (
    SELECT ip, ts_ms, ts_ms - quantile_disc(ts_ms, 0.5) OVER around AS lead_ms,
           max({'ts_ms': ts_ms, 'earliness': -arrival_no, 'ip': ip}) OVER earlier AS record
    FROM server_requests
    WHERE server_id IS NOT NULL AND ip IS NOT NULL AND ts_ms IS NOT NULL
    WINDOW log AS (PARTITION BY server_id ORDER BY arrival_no),
           around AS (log ROWS BETWEEN 10 PRECEDING AND 10 FOLLOWING),
           earlier AS (log ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
fast AS (
    SELECT ip, count(*) AS requests, quantile_disc(lead_ms, 0.5) AS lead_ms
    FROM judged
    GROUP BY ip
    HAVING requests >= 5 AND 4 * count_if(judged.lead_ms > 1000) >= 3 * requests
)
SELECT *, (
    SELECT count(*)
    FROM judged
    WHERE record.ip = fast.ip AND judged.ip <> fast.ip AND ts_ms < record.ts_ms - 1000
) AS made_late
FROM fast
