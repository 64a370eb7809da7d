-- The clients with 30 or more requests in a sliding minute.
SELECT (floor(ts_ms / 5000)::BIGINT + i) * 5000 AS window_end, ip,
       count(*) AS requests, count(DISTINCT url) AS n_urls
FROM access_events, range(1, 13) AS offsets(i)
WHERE ip IS NOT NULL AND ts_ms IS NOT NULL
GROUP BY window_end, ip
HAVING requests >= 30
