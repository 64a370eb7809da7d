-- Requests and distinct clients at or below every path prefix.
WITH paths AS (
    SELECT ip, regexp_extract_all(regexp_extract(url, '^[^?#]*'), '[^/]+') AS segments
    FROM access_events
    WHERE http_method = 'GET' AND url IS NOT NULL
),
prefixes AS (
    SELECT *, unnest(range(len(segments) + 1)) AS depth FROM paths
)
SELECT '/' || coalesce(array_to_string(segments[:depth], '/'), '') AS path_prefix, depth,
       count(*) AS requests, count(DISTINCT ip) AS clients
FROM prefixes
GROUP BY ALL
