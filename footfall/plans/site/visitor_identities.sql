-- Login names joined into identities through the addresses that they share.
WITH RECURSIVE logins AS (
    SELECT DISTINCT ip, user_id FROM access_events
    WHERE ip NOT IN ('', '-') AND user_id NOT IN ('', '-')
),
links AS MATERIALIZED (
    SELECT * FROM logins QUALIFY count(*) OVER (PARTITION BY ip) <= 20
),
connected AS (
    SELECT user_id, user_id AS other FROM logins
    UNION
    SELECT c.user_id, b.user_id
    FROM connected AS c JOIN links AS a ON a.user_id = c.other JOIN links AS b ON b.ip = a.ip
)
SELECT c.user_id, min(other) AS identity_id, count(DISTINCT other) AS n_names,
       count(DISTINCT ip) AS n_ips
FROM connected AS c LEFT JOIN links ON links.user_id = other
GROUP BY c.user_id
