-- PageRank over the moves between pages, after 20 steps.
WITH RECURSIVE pages AS (
    SELECT *, regexp_extract(url, '^[^?#]*') AS page
    FROM access_events
    WHERE http_method = 'GET' AND ip IS NOT NULL AND url IS NOT NULL AND ts_ms IS NOT NULL
      AND NOT regexp_matches(
          page, '\.([cC][sS][sS]|[jJ][sS]|[iI][cC][oO]|[pP][nN][gG]|[jJ][pP][gG]|[gG][iI][fF])$')
),
steps AS (
    SELECT lag(page) OVER visit AS from_page, page AS to_page
    FROM pages
    WINDOW visit AS (PARTITION BY ip ORDER BY ts_ms, arrival_no)
    QUALIFY from_page <> to_page AND ts_ms - lag(ts_ms) OVER visit <= 1800000
),
transitions AS MATERIALIZED (
    SELECT from_page, to_page, count(*) AS moves,
           count(*) / sum(count(*)) OVER (PARTITION BY from_page) AS share
    FROM steps
    GROUP BY from_page, to_page
),
nodes AS MATERIALIZED (
    SELECT page, page NOT IN (SELECT from_page FROM steps) AS is_dead_end, count(*) OVER () AS n
    FROM (SELECT from_page AS page FROM steps UNION SELECT to_page FROM steps)
),
scores AS (
    SELECT 0 AS step, page, 1 / n AS score FROM nodes
    UNION ALL
    SELECT step + 1, page,
           0.15 / n + 0.85 * coalesce(received, 0)
           + 0.85 * sum(CASE WHEN is_dead_end THEN score ELSE 0 END) OVER () / n
    FROM scores JOIN nodes USING (page)
    LEFT JOIN (
        SELECT to_page AS page, sum(score * share) AS received
        FROM transitions JOIN scores ON scores.page = from_page
        GROUP BY to_page
    ) USING (page)
    WHERE step < 20
)
SELECT page, score FROM scores WHERE step = 20
