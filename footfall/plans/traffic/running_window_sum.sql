-- Each message with its hour's total so far.
WITH messages AS (
    SELECT DISTINCT partial_no, window_end, cnt FROM view_count_partials
    WHERE window_end IS NOT NULL AND cnt IS NOT NULL
)
SELECT *, (sum(cnt) OVER (PARTITION BY window_end ORDER BY partial_no))::BIGINT AS running_pv
FROM messages
