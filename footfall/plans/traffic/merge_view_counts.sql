-- Each hour's total over its distinct messages.
WITH messages AS (
    SELECT DISTINCT partial_no, window_end, cnt FROM view_count_partials
    WHERE window_end IS NOT NULL AND cnt IS NOT NULL
)
SELECT window_end, sum(cnt)::BIGINT AS pv, count(*) AS messages FROM messages GROUP BY window_end
