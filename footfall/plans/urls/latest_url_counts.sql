-- The latest count per window and URL.
WITH updates AS (
    SELECT DISTINCT * FROM url_count_updates
    WHERE url IS NOT NULL AND window_end IS NOT NULL AND cnt IS NOT NULL
)
SELECT window_end, url, cnt, revision, update_no
FROM updates
QUALIFY row_number() OVER (
    PARTITION BY window_end, url ORDER BY revision DESC, update_no DESC
) = 1
