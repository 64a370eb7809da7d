-- Journeys from a view to interest and on to a purchase, per category.
WITH used AS (
    SELECT * FROM behavior_events
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND category_id IS NOT NULL AND ts IS NOT NULL
),
starts AS (
    SELECT * FROM used
    WHERE behavior = 'pv'
    QUALIFY row_number() OVER (PARTITION BY user_id, item_id ORDER BY ts, arrival_no) = 1
),
interests AS (
    SELECT s.*, (
        SELECT min(e.ts) FROM used AS e
        WHERE e.user_id = s.user_id AND e.item_id = s.item_id AND e.ts >= s.ts
          AND e.behavior IN ('cart', 'fav')
    ) AS interest_ts
    FROM starts AS s
),
journeys AS (
    SELECT s.*, EXISTS (
        SELECT 1 FROM used AS e
        WHERE e.user_id = s.user_id AND e.item_id = s.item_id AND e.ts >= s.interest_ts
          AND e.behavior = 'buy'
    ) AS bought
    FROM interests AS s
)
SELECT category_id, count(*) AS viewed, count(interest_ts) AS interested,
       count(*) FILTER (bought) AS converted, converted / viewed AS conversion_rate
FROM journeys
GROUP BY category_id
