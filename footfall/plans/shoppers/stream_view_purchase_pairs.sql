-- Each purchase with each of the buyer's views of the item in the hour before.
WITH used AS (
    SELECT * FROM behavior_events
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND ts IS NOT NULL
)
SELECT b.arrival_no AS buy_arrival_no, v.arrival_no AS view_arrival_no, user_id, item_id,
       b.ts - v.ts AS seconds_between
FROM used AS b JOIN used AS v USING (user_id, item_id)
WHERE b.behavior = 'buy' AND v.behavior = 'pv' AND b.ts - v.ts BETWEEN 0 AND 3600
