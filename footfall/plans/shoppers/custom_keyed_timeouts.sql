-- The carts that were not bought within an hour.
WITH used AS (
    SELECT * FROM behavior_events
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND ts IS NOT NULL
)
SELECT arrival_no, user_id, item_id, ts + 3600 AS deadline_ts
FROM used AS cart
WHERE behavior = 'cart' AND NOT EXISTS (
    SELECT 1 FROM used AS buy
    WHERE buy.behavior = 'buy' AND buy.user_id = cart.user_id AND buy.item_id = cart.item_id
      AND buy.ts BETWEEN cart.ts AND cart.ts + 3600
)
