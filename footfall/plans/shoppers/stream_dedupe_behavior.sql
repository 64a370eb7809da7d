-- Each distinct shop event that has a time.
SELECT DISTINCT user_id, item_id, category_id, behavior, ts
FROM behavior_events
WHERE ts IS NOT NULL
