-- Each shopper's profile, in one pass over all events.
SELECT user_id, min(ts) AS first_ts, max(ts) AS last_ts,
       count(*) FILTER (behavior = 'pv') AS pv, count(*) FILTER (behavior = 'cart') AS carts,
       count(*) FILTER (behavior = 'fav') AS favs, count(*) FILTER (behavior = 'buy') AS buys,
       arg_max(item_id, (ts, arrival_no)) FILTER (item_id IS NOT NULL) AS last_item_id
FROM behavior_events
WHERE user_id IS NOT NULL AND ts IS NOT NULL
GROUP BY user_id
