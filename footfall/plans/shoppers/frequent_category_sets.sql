-- The sets of categories in at least 0.5% of the baskets, and in at least three.
WITH RECURSIVE baskets AS (
    SELECT DISTINCT user_id, category_id FROM behavior_events
    WHERE behavior IN ('cart', 'buy') AND user_id IS NOT NULL AND category_id IS NOT NULL
),
contained AS (
    SELECT DISTINCT user_id, []::INTEGER[] AS categories FROM baskets
    UNION ALL
    SELECT user_id, list_append(categories, category_id) AS longer
    FROM contained JOIN baskets USING (user_id)
    WHERE len(categories) = 0 OR category_id > categories[-1]
    QUALIFY count(*) OVER (PARTITION BY longer)
        >= (SELECT greatest(3, count(DISTINCT user_id) / 200) FROM baskets)
)
SELECT array_to_string(categories, ',') AS category_ids, len(categories) AS set_size,
       count(*) AS n_users
FROM contained
WHERE len(categories) > 0
GROUP BY categories
