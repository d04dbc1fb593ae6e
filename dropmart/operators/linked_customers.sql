-- Customer accounts connected by shared phone digits, directly or through others.
WITH RECURSIVE phones AS (
    SELECT DISTINCT user_id, regexp_replace(user_phone, '[^0-9]', '', 'g') AS digits
    FROM (SELECT user_id, user_phone FROM customer_phone UNION SELECT user_id, user_phone FROM order_export)
    WHERE user_id IS NOT NULL AND regexp_matches(user_phone, '[0-9]')
),
links AS (SELECT DISTINCT a.user_id AS a, b.user_id AS b FROM phones a JOIN phones b USING (digits)),
reached AS (
    SELECT a AS user_id, b AS other FROM links
    UNION
    SELECT reached.user_id, links.b FROM reached JOIN links ON reached.other = links.a
),
groups AS (SELECT user_id, min(other) AS group_id, count(DISTINCT other) AS group_users FROM reached GROUP BY user_id)
SELECT * FROM groups WHERE group_users > 1
