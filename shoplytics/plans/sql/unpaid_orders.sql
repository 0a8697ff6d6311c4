-- Ordered products without a payment at or after the latest order.
WITH a AS (SELECT user_id, order_product_ids, pay_product_ids, CASE WHEN regexp_matches(action_time, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
            THEN try_strptime(action_time, '%Y-%m-%d %H:%M:%S') END AS ts FROM user_visit_action),
o AS (SELECT user_id, id, max(ts) AS ordered_at FROM (
        SELECT user_id, ts, unnest(string_split(order_product_ids, ',')) AS id FROM a WHERE ts IS NOT NULL)
      WHERE id <> '' GROUP BY 1, 2),
p AS (SELECT user_id, ts, unnest(string_split(pay_product_ids, ',')) AS id FROM a WHERE ts IS NOT NULL)
SELECT user_id, id AS product_id, ordered_at, username, product_name
FROM o LEFT JOIN user_info USING (user_id) LEFT JOIN product_info i ON CAST(i.product_id AS VARCHAR) = o.id
WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.user_id = o.user_id AND p.id = o.id AND p.ts >= o.ordered_at)
