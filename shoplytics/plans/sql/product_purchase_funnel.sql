-- Users who click a product, then order it, then pay for it.
WITH a AS (SELECT *, CASE WHEN regexp_matches(action_time, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
            THEN try_strptime(action_time, '%Y-%m-%d %H:%M:%S') END AS ts FROM user_visit_action),
c AS (SELECT user_id, CAST(click_product_id AS VARCHAR) AS id, min(ts) AS t1 FROM a
      WHERE ts IS NOT NULL AND click_product_id <> -1 GROUP BY 1, 2),
o AS (SELECT user_id, ts, unnest(string_split(order_product_ids, ',')) AS id FROM a WHERE ts IS NOT NULL),
p AS (SELECT user_id, ts, unnest(string_split(pay_product_ids, ',')) AS id FROM a WHERE ts IS NOT NULL),
s2 AS (SELECT c.user_id, c.id, any_value(t1) AS t1, min(o.ts) AS t2 FROM c
       LEFT JOIN o ON o.user_id = c.user_id AND o.id = c.id AND o.ts >= t1 GROUP BY 1, 2),
s3 AS (SELECT s2.user_id, s2.id, any_value(t1) AS t1, any_value(t2) AS t2, min(p.ts) AS t3 FROM s2
       LEFT JOIN p ON p.user_id = s2.user_id AND p.id = s2.id AND p.ts >= t2 GROUP BY 1, 2)
SELECT id AS product_id, count(*) AS clicking_users, count(t2) AS ordering_users, count(t3) AS paying_users,
       median(epoch(t3) - epoch(t1)) AS median_seconds_to_pay
FROM s3 GROUP BY 1
