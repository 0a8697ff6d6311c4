-- Users, sessions and actions of every logged day.
WITH a AS (SELECT CAST(date AS DATE) AS date, user_id, session_id, CASE WHEN click_category_id IS NOT NULL AND click_category_id <> -1 THEN 'click'
              WHEN coalesce(regexp_matches(order_category_ids, '[^\x00-\x20]'), false) THEN 'order'
              WHEN coalesce(regexp_matches(pay_category_ids, '[^\x00-\x20]'), false) THEN 'pay' END AS kind FROM user_visit_action),
     first AS (SELECT user_id, min(date) AS date FROM a GROUP BY 1)
SELECT date, count(DISTINCT user_id) AS active_users,
       (SELECT count(*) FROM first f WHERE f.date = a.date) AS new_users, count(DISTINCT session_id) AS sessions,
       count(*) FILTER (kind = 'click') AS clicks, count(*) FILTER (kind = 'order') AS orders,
       count(*) FILTER (kind = 'pay') AS payments, count(DISTINCT user_id) FILTER (kind = 'pay') AS paying_users
FROM a GROUP BY date
