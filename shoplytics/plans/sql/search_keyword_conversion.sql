-- Sessions that search for a keyword, and those that click and order at or after their first search for it.
WITH a AS (
  SELECT session_id, CASE WHEN regexp_matches(action_time, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
            THEN try_strptime(action_time, '%Y-%m-%d %H:%M:%S') END AS ts, CASE WHEN click_category_id IS NOT NULL AND click_category_id <> -1 THEN 'click'
              WHEN coalesce(regexp_matches(order_category_ids, '[^\x00-\x20]'), false) THEN 'order'
              WHEN coalesce(regexp_matches(pay_category_ids, '[^\x00-\x20]'), false) THEN 'pay' END AS kind,
         lower(trim(regexp_replace(search_keyword, '[\t-\r\x{85}\pZ]+', ' ', 'g'))) AS keyword
  FROM user_visit_action
), s AS (
  SELECT keyword, session_id, count(*) AS n, min(ts) AS first FROM a
  WHERE ts IS NOT NULL AND keyword <> '' GROUP BY 1, 2
), m AS (
  SELECT *, EXISTS (SELECT 1 FROM a WHERE a.session_id = s.session_id AND kind = 'click' AND ts >= first) AS clicks,
         EXISTS (SELECT 1 FROM a WHERE a.session_id = s.session_id AND kind = 'order' AND ts >= first) AS orders
  FROM s
)
SELECT keyword, CAST(sum(n) AS BIGINT) AS search_count, count(*) AS session_count,
       count(*) FILTER (clicks) AS clicking_sessions, count(*) FILTER (orders) AS ordering_sessions,
       count(*) FILTER (orders) / count(*) AS order_rate
FROM m GROUP BY 1
