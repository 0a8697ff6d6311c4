-- Runs of a user's actions at most 30 minutes apart.
WITH a AS (
  SELECT user_id, session_id, page_id, CASE WHEN regexp_matches(action_time, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
            THEN try_strptime(action_time, '%Y-%m-%d %H:%M:%S') END AS ts, CASE WHEN click_category_id IS NOT NULL AND click_category_id <> -1 THEN 'click'
              WHEN coalesce(regexp_matches(order_category_ids, '[^\x00-\x20]'), false) THEN 'order'
              WHEN coalesce(regexp_matches(pay_category_ids, '[^\x00-\x20]'), false) THEN 'pay' END AS kind FROM user_visit_action WHERE page_id IS NOT NULL
), b AS (
  SELECT *, coalesce(ts - lag(ts) OVER w > INTERVAL 30 MINUTES, true) AS starts FROM a WHERE ts IS NOT NULL
  WINDOW w AS (PARTITION BY user_id ORDER BY ts)
), c AS (
  SELECT *, count(*) FILTER (starts) OVER (PARTITION BY user_id ORDER BY ts) AS visit FROM b
)
SELECT user_id, min(ts) AS visit_start, max(ts) AS visit_end, count(*) AS action_count,
       count(*) FILTER (kind = 'order') AS order_count, count(DISTINCT session_id) AS session_count,
       arg_min(page_id, (ts, page_id)) AS entry_page, arg_max(page_id, (ts, page_id)) AS exit_page
FROM c GROUP BY user_id, visit
