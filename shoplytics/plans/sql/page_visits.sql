-- Valid actions per page.
SELECT page_id, CAST(count(*) AS BIGINT) AS visits
FROM user_visit_action
WHERE page_id IS NOT NULL
  AND regexp_matches(action_time, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
  AND try_strptime(action_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL
GROUP BY page_id
