-- Each valid action's 1-based step in its session, by time then page.
WITH timed AS (
  SELECT session_id, page_id,
         CASE WHEN regexp_matches(action_time, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
              THEN try_strptime(action_time, '%Y-%m-%d %H:%M:%S') END AS ts
  FROM user_visit_action
)
SELECT session_id, ts AS action_time, page_id,
       CAST(row_number() OVER (PARTITION BY session_id ORDER BY ts, page_id) AS BIGINT) AS step
FROM timed WHERE ts IS NOT NULL AND page_id IS NOT NULL
