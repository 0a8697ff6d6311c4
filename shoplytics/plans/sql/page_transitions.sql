-- Occurrences of each (page, next page) pair of consecutive valid actions in a session.
WITH timed AS (
  SELECT session_id, page_id,
         CASE WHEN regexp_matches(action_time, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
              THEN try_strptime(action_time, '%Y-%m-%d %H:%M:%S') END AS ts
  FROM user_visit_action
), pairs AS (
  SELECT page_id AS from_page, lead(page_id) OVER (PARTITION BY session_id ORDER BY ts, page_id) AS to_page
  FROM timed WHERE ts IS NOT NULL AND page_id IS NOT NULL
)
SELECT from_page, to_page, CAST(count(*) AS BIGINT) AS transitions
FROM pairs WHERE to_page IS NOT NULL GROUP BY 1, 2
