-- Mean gap to the session's next action per page, truncated to whole milliseconds.
WITH timed AS (
  SELECT session_id, page_id,
         CASE WHEN regexp_matches(action_time, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
              THEN try_strptime(action_time, '%Y-%m-%d %H:%M:%S') END AS ts
  FROM user_visit_action
), nxt AS (
  SELECT page_id, epoch_ms(lead(ts) OVER (PARTITION BY session_id ORDER BY ts, page_id)) - epoch_ms(ts) AS gap
  FROM timed WHERE ts IS NOT NULL AND page_id IS NOT NULL
)
SELECT page_id, CAST(sum(gap) // count(gap) AS BIGINT) AS avg_dwell_ms
FROM nxt WHERE gap IS NOT NULL GROUP BY page_id
