-- Milliseconds from each valid action to the next one of its session.
WITH timed AS (
  SELECT session_id, page_id,
         CASE WHEN regexp_matches(action_time, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
              THEN try_strptime(action_time, '%Y-%m-%d %H:%M:%S') END AS ts
  FROM user_visit_action
), nxt AS (
  SELECT session_id, page_id, ts, lead(ts) OVER (PARTITION BY session_id ORDER BY ts, page_id) AS next_ts
  FROM timed WHERE ts IS NOT NULL AND page_id IS NOT NULL
)
SELECT session_id, page_id, ts AS action_time, CAST(epoch_ms(next_ts) - epoch_ms(ts) AS BIGINT) AS gap_ms
FROM nxt WHERE next_ts IS NOT NULL
