-- Sessions reaching each step of the flow 1,2,3,4,5,6,7 in order (not necessarily adjacent).
WITH timed AS (
  SELECT session_id, page_id,
         CASE WHEN regexp_matches(action_time, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
              THEN try_strptime(action_time, '%Y-%m-%d %H:%M:%S') END AS ts
  FROM user_visit_action
), ordered AS (
  SELECT session_id, page_id, row_number() OVER (PARTITION BY session_id ORDER BY ts, page_id) AS step
  FROM timed WHERE ts IS NOT NULL AND page_id IN (1, 2, 3, 4, 5, 6, 7)
), r1 AS (
  SELECT session_id, min(step) AS step FROM ordered WHERE page_id = 1 GROUP BY session_id
), r2 AS (
  SELECT o.session_id, min(o.step) AS step FROM ordered o JOIN r1 r ON o.session_id = r.session_id
  WHERE o.page_id = 2 AND o.step > r.step GROUP BY o.session_id
), r3 AS (
  SELECT o.session_id, min(o.step) AS step FROM ordered o JOIN r2 r ON o.session_id = r.session_id
  WHERE o.page_id = 3 AND o.step > r.step GROUP BY o.session_id
), r4 AS (
  SELECT o.session_id, min(o.step) AS step FROM ordered o JOIN r3 r ON o.session_id = r.session_id
  WHERE o.page_id = 4 AND o.step > r.step GROUP BY o.session_id
), r5 AS (
  SELECT o.session_id, min(o.step) AS step FROM ordered o JOIN r4 r ON o.session_id = r.session_id
  WHERE o.page_id = 5 AND o.step > r.step GROUP BY o.session_id
), r6 AS (
  SELECT o.session_id, min(o.step) AS step FROM ordered o JOIN r5 r ON o.session_id = r.session_id
  WHERE o.page_id = 6 AND o.step > r.step GROUP BY o.session_id
), r7 AS (
  SELECT o.session_id, min(o.step) AS step FROM ordered o JOIN r6 r ON o.session_id = r.session_id
  WHERE o.page_id = 7 AND o.step > r.step GROUP BY o.session_id
), counts AS (
SELECT 1 AS step, CAST(1 AS BIGINT) AS page_id, count(*) AS sessions FROM r1
  UNION ALL SELECT 2 AS step, CAST(2 AS BIGINT) AS page_id, count(*) AS sessions FROM r2
  UNION ALL SELECT 3 AS step, CAST(3 AS BIGINT) AS page_id, count(*) AS sessions FROM r3
  UNION ALL SELECT 4 AS step, CAST(4 AS BIGINT) AS page_id, count(*) AS sessions FROM r4
  UNION ALL SELECT 5 AS step, CAST(5 AS BIGINT) AS page_id, count(*) AS sessions FROM r5
  UNION ALL SELECT 6 AS step, CAST(6 AS BIGINT) AS page_id, count(*) AS sessions FROM r6
  UNION ALL SELECT 7 AS step, CAST(7 AS BIGINT) AS page_id, count(*) AS sessions FROM r7
)
SELECT step, page_id, CAST(sessions AS BIGINT) AS sessions,
       CAST(sessions AS DOUBLE) / NULLIF(lag(sessions) OVER (ORDER BY step), 0) AS step_rate
FROM counts
