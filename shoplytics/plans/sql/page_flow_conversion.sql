-- Conversion of each hop of the flow 1,2,3,4,5,6,7: transitions over visits to its first page.
WITH timed AS (
  SELECT session_id, page_id,
         CASE WHEN regexp_matches(action_time, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
              THEN try_strptime(action_time, '%Y-%m-%d %H:%M:%S') END AS ts
  FROM user_visit_action
), valid AS (
  SELECT * FROM timed WHERE ts IS NOT NULL AND page_id IS NOT NULL
), pairs AS (
  SELECT page_id AS from_page, lead(page_id) OVER (PARTITION BY session_id ORDER BY ts, page_id) AS to_page
  FROM valid
), hops AS (
  SELECT * FROM (VALUES (1, 2), (2, 3), (3, 4), (4, 5), (5, 6), (6, 7)) AS h(from_page, to_page)
), transitions AS (
  SELECT p.from_page, p.to_page, count(*) AS transitions
  FROM pairs p JOIN hops h ON p.from_page = h.from_page AND p.to_page = h.to_page
  GROUP BY 1, 2
), visits AS (
  SELECT page_id AS from_page, count(*) AS from_visits FROM valid GROUP BY 1
)
SELECT t.from_page, t.to_page, CAST(t.transitions AS BIGINT) AS transitions,
       CAST(v.from_visits AS BIGINT) AS from_visits, t.transitions / v.from_visits AS rate
FROM transitions t JOIN visits v ON t.from_page = v.from_page
