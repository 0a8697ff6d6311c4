-- For each of the ten top categories, its ten sessions with most click rows.
WITH kinds AS (
  SELECT click_category_id, order_category_ids, pay_category_ids,
         CASE WHEN click_category_id IS NOT NULL AND click_category_id <> -1 THEN 'click'
              WHEN coalesce(regexp_matches(order_category_ids, '[^\x00-\x20]'), false) THEN 'order'
              WHEN coalesce(regexp_matches(pay_category_ids, '[^\x00-\x20]'), false) THEN 'pay'
         END AS kind
  FROM user_visit_action
), tokens AS (
  SELECT kind, unnest(CASE kind WHEN 'click' THEN [CAST(click_category_id AS VARCHAR)]
                   WHEN 'order' THEN list_filter(string_split(order_category_ids, ','), lambda t: t <> '')
                   WHEN 'pay' THEN list_filter(string_split(pay_category_ids, ','), lambda t: t <> '')
         END) AS category_id
  FROM kinds WHERE kind IS NOT NULL
), top AS (
  SELECT category_id FROM (
    SELECT category_id,
           count(*) FILTER (WHERE kind = 'click') AS c, count(*) FILTER (WHERE kind = 'order') AS o,
           count(*) FILTER (WHERE kind = 'pay') AS p
    FROM tokens GROUP BY category_id)
  ORDER BY c DESC, o DESC, p DESC, category_id LIMIT 10
), clicks AS (
  SELECT CAST(click_category_id AS VARCHAR) AS category_id, session_id, CAST(count(*) AS BIGINT) AS click_count
  FROM user_visit_action
  WHERE click_category_id IS NOT NULL AND click_category_id <> -1
    AND CAST(click_category_id AS VARCHAR) IN (SELECT category_id FROM top)
  GROUP BY 1, 2
)
SELECT 'task-0001' AS task_id, category_id, session_id, click_count FROM (
  SELECT *, row_number() OVER (PARTITION BY category_id ORDER BY click_count DESC, session_id) AS rn
  FROM clicks) WHERE rn <= 10
