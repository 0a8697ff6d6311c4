-- Each area's three top categories; areas from city_info, unknown cities left out.
WITH kinds AS (
  SELECT c.area, click_category_id, order_category_ids, pay_category_ids,
         CASE WHEN click_category_id IS NOT NULL AND click_category_id <> -1 THEN 'click'
              WHEN coalesce(regexp_matches(order_category_ids, '[^\x00-\x20]'), false) THEN 'order'
              WHEN coalesce(regexp_matches(pay_category_ids, '[^\x00-\x20]'), false) THEN 'pay'
         END AS kind
  FROM user_visit_action a JOIN city_info c ON a.city_id = c.city_id
), tokens AS (
  SELECT area, kind, unnest(CASE kind WHEN 'click' THEN [CAST(click_category_id AS VARCHAR)]
                   WHEN 'order' THEN list_filter(string_split(order_category_ids, ','), lambda t: t <> '')
                   WHEN 'pay' THEN list_filter(string_split(pay_category_ids, ','), lambda t: t <> '')
         END) AS category_id
  FROM kinds WHERE kind IS NOT NULL
), counts AS (
  SELECT area, category_id,
         CAST(count(*) FILTER (WHERE kind = 'click') AS BIGINT) AS click_count,
         CAST(count(*) FILTER (WHERE kind = 'order') AS BIGINT) AS order_count,
         CAST(count(*) FILTER (WHERE kind = 'pay') AS BIGINT) AS pay_count
  FROM tokens GROUP BY area, category_id
)
SELECT area, CAST(rank AS INTEGER) AS rank, category_id, click_count, order_count, pay_count
FROM (SELECT *, row_number() OVER (PARTITION BY area ORDER BY click_count DESC, order_count DESC,
                                    pay_count DESC, category_id) AS rank FROM counts)
WHERE rank <= 3
