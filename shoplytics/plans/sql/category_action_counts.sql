-- Click, order and pay counts per category over the whole log.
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
)
SELECT category_id,
       CAST(count(*) FILTER (WHERE kind = 'click') AS BIGINT) AS click_count,
       CAST(count(*) FILTER (WHERE kind = 'order') AS BIGINT) AS order_count,
       CAST(count(*) FILTER (WHERE kind = 'pay') AS BIGINT) AS pay_count
FROM tokens GROUP BY category_id
