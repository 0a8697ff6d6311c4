-- One row per category a click, order or payment names.
WITH kinds AS (
  SELECT session_id, click_category_id, order_category_ids, pay_category_ids,
         CASE WHEN click_category_id IS NOT NULL AND click_category_id <> -1 THEN 'click'
              WHEN coalesce(regexp_matches(order_category_ids, '[^\x00-\x20]'), false) THEN 'order'
              WHEN coalesce(regexp_matches(pay_category_ids, '[^\x00-\x20]'), false) THEN 'pay'
         END AS kind
  FROM user_visit_action
), ids AS (
  SELECT session_id, kind,
         CASE kind WHEN 'click' THEN [CAST(click_category_id AS VARCHAR)]
                   WHEN 'order' THEN list_filter(string_split(order_category_ids, ','), lambda t: t <> '')
                   WHEN 'pay' THEN list_filter(string_split(pay_category_ids, ','), lambda t: t <> '')
         END AS toks
  FROM kinds WHERE kind IS NOT NULL
)
SELECT session_id, unnest(toks) AS category_id, kind FROM ids
