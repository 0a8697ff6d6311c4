-- Each action's kind: click, else a non-blank order list, else a non-blank pay list.
SELECT session_id, action_time, page_id,
       CASE WHEN click_category_id IS NOT NULL AND click_category_id <> -1 THEN 'click'
            WHEN coalesce(regexp_matches(order_category_ids, '[^\x00-\x20]'), false) THEN 'order'
            WHEN coalesce(regexp_matches(pay_category_ids, '[^\x00-\x20]'), false) THEN 'pay'
       END AS kind
FROM user_visit_action
