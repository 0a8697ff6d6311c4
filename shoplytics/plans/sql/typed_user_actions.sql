-- The action log with typed dates, strict times, null -1 ids and id lists as arrays.
SELECT TRY_CAST(date AS DATE) AS date, user_id, session_id, page_id,
       CASE WHEN regexp_matches(action_time, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
            THEN try_strptime(action_time, '%Y-%m-%d %H:%M:%S') END AS action_time,
       search_keyword,
       NULLIF(click_category_id, -1) AS click_category_id,
       NULLIF(click_product_id, -1) AS click_product_id,
       CASE WHEN coalesce(regexp_matches(order_category_ids, '[^\x00-\x20]'), false)
            THEN list_filter(string_split(order_category_ids, ','), lambda t: t <> '') END AS order_category_ids,
       CASE WHEN coalesce(regexp_matches(order_product_ids, '[^\x00-\x20]'), false)
            THEN list_filter(string_split(order_product_ids, ','), lambda t: t <> '') END AS order_product_ids,
       CASE WHEN coalesce(regexp_matches(pay_category_ids, '[^\x00-\x20]'), false)
            THEN list_filter(string_split(pay_category_ids, ','), lambda t: t <> '') END AS pay_category_ids,
       CASE WHEN coalesce(regexp_matches(pay_product_ids, '[^\x00-\x20]'), false)
            THEN list_filter(string_split(pay_product_ids, ','), lambda t: t <> '') END AS pay_product_ids,
       city_id
FROM user_visit_action
