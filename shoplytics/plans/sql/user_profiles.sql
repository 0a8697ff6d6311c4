-- Registered and acting users with their activity, favourite category, home city and ad clicks.
WITH acts AS (
  SELECT user_id, TRY_CAST(date AS DATE) AS day, city_id, click_category_id AS category,
         CASE WHEN click_category_id IS NOT NULL AND click_category_id <> -1 THEN 'click'
              WHEN coalesce(regexp_matches(order_category_ids, '[^\x00-\x20]'), false) THEN 'order'
              WHEN coalesce(regexp_matches(pay_category_ids, '[^\x00-\x20]'), false) THEN 'pay' END AS kind
  FROM user_visit_action
), activity AS (
  SELECT user_id, min(day) AS first_day, max(day) AS last_day, count(DISTINCT day) AS active_days,
         count(*) FILTER (kind = 'click') AS clicks, count(*) FILTER (kind = 'order') AS orders,
         count(*) FILTER (kind = 'pay') AS payments
  FROM acts GROUP BY user_id
), favourite AS (
  SELECT user_id, category FROM acts WHERE kind = 'click' GROUP BY 1, 2
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, category) = 1
), home AS (
  SELECT user_id, city_id, any_value(city_name) AS city_name, any_value(area) AS area
  FROM acts JOIN city_info USING (city_id) GROUP BY 1, 2
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, city_id) = 1
), parts AS (SELECT string_split(value, ' ') AS p FROM ads_log WHERE value IS NOT NULL
), per_day AS (
  SELECT p[4] AS ad_user, count(*) AS n FROM parts
  WHERE len(p) >= 5 AND regexp_matches(p[1], '^-?[0-9]{1,19}$')
    AND TRY_CAST(p[1] AS BIGINT) BETWEEN -9223372036854775 AND 9223372036854775
    AND p[2] <> '' AND p[3] <> '' AND p[4] <> '' AND p[5] <> ''
  GROUP BY CAST(epoch_ms(TRY_CAST(p[1] AS BIGINT)) AS DATE), p[5], p[4]
), on_ads AS (SELECT ad_user, sum(n) AS n, max(n) >= 100 AS banned FROM per_day GROUP BY 1)
SELECT user_id, username, first_day, last_day, coalesce(active_days, 0), coalesce(clicks, 0), coalesce(orders, 0),
       coalesce(payments, 0), category, city_name, area, CAST(coalesce(n, 0) AS BIGINT), coalesce(banned, false)
FROM user_info FULL JOIN activity USING (user_id) LEFT JOIN favourite USING (user_id) LEFT JOIN home USING (user_id)
LEFT JOIN on_ads ON ad_user = CAST(user_id AS VARCHAR)
