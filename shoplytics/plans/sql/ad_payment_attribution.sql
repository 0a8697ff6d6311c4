-- Payments credited to the latest click of the same user within 24 hours, by ad.
WITH parts AS (
  SELECT string_split(value, ' ') AS p, value FROM ads_log
), clicks AS (
  SELECT TRY_CAST(p[1] AS BIGINT) AS ms, CAST(epoch_ms(TRY_CAST(p[1] AS BIGINT)) AS DATE) AS date,
         p[2] AS area, p[3] AS city, p[4] AS user_id, p[5] AS ad_id
  FROM parts
  WHERE value IS NOT NULL AND len(p) >= 5 AND regexp_matches(p[1], '^-?[0-9]{1,19}$')
    AND TRY_CAST(p[1] AS BIGINT) BETWEEN -9223372036854775 AND 9223372036854775
    AND p[2] <> '' AND p[3] <> '' AND p[4] <> '' AND p[5] <> ''
), pays AS (
  SELECT row_number() OVER () AS pay, CAST(user_id AS VARCHAR) AS user_id, epoch_ms(ts) AS ms FROM (
    SELECT user_id, CASE WHEN click_category_id IS NOT NULL AND click_category_id <> -1 THEN 'click'
              WHEN coalesce(regexp_matches(order_category_ids, '[^\x00-\x20]'), false) THEN 'order'
              WHEN coalesce(regexp_matches(pay_category_ids, '[^\x00-\x20]'), false) THEN 'pay' END AS kind, CASE WHEN regexp_matches(action_time, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
            THEN try_strptime(action_time, '%Y-%m-%d %H:%M:%S') END AS ts FROM user_visit_action)
  WHERE kind = 'pay' AND ts IS NOT NULL
), credited AS (
  SELECT p.pay, p.user_id, arg_min(c.ad_id, (-c.ms, c.ad_id)) AS ad_id
  FROM pays p JOIN clicks c ON c.user_id = p.user_id AND c.ms <= p.ms AND c.ms >= p.ms - 86400000
  GROUP BY 1, 2
)
SELECT a.ad_id, a.n AS click_count, coalesce(p.n, 0) AS payment_count, coalesce(p.u, 0) AS paying_users
FROM (SELECT ad_id, count(*) AS n FROM clicks GROUP BY 1) a
LEFT JOIN (SELECT ad_id, count(*) AS n, count(DISTINCT user_id) AS u FROM credited GROUP BY 1) p USING (ad_id)
