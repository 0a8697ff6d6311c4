-- Clicks per day and ad: repeats, fraudulent ones and the rest.
WITH parts AS (
  SELECT string_split(value, ' ') AS p, value FROM ads_log
), clicks AS (
  SELECT TRY_CAST(p[1] AS BIGINT) AS ms, CAST(epoch_ms(TRY_CAST(p[1] AS BIGINT)) AS DATE) AS date,
         p[2] AS area, p[3] AS city, p[4] AS user_id, p[5] AS ad_id
  FROM parts
  WHERE value IS NOT NULL AND len(p) >= 5 AND regexp_matches(p[1], '^-?[0-9]{1,19}$')
    AND TRY_CAST(p[1] AS BIGINT) BETWEEN -9223372036854775 AND 9223372036854775
    AND p[2] <> '' AND p[3] <> '' AND p[4] <> '' AND p[5] <> ''
), banned AS (
  SELECT DISTINCT user_id FROM (SELECT user_id FROM clicks GROUP BY date, ad_id, user_id HAVING count(*) >= 100)
), marked AS (
  SELECT date, ad_id, user_id IN (SELECT user_id FROM banned) AS fraud,
         row_number() OVER (PARTITION BY ms, area, city, user_id, ad_id) > 1 AS again
  FROM clicks
)
SELECT date, ad_id, count(*) AS click_count, count(*) FILTER (again) AS repeat_count,
       count(*) FILTER (fraud AND NOT again) AS fraud_count, count(*) FILTER (NOT fraud AND NOT again) AS billable_count
FROM marked GROUP BY 1, 2
