-- Clicks the fraud gate admits, replayed in five-second arrival batches, threshold 100.
WITH parts AS (
  SELECT record_id, arrival_ts, value, string_split(value, ' ') AS p FROM ads_log
), clicks AS (
  SELECT record_id, arrival_ts, TRY_CAST(p[1] AS BIGINT) AS ms,
         epoch_ms(TRY_CAST(p[1] AS BIGINT)) AS ts, CAST(epoch_ms(TRY_CAST(p[1] AS BIGINT)) AS DATE) AS date,
         p[2] AS area, p[3] AS city, p[4] AS user_id, p[5] AS ad_id
  FROM parts
  WHERE value IS NOT NULL AND len(p) >= 5 AND regexp_matches(p[1], '^-?[0-9]{1,19}$')
    AND TRY_CAST(p[1] AS BIGINT) BETWEEN -9223372036854775 AND 9223372036854775
    AND p[2] <> '' AND p[3] <> '' AND p[4] <> '' AND p[5] <> ''

), batches AS (
  SELECT user_id, date, ad_id, CAST(floor(epoch_ms(arrival_ts) / 5000) AS BIGINT) AS batch, count(*) AS n
  FROM clicks GROUP BY 1, 2, 3, 4
), running AS (
  SELECT *, sum(n) OVER (PARTITION BY user_id, date, ad_id ORDER BY batch
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
  FROM batches
), bans AS (
  SELECT user_id, min(batch) AS ban_batch FROM running WHERE run >= 100 GROUP BY user_id
)
SELECT b.date, b.ad_id, b.user_id, CAST(sum(n) AS BIGINT) AS click_count
FROM batches b LEFT JOIN bans USING (user_id)
WHERE ban_batch IS NULL OR batch <= ban_batch
GROUP BY 1, 2, 3
