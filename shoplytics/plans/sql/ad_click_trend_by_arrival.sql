-- Windows by arrival time, buckets by event time.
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
)
SELECT epoch_ms(s + k * 10000) AS window_end, epoch_ms(b) AS bucket_start, CAST(sum(n) AS BIGINT) AS click_count
FROM (SELECT CAST(floor(epoch_ms(arrival_ts) / 10000) AS BIGINT) * 10000 AS s,
             CAST(floor(ms / 10000) AS BIGINT) * 10000 AS b, count(*) AS n FROM clicks GROUP BY 1, 2),
     range(1, 7) AS r(k)
GROUP BY 1, 2
