-- Rejected records per UTC arrival day and first failing check.
WITH parts AS (
  SELECT arrival_ts, value, string_split(value, ' ') AS p FROM ads_log
), reasons AS (
  SELECT CAST(arrival_ts AS DATE) AS arrival_date,
         CASE
           WHEN value IS NULL THEN 'missing_line'
           WHEN len(p) < 5 THEN 'too_few_fields'
           WHEN NOT (regexp_matches(p[1], '^-?[0-9]{1,19}$')
                     AND coalesce(TRY_CAST(p[1] AS BIGINT) BETWEEN -9223372036854775 AND 9223372036854775, false))
             THEN 'bad_time'
           WHEN p[2] = '' OR p[3] = '' OR p[4] = '' OR p[5] = '' THEN 'empty_field'
         END AS reason
  FROM parts
)
SELECT arrival_date, reason, count(*) AS records FROM reasons WHERE reason IS NOT NULL
GROUP BY arrival_date, reason
