-- The three most clicked products of each area.
WITH c AS (
  SELECT area, city_id, city_name, click_product_id AS product_id, count(*) AS n
  FROM user_visit_action JOIN city_info USING (city_id) WHERE click_product_id <> -1 GROUP BY 1, 2, 3, 4
), t AS (
  SELECT area, product_id, CAST(sum(n) AS BIGINT) AS click_count, arg_min(city_name, (-n, city_id)) AS top_city, max(n) AS top
  FROM c GROUP BY 1, 2
), r AS (SELECT *, row_number() OVER (PARTITION BY area ORDER BY click_count DESC, product_id) AS rank FROM t)
SELECT area, CAST(rank AS INTEGER) AS rank, product_id, product_name, click_count, top_city, top / click_count AS top_city_share
FROM r LEFT JOIN product_info USING (product_id) WHERE rank <= 3
