-- Ten products per customer among the 20 nearest of each product they ordered, without those they ordered.
WITH own AS (
  SELECT DISTINCT user_id, id FROM (
    SELECT user_id, unnest(string_split(order_product_ids, ',')) AS id FROM user_visit_action)
  WHERE id <> ''
), n AS (SELECT id, count(*) AS customers FROM own GROUP BY id
), pairs AS (
  SELECT a.id AS a, b.id AS b, count(*) AS c FROM own a JOIN own b ON a.user_id = b.user_id AND a.id <> b.id GROUP BY 1, 2
), near AS (
  SELECT a, b, CAST(c AS DOUBLE) / (x.customers + y.customers - c) AS similarity
  FROM pairs JOIN n x ON x.id = a JOIN n y ON y.id = b
  QUALIFY row_number() OVER (PARTITION BY a ORDER BY similarity DESC, b) <= 20
), candidates AS (
  SELECT user_id, b AS id, count(*) AS support, max(similarity) AS best FROM own JOIN near ON a = id
  WHERE NOT EXISTS (SELECT 1 FROM own o WHERE o.user_id = own.user_id AND o.id = b) GROUP BY 1, 2
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY support DESC, best DESC, id) AS rank FROM candidates
)
SELECT user_id, rank, id AS product_id, product_name, support, best AS best_similarity
FROM ranked LEFT JOIN product_info i ON CAST(i.product_id AS VARCHAR) = id WHERE rank <= 10
