-- Pairs of products in common orders, with their lift.
WITH o AS (
  SELECT row_number() OVER () AS o, list_distinct(list_filter(string_split(order_product_ids, ','), lambda t: t <> '')) AS ids
  FROM user_visit_action WHERE order_product_ids IS NOT NULL
), p AS (SELECT o, unnest(ids) AS id FROM o), c AS (SELECT id, count(*) AS n FROM p GROUP BY 1)
SELECT a.id AS product_a, b.id AS product_b, count(*) AS order_count,
       count(*) * (SELECT count(DISTINCT o) FROM p) / (any_value(ca.n) * any_value(cb.n)) AS lift
FROM p a JOIN p b ON a.o = b.o AND a.id < b.id JOIN c ca ON ca.id = a.id JOIN c cb ON cb.id = b.id
GROUP BY 1, 2
