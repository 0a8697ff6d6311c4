"""Products for customers who have not ordered them yet, from what similar orders hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplytics.functions.text import listed_ids
from shoplytics.operators.products import pair_counts, product_names
from shoplytics.operators.topk import top_k_per_group

# Rows that one task counts when a customer's products are replaced by all that they lead to.
ROWS_PER_TASK = 1_000_000
# A customer's candidates are counted in so many parts, so that no single customer fills a task.
CUSTOMER_PARTS = 4


def ordered_products(actions: DataFrame) -> DataFrame:
    """``(user_id, product_id)``: each product that a user has ordered, once."""
    return (actions.select("user_id", F.explode(listed_ids(F.col("order_product_ids"))).alias("product_id"))
            .distinct())


def counting_tasks(actions: DataFrame, n: int) -> int:
    """Tasks for counting what all ordered products lead to, ``n`` others and the product itself each."""
    listed = actions.agg(F.sum(F.array_size(listed_ids(F.col("order_product_ids"))))).first()[0] or 0
    return max(1, -(-listed * (n + 1) // ROWS_PER_TASK))


def similar_products(owned: DataFrame, n: int) -> DataFrame:
    """``(product_id, neighbour, similarity)``: each product's ``n`` most similar ones.

    The similarity of two products is the share of customers with both
    among the customers with at least one of them.
    """
    baskets = owned.groupBy("user_id").agg(F.array_sort(F.collect_list("product_id")).alias("basket")).select("basket")
    customers = owned.groupBy("product_id").agg(F.count(F.lit(1)).alias("customers"))
    pairs = pair_counts(baskets)
    for side in ("a", "b"):
        pairs = pairs.join(customers.toDF(f"product_{side}", f"customers_{side}"), f"product_{side}")
    either = F.col("customers_a") + F.col("customers_b") - F.col("order_count")
    both_ways = F.array(F.struct(F.col("product_a").alias("product_id"), F.col("product_b").alias("neighbour")),
                        F.struct(F.col("product_b").alias("product_id"), F.col("product_a").alias("neighbour")))
    links = (pairs.select(F.explode(both_ways).alias("link"), (F.col("order_count") / either).alias("similarity"))
             .select("link.product_id", "link.neighbour", "similarity"))
    return (top_k_per_group(links, ["product_id"], [F.desc("similarity"), F.asc("neighbour")], n)
            .select("product_id", "neighbour", "similarity"))


def recommendations(actions: DataFrame, products: DataFrame, n: int = 20, k: int = 10) -> DataFrame:
    """The first ``k`` products for each customer, ranked by how many of their products lead to it.

    A customer's own products take part in the count as rows without
    support, so that one aggregation both ranks the candidates and leaves
    out what the customer has.  Each product leads to up to ``n`` others, so
    a small table grows many times over here.  The rows are dealt to as many
    tasks as their number needs before they are counted.
    """
    owned = ordered_products(actions)
    led_to = (owned.join(similar_products(owned, n), "product_id")
              .select("user_id", F.col("neighbour").alias("product_id"), "similarity"))
    own = owned.withColumn("similarity", F.lit(None).cast("double"))
    part = F.pmod(F.hash("product_id"), F.lit(CUSTOMER_PARTS)).alias("part")
    candidates = (led_to.unionByName(own).select("*", part)
                  .repartition(counting_tasks(actions, n), "user_id", "part")
                  .groupBy("user_id", "part", "product_id")
                  .agg(F.count("similarity").alias("support"), F.max("similarity").alias("best_similarity"),
                       F.count_if(F.col("similarity").isNull()).alias("owned"))
                  .where("owned = 0"))
    best = top_k_per_group(candidates, ["user_id"],
                           [F.desc("support"), F.desc("best_similarity"), F.asc("product_id")], k)
    return (best.join(product_names(products), "product_id", "left")
            .select("user_id", "rank", "product_id", "product_name", "support", "best_similarity"))
