"""Products bought together, left unpaid, clicked per area and carried from click to payment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplytics.functions.text import listed_ids
from shoplytics.functions.times import parse_action_time
from shoplytics.operators.topk import top_k_per_group

PAIR_BLOCK = 64


def order_baskets(actions: DataFrame) -> DataFrame:
    """``(basket)``: the different products of every order, sorted by code point."""
    return (actions.select(F.array_sort(F.array_distinct(listed_ids(F.col("order_product_ids")))).alias("basket"))
            .where(F.size("basket") > 0))


def pair_counts(baskets: DataFrame, block: int = PAIR_BLOCK) -> DataFrame:
    """``(product_a, product_b, order_count)``: baskets that hold both, with ``product_a`` first by code point.

    A basket is cut into blocks of ids, and pairs of blocks are dealt out
    before they are expanded.  So a basket with very many products is
    spread over tasks, and most baskets are a single small row.
    """
    last = F.greatest(F.floor((F.size("basket") - 1) / block).cast("int"), F.lit(0))
    cut = F.transform(F.sequence(F.lit(0), last),
                      lambda i: F.slice("basket", i * block + 1, block))
    dealt = (baskets.where(F.size("basket") > 1).select(cut.alias("blocks"))
             .select("blocks", F.posexplode("blocks").alias("i", "left"))
             .select("left", F.explode(F.slice("blocks", F.col("i") + 1, F.size("blocks"))).alias("right"))
             .hint("rebalance"))
    pairs = (dealt.select(F.explode("left").alias("product_a"), "right")
             .select("product_a", F.explode("right").alias("product_b")).where("product_a < product_b"))
    return pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("order_count"))


def products_ordered_together(actions: DataFrame, block: int = PAIR_BLOCK) -> DataFrame:
    """Each pair of products with its common orders and how far these exceed chance."""
    baskets = order_baskets(actions)
    singles = (baskets.select(F.explode("basket").alias("product")).groupBy("product")
               .agg(F.count(F.lit(1)).alias("orders")))
    orders = baskets.agg(F.count(F.lit(1)).alias("n")).scalar()
    pairs = pair_counts(baskets, block)
    for side in ("a", "b"):
        pairs = pairs.join(singles.toDF(f"product_{side}", f"orders_{side}"), f"product_{side}")
    lift = (F.col("order_count") * orders).cast("double") / (F.col("orders_a") * F.col("orders_b")).cast("double")
    return pairs.select("product_a", "product_b", "order_count", lift.alias("lift"))


def product_events(actions: DataFrame, *lists: str) -> DataFrame:
    """``(user_id, ts, product_id, step)`` for each id in the ``lists`` columns, by the column's place among them."""
    def marked(column: str, step: int) -> Column:
        return F.transform(listed_ids(F.col(column)), lambda x: F.struct(x.alias("product_id"), F.lit(step).alias("step")))

    ids = F.array(*[marked(c, step) for step, c in enumerate(lists)])
    return (actions.select("user_id", parse_action_time(F.col("action_time")).alias("ts"), ids.alias("ids"))
            .where(F.col("ts").isNotNull())
            .select("user_id", "ts", F.explode(F.flatten(F.filter("ids", lambda x: x.isNotNull()))).alias("e"))
            .select("user_id", "ts", "e.product_id", "e.step"))


def _latest(step: int) -> Column:
    return F.max(F.when(F.col("step") == step, F.col("ts")))


def unpaid_orders(actions: DataFrame, users: DataFrame, products: DataFrame) -> DataFrame:
    """Products that a user ordered and has not paid for at or after the latest order.

    Only the latest order and payment of each user and product matter, so
    one partial aggregation settles it.
    """
    latest = (product_events(actions, "order_product_ids", "pay_product_ids").groupBy("user_id", "product_id")
              .agg(_latest(0).alias("ordered_at"), _latest(1).alias("paid_at"))
              .where(F.col("ordered_at").isNotNull() & (F.col("paid_at").isNull() | (F.col("paid_at") < F.col("ordered_at")))))
    return (latest.join(users.select("user_id", "username"), "user_id", "left")
            .join(product_names(products), "product_id", "left")
            .select("user_id", "product_id", "ordered_at", "username", "product_name"))


def product_names(products: DataFrame) -> DataFrame:
    """``(product_id, product_name)`` with the id as text."""
    return products.select(F.col("product_id").cast("string").alias("product_id"), "product_name")


def area_top_products(actions: DataFrame, cities: DataFrame, products: DataFrame, k: int = 3) -> DataFrame:
    """Each area's ``k`` most clicked products, with the city that clicks them most."""
    per_city = (actions.where("click_product_id <> -1").groupBy("city_id", F.col("click_product_id").alias("product_id"))
                .agg(F.count(F.lit(1)).alias("n")).join(cities, "city_id"))
    best_city = F.max_by("city_name", F.struct("n", -F.col("city_id")))
    counts = per_city.groupBy("area", "product_id").agg(
        F.sum("n").alias("click_count"), best_city.alias("top_city"), F.max("n").alias("top_clicks"))
    ranked = top_k_per_group(counts, ["area"], [F.desc("click_count"), F.asc("product_id")], k, "rank")
    return (ranked.join(products.select("product_id", "product_name"), "product_id", "left")
            .select("area", "rank", "product_id", "product_name", "click_count", "top_city",
                    (F.col("top_clicks") / F.col("click_count")).alias("top_city_share")))


def purchase_funnel(actions: DataFrame) -> DataFrame:
    """For each clicked product, the users who click it, then order it, then pay for it, and the median time that takes.

    The first click, the first order from then on and the first payment
    from then on are found among a user's different times for a product.
    """
    clicked = F.nullif("click_product_id", F.lit(-1)).cast("string")
    events = (product_events(actions.withColumn("clicked", clicked), "clicked", "order_product_ids", "pay_product_ids")
              .distinct())
    own = Window.partitionBy("user_id", "product_id")
    reached = events.withColumn("t0", F.min(F.when(F.col("step") == 0, F.col("ts"))).over(own))
    for step in (1, 2):
        later = F.when((F.col("step") == step) & (F.col("ts") >= F.col(f"t{step - 1}")), F.col("ts"))
        reached = reached.withColumn(f"t{step}", F.min(later).over(own))
    # The first click's own row stands for its user.
    users = reached.where((F.col("step") == 0) & (F.col("ts") == F.col("t0")))
    seconds = F.unix_seconds("t2") - F.unix_seconds("t0")
    return users.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("clicking_users"), F.count("t1").alias("ordering_users"), F.count("t2").alias("paying_users"),
        F.percentile(seconds, F.lit(0.5)).alias("median_seconds_to_pay"))
