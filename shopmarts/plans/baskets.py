"""Products bought in the same order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_PRODUCTS = 500


def products_bought_together(items: DataFrame, block_products: int = BLOCK_PRODUCTS) -> DataFrame:
    """Every pair of products held by a common order, and its lift over chance.

    ``lift`` is how many times more orders hold both than if products were picked
    independently. Quantity and repeated rows don't matter; rows without an order or product id
    are no part of a basket. An order of more than ``block_products`` products is split
    into blocks, and each pair of blocks is matched on its own, so one huge order is shared by many tasks.
    """
    baskets = items.where("order_id IS NOT NULL AND product_id IS NOT NULL").select("order_id", "product_id").distinct()
    held = baskets.groupBy("product_id").agg(F.count("*").alias("orders"))
    blocks = F.ceil(F.col("products") / block_products).cast("int")
    several = baskets.join(baskets.groupBy("order_id").agg(F.count("*").alias("products")).where("products > 1"), "order_id")
    placed = several.withColumn("blocks", blocks).withColumn(
        "block", F.pmod(F.xxhash64("product_id"), F.col("blocks")).cast("int")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "order_id", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "product_id")
    cell = ["order_id", "low", "high"]
    first = placed.select(*cell, F.col("block").alias("block_a"), F.col("product_id").alias("product_a"))
    second = placed.select(*cell, F.col("block").alias("block_b"), F.col("product_id").alias("product_b"))
    # Two products of one block meet in every cell of their block; only that of the block itself counts them.
    pairs = first.join(second, cell).where("product_a < product_b AND (low = high OR block_a <> block_b)").groupBy(
        "product_a", "product_b").agg(F.count("*").alias("orders_together"))
    total = items.agg(F.count_distinct("order_id").alias("n")).scalar().cast("double")
    return pairs.join(held.toDF("product_a", "orders_a"), "product_a").join(
        held.toDF("product_b", "orders_b"), "product_b").select(
        "product_a", "product_b", "orders_together", "orders_a", "orders_b",
        (F.col("orders_together") * total / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift"))


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT order_id, product_id FROM order_items WHERE order_id IS NOT NULL AND product_id IS NOT NULL),
h AS (SELECT product_id, COUNT(*) AS orders FROM b GROUP BY product_id),
p AS (SELECT x.product_id AS product_a, y.product_id AS product_b, COUNT(*) AS orders_together
      FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id GROUP BY 1, 2)
SELECT product_a, product_b, orders_together, ha.orders AS orders_a, hb.orders AS orders_b,
  orders_together * (SELECT COUNT(DISTINCT order_id) FROM order_items)::DOUBLE / (ha.orders::DOUBLE * hb.orders) AS lift
FROM p JOIN h ha ON ha.product_id = product_a JOIN h hb ON hb.product_id = product_b
"""
