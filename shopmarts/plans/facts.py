"""Order facts: one row per order with every child table aggregated to the
order grain first, and the per-order payment reconciliation built on it.

Each child is grouped by ``order_id`` on its own (map-side partial sums), so
the three aggregates and the order rows are all hash-partitioned on the same
key and meet in co-partitioned joins: no child multiplies another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmarts.functions.columns import ratio
from shopmarts.operators.aggregates import first_by_priority
from shopmarts.plans.clean import clean_order_items, clean_order_payments, clean_order_reviews


def order_facts(orders: DataFrame, items: DataFrame, payments: DataFrame,
                reviews: DataFrame) -> DataFrame:
    """One row per distinct order id with item, clean-payment and review aggregates.

    When repeated order rows differ, the order's attributes come from the row
    that sorts first by (customer_id, order_status, purchase time). Children of
    unknown orders are left out; counts are 0 for orders without children.
    """
    heads = first_by_priority(
        orders, "order_id",
        [F.col("customer_id"), F.col("order_status"), F.col("order_purchase_timestamp")],
        ["customer_id", "order_status", "order_purchase_timestamp"])
    it = clean_order_items(items).groupBy("order_id").agg(
        F.count("*").alias("item_count"), F.sum("price").alias("items_price"),
        F.sum("freight_value").alias("items_freight"))
    pay = clean_order_payments(payments).groupBy("order_id").agg(
        F.count("*").alias("payment_count"), F.sum("payment_value").alias("payment_total"))
    rev = clean_order_reviews(reviews).groupBy("order_id").agg(
        F.count("*").alias("review_count"),
        ratio(F.sum("review_score"), F.count("review_score")).alias("average_review_score"))
    zero = F.lit(0).cast("long")
    return (heads.join(it, "order_id", "left").join(pay, "order_id", "left")
            .join(rev, "order_id", "left")
            .select("order_id", "customer_id", "order_status", "order_purchase_timestamp",
                    F.coalesce("item_count", zero).alias("item_count"), "items_price",
                    "items_freight", F.coalesce("payment_count", zero).alias("payment_count"),
                    "payment_total", F.coalesce("review_count", zero).alias("review_count"),
                    "average_review_score"))


def order_payment_reconciliation(facts: DataFrame) -> DataFrame:
    """Amount paid against price plus freight per order, classified.

    First match wins: no_items, no_payment, matched, overpaid, underpaid.
    """
    z = F.lit(0).cast("decimal(28,2)")
    due = (F.coalesce("items_price", z) + F.coalesce("items_freight", z)).cast("decimal(28,2)")
    paid = F.coalesce("payment_total", z).cast("decimal(28,2)")
    diff = (paid - due).cast("decimal(28,2)")
    status = (F.when(F.col("item_count") == 0, F.lit("no_items"))
              .when(F.col("payment_count") == 0, F.lit("no_payment"))
              .when(diff == 0, F.lit("matched"))
              .when(diff > 0, F.lit("overpaid")).otherwise(F.lit("underpaid")))
    return facts.select("order_id", due.alias("amount_due"), paid.alias("amount_paid"),
                        diff.alias("difference"), status.alias("status"))


ORDER_FACTS_SQL = """
WITH h AS (
  SELECT order_id, min(struct_pack(a := customer_id, b := order_status, c := order_purchase_timestamp)) AS s
  FROM shop_orders GROUP BY order_id),
it AS (SELECT order_id, COUNT(*) AS n, SUM(CAST(price AS DECIMAL(18,2))) AS p,
              SUM(CAST(freight_value AS DECIMAL(18,2))) AS f FROM order_items GROUP BY order_id),
pay AS (SELECT order_id, COUNT(*) AS n, SUM(CAST(payment_value AS DECIMAL(18,2))) AS v
        FROM order_payments WHERE payment_installments >= 1 GROUP BY order_id),
rev AS (SELECT order_id, COUNT(*) AS n, CAST(SUM(review_score) AS DOUBLE) / NULLIF(COUNT(review_score), 0) AS a
        FROM order_reviews GROUP BY order_id)
SELECT h.order_id, h.s.a AS customer_id, h.s.b AS order_status, h.s.c AS order_purchase_timestamp,
  COALESCE(it.n, 0) AS item_count, CAST(it.p AS DECIMAL(28,2)) AS items_price,
  CAST(it.f AS DECIMAL(28,2)) AS items_freight, COALESCE(pay.n, 0) AS payment_count,
  CAST(pay.v AS DECIMAL(28,2)) AS payment_total, COALESCE(rev.n, 0) AS review_count,
  rev.a AS average_review_score
FROM h LEFT JOIN it ON h.order_id = it.order_id LEFT JOIN pay ON h.order_id = pay.order_id
LEFT JOIN rev ON h.order_id = rev.order_id
"""

ORDER_PAYMENT_RECONCILIATION_SQL = """
WITH f AS (""" + ORDER_FACTS_SQL + """),
d AS (SELECT order_id, item_count, payment_count,
        CAST(COALESCE(items_price, 0) + COALESCE(items_freight, 0) AS DECIMAL(28,2)) AS amount_due,
        CAST(COALESCE(payment_total, 0) AS DECIMAL(28,2)) AS amount_paid FROM f)
SELECT order_id, amount_due, amount_paid, CAST(amount_paid - amount_due AS DECIMAL(28,2)) AS difference,
  CASE WHEN item_count = 0 THEN 'no_items' WHEN payment_count = 0 THEN 'no_payment'
       WHEN amount_paid = amount_due THEN 'matched' WHEN amount_paid > amount_due THEN 'overpaid'
       ELSE 'underpaid' END AS status
FROM d
"""
