"""Business questions the marketplace model answers beyond the headline KPIs:
delivery times, customer location, best-selling products, installment use,
reviews against delivery experience, and seller performance.

Same principles as the KPI views: clean tables in, children aggregated to
the grain they are joined at, exact decimal money, and top-n lists that only
ever move ``n`` rows to one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopmarts.functions.columns import count_if, days_between, month_start, ratio
from shopmarts.operators.aggregates import first_by_priority, ranked_top, share_of_total
from shopmarts.plans.clean import clean_order_items, clean_order_payments, clean_order_reviews
from shopmarts.plans.kpis import order_item_totals, person_order_pairs


def _delivered(cleaned_orders: DataFrame) -> DataFrame:
    return cleaned_orders.filter(F.col("order_purchase_timestamp").isNotNull()
                                 & F.col("order_delivered_customer_date").isNotNull())


def _late() -> Column:
    return F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date")


def delivery_time_by_month(cleaned_orders: DataFrame) -> DataFrame:
    """Delivered orders, mean days to delivery and late deliveries per purchase month.

    Uses the repaired times of the clean layer; status is not consulted. A null
    estimate is never late.
    """
    d = _delivered(cleaned_orders)
    return (d.groupBy(month_start("order_purchase_timestamp").alias("order_month"))
            .agg(F.count("*").alias("delivered_orders"),
                 F.avg(days_between("order_purchase_timestamp", "order_delivered_customer_date"))
                 .alias("avg_delivery_days"),
                 count_if(_late()).alias("late_orders"))
            .withColumn("late_share", ratio("late_orders", "delivered_orders"))
            .orderBy("order_month"))


def sales_by_customer_state(customers: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    """Distinct orders, distinct people and item GMV per customer state.

    Pairs are customers rows joined to orders rows on customer_id, each carrying
    its order's item total. A person who moved counts in each state.
    """
    totals = order_item_totals(items).select("order_id", F.col("gmv").alias("p"))
    pairs = person_order_pairs(customers, orders, ["customer_state", "customer_unique_id"], totals)
    weighted = F.col("p") * F.col("pairs").cast("decimal(20,0)")
    return (pairs.groupBy("customer_state")
            .agg(F.count_distinct("order_id").alias("orders"),
                 F.count_distinct("customer_unique_id").alias("customers"),
                 F.sum(weighted).cast("decimal(28,2)").alias("gmv"))
            .orderBy(F.col("gmv").desc_nulls_last(), F.col("customer_state")))


def best_selling_products(items: DataFrame, products: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` products with the most units sold, with category and GMV.

    Items are aggregated per product first (map-side combined, so a hot product
    costs one row per task). The ids of the ``n`` winners are broadcast to pick
    their rows from products, so the rest of that table is never shuffled.
    """
    per_product = clean_order_items(items).groupBy("product_id").agg(
        F.count("*").alias("units"), F.sum("price").alias("gmv"))
    top = ranked_top(per_product, n, [F.col("units").desc(), F.col("gmv").desc_nulls_last(),
                                      F.col("product_id").asc()])
    cats = products.select("product_id", "product_category_name").join(
        F.broadcast(top.select("product_id")), "product_id", "left_semi")
    joined = top.join(cats, "product_id", "left")
    return (joined.select(F.col("rank").cast("int").alias("rank"), "product_id",
                          F.coalesce("product_category_name", F.lit("Unknown")).alias("product_category"),
                          "units", "gmv")
            .orderBy("rank"))


def installment_usage(payments: DataFrame) -> DataFrame:
    """Clean payments, value and share of type per (payment type, installment count)."""
    cp = clean_order_payments(payments)
    grouped = cp.groupBy("payment_type", "payment_installments").agg(
        F.count("*").alias("payments"), F.sum("payment_value").alias("total_value"))
    return (share_of_total(grouped, "payments", "share_of_type", ["payment_type"], scale=1.0)
            .orderBy("payment_type", "payment_installments"))


def review_score_by_delivery(reviews: DataFrame, cleaned_orders: DataFrame) -> DataFrame:
    """Per review score: reviews, mean delivery days and share delivered late.

    Orders are taken once per order id (among its rows that have both purchase
    and delivery time); reviews of unknown orders or of orders without those
    times are left out.
    """
    once = first_by_priority(
        _delivered(cleaned_orders), "order_id",
        [F.col("order_purchase_timestamp"), F.col("order_delivered_customer_date"),
         F.col("order_estimated_delivery_date")],
        ["order_purchase_timestamp", "order_delivered_customer_date", "order_estimated_delivery_date"])
    r = clean_order_reviews(reviews).select("order_id", "review_score")
    joined = r.join(once, "order_id", "inner")
    return (joined.groupBy("review_score")
            .agg(F.count("*").alias("reviews"),
                 F.avg(days_between("order_purchase_timestamp", "order_delivered_customer_date"))
                 .alias("avg_delivery_days"),
                 ratio(count_if(_late()), F.count("*")).alias("late_share"))
            .orderBy(F.col("review_score").desc_nulls_first()))


def top_sellers(items: DataFrame, sellers: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` sellers with the highest item GMV, with items, orders and state.

    Items are aggregated per seller before anything is joined. The ``n`` ranked
    rows then look up their state among the sellers, reduced to one row each.
    """
    ci = clean_order_items(items).filter(F.col("seller_id").isNotNull())
    per_seller = ci.groupBy("seller_id").agg(
        F.count("*").alias("items"), F.count_distinct("order_id").alias("orders"),
        F.sum("price").alias("gmv"))
    top = ranked_top(per_seller, n, [F.col("gmv").desc_nulls_last(), F.col("seller_id").asc()])
    states = first_by_priority(sellers, "seller_id", [F.col("seller_state")], ["seller_state"])
    joined = top.join(states, "seller_id", "left")
    return joined.select(F.col("rank").cast("int").alias("rank"), "seller_id", "seller_state",
                         "items", "orders", "gmv").orderBy("rank")


def seller_monthly_sales(items: DataFrame) -> DataFrame:
    """Items, distinct orders and GMV per seller and shipping-limit month."""
    ci = clean_order_items(items)
    return (ci.groupBy("seller_id", month_start("shipping_limit_date").alias("month"))
            .agg(F.count("*").alias("items"), F.count_distinct("order_id").alias("orders"),
                 F.sum("price").alias("gmv"))
            .orderBy(F.col("seller_id").asc_nulls_last(), "month"))


_CLEAN_ORDERS = """(
SELECT order_id, order_purchase_timestamp, order_estimated_delivery_date,
  CASE WHEN order_delivered_customer_date < order_delivered_carrier_date THEN NULL
       ELSE order_delivered_customer_date END AS order_delivered_customer_date
FROM shop_orders)"""

DELIVERY_TIME_BY_MONTH_SQL = f"""
SELECT CAST(date_trunc('month', order_purchase_timestamp) AS TIMESTAMP) AS order_month,
  COUNT(*) AS delivered_orders,
  AVG(CAST(date_diff('microsecond', order_purchase_timestamp, order_delivered_customer_date) AS DOUBLE) / 86400000000.0) AS avg_delivery_days,
  COUNT(*) FILTER (WHERE order_delivered_customer_date > order_estimated_delivery_date) AS late_orders,
  CAST(COUNT(*) FILTER (WHERE order_delivered_customer_date > order_estimated_delivery_date) AS DOUBLE) / COUNT(*) AS late_share
FROM {_CLEAN_ORDERS} o
WHERE order_purchase_timestamp IS NOT NULL AND order_delivered_customer_date IS NOT NULL
GROUP BY 1 ORDER BY 1
"""

SALES_BY_CUSTOMER_STATE_SQL = """
WITH t AS (SELECT order_id, SUM(CAST(price AS DECIMAL(18,2))) AS p FROM order_items GROUP BY order_id)
SELECT c.customer_state, COUNT(DISTINCT o.order_id) AS orders, COUNT(DISTINCT c.customer_unique_id) AS customers,
  CAST(SUM(t.p) AS DECIMAL(28,2)) AS gmv
FROM customers c JOIN shop_orders o ON c.customer_id = o.customer_id LEFT JOIN t ON o.order_id = t.order_id
GROUP BY c.customer_state
"""

BEST_SELLING_PRODUCTS_SQL = """
WITH p AS (SELECT product_id, COUNT(*) AS units, CAST(SUM(CAST(price AS DECIMAL(18,2))) AS DECIMAL(28,2)) AS gmv
           FROM order_items GROUP BY product_id),
r AS (SELECT CAST(ROW_NUMBER() OVER (ORDER BY units DESC, gmv DESC NULLS LAST, product_id) AS INTEGER) AS rank, *
      FROM p)
SELECT r.rank, r.product_id, COALESCE(pr.product_category_name, 'Unknown') AS product_category, r.units, r.gmv
FROM r LEFT JOIN products pr ON r.product_id = pr.product_id WHERE r.rank <= 100 ORDER BY r.rank
"""

INSTALLMENT_USAGE_SQL = """
SELECT payment_type, CAST(payment_installments AS INTEGER) AS payment_installments, COUNT(*) AS payments,
  CAST(SUM(CAST(payment_value AS DECIMAL(18,2))) AS DECIMAL(28,2)) AS total_value,
  CAST(COUNT(*) AS DOUBLE) / SUM(COUNT(*)) OVER (PARTITION BY payment_type) AS share_of_type
FROM order_payments WHERE payment_installments >= 1 GROUP BY 1, 2
"""

REVIEW_SCORE_BY_DELIVERY_SQL = f"""
WITH o AS (
  SELECT order_id, min(struct_pack(a := order_purchase_timestamp, b := order_delivered_customer_date,
                                   c := order_estimated_delivery_date)) AS s
  FROM {_CLEAN_ORDERS} x
  WHERE order_purchase_timestamp IS NOT NULL AND order_delivered_customer_date IS NOT NULL GROUP BY order_id),
d AS (SELECT order_id, s.a AS pt, s.b AS dt, s.c AS et FROM o)
SELECT CAST(r.review_score AS INTEGER) AS review_score, COUNT(*) AS reviews,
  AVG(CAST(date_diff('microsecond', d.pt, d.dt) AS DOUBLE) / 86400000000.0) AS avg_delivery_days,
  CAST(COUNT(*) FILTER (WHERE d.dt > d.et) AS DOUBLE) / COUNT(*) AS late_share
FROM order_reviews r JOIN d ON r.order_id = d.order_id GROUP BY 1
"""

TOP_SELLERS_SQL = """
WITH s AS (SELECT seller_id, COUNT(*) AS items, COUNT(DISTINCT order_id) AS orders,
                  CAST(SUM(CAST(price AS DECIMAL(18,2))) AS DECIMAL(28,2)) AS gmv
           FROM order_items WHERE seller_id IS NOT NULL GROUP BY seller_id),
r AS (SELECT CAST(ROW_NUMBER() OVER (ORDER BY gmv DESC NULLS LAST, seller_id) AS INTEGER) AS rank, * FROM s),
st AS (SELECT seller_id, MIN(seller_state) AS seller_state FROM sellers GROUP BY seller_id)
SELECT r.rank, r.seller_id, st.seller_state, r.items, r.orders, r.gmv
FROM r LEFT JOIN st ON r.seller_id = st.seller_id WHERE r.rank <= 100 ORDER BY r.rank
"""

SELLER_MONTHLY_SALES_SQL = """
SELECT seller_id, CAST(date_trunc('month', shipping_limit_date) AS TIMESTAMP) AS month, COUNT(*) AS items,
  COUNT(DISTINCT order_id) AS orders, CAST(SUM(CAST(price AS DECIMAL(18,2))) AS DECIMAL(28,2)) AS gmv
FROM order_items GROUP BY 1, 2
"""
