"""Further marketplace views: seller handover performance, review scores per
product category and repeat-purchase cohorts.

They follow the same rules as the KPI views: each child is reduced to the
grain it is joined at before the join (an order's categories are a set, an
order's reviews a (count, score sum) pair), so nothing is double counted and
hot keys are combined map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmarts.functions.columns import count_if, days_between, month_start, ratio
from shopmarts.operators.aggregates import share_of_total
from shopmarts.plans.clean import CLEAN_ORDERS_SQL, clean_order_items, clean_order_payments, clean_order_reviews
from shopmarts.plans.kpis import person_order_pairs


def seller_delivery_performance(items: DataFrame, cleaned_orders: DataFrame) -> DataFrame:
    """Per seller: items, orders, how many items were handed to the carrier after
    their shipping limit, and mean carrier-to-customer days.

    Each item is matched to its order; an order's carrier and delivery times are
    the latest recorded across its (repaired) rows. Items of unknown orders are
    left out. ``late_handover_share`` is over items with a carrier time.
    """
    once = cleaned_orders.groupBy("order_id").agg(
        F.max("order_delivered_carrier_date").alias("order_delivered_carrier_date"),
        F.max("order_delivered_customer_date").alias("order_delivered_customer_date"))
    ci = clean_order_items(items).filter(F.col("seller_id").isNotNull())
    j = ci.select("seller_id", "order_id", "shipping_limit_date").join(once, "order_id", "inner")
    carrier, customer = F.col("order_delivered_carrier_date"), F.col("order_delivered_customer_date")
    late = carrier > F.col("shipping_limit_date")
    return (j.groupBy("seller_id")
            .agg(F.count("*").alias("items"), F.count_distinct("order_id").alias("orders"),
                 F.count(carrier).alias("handed_over"), count_if(late).alias("late_handovers"),
                 F.avg(days_between(carrier, customer)).alias("avg_carrier_to_customer_days"))
            .withColumn("late_handover_share", ratio("late_handovers", "handed_over"))
            .orderBy("seller_id"))


def category_review_scores(items: DataFrame, products: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per product category: reviews of orders containing it and their mean score.

    A review counts once for each distinct category among its order's items
    ('Unknown' for missing products or categories), however many items of that
    category the order holds.
    """
    cats = products.select("product_id", "product_category_name")
    order_cats = (clean_order_items(items).select("order_id", "product_id")
                  .join(cats, "product_id", "left")
                  .select("order_id", F.coalesce("product_category_name", F.lit("Unknown"))
                          .alias("product_category"))
                  .distinct())
    per_order = clean_order_reviews(reviews).groupBy("order_id").agg(
        F.count("*").alias("n"), F.sum("review_score").alias("s"), F.count("review_score").alias("k"))
    j = order_cats.join(per_order, "order_id", "inner")
    return (j.groupBy("product_category")
            .agg(F.sum("n").alias("reviews"), F.sum("k").alias("scored_reviews"),
                 ratio(F.sum("s"), F.sum("k")).alias("average_review_score"))
            .orderBy(F.col("reviews").desc(), "product_category"))


def customer_cohorts(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """People per month of their first purchase, and how many bought again in a later month.

    A person's orders are those of their customer rows (matched on customer_id);
    orders without a purchase time are ignored.
    """
    dated = orders.filter(F.col("order_purchase_timestamp").isNotNull())
    people = customers.filter(F.col("customer_unique_id").isNotNull())
    pairs = person_order_pairs(people, dated, ["customer_unique_id"])
    per_person = pairs.groupBy("customer_unique_id").agg(
        month_start(F.min("first_ts")).alias("cohort_month"),
        month_start(F.max("last_ts")).alias("last_month"))
    return (per_person.groupBy("cohort_month")
            .agg(F.count("*").alias("people"),
                 count_if(F.col("last_month") > F.col("cohort_month")).alias("returning_people"))
            .withColumn("returning_share", ratio("returning_people", "people"))
            .orderBy("cohort_month"))


def seller_state_flows(items: DataFrame, sellers: DataFrame, cleaned_orders: DataFrame,
                       customers: DataFrame) -> DataFrame:
    """Item GMV and delivery time per (seller state, customer state) route.

    Items are first reduced to (order, seller) totals; each order counts once
    (its latest repaired purchase and delivery times, its customer id's state
    taken as the smallest state text on record). Unknown sellers, orders or
    customers fall under a null state. ``avg_delivery_days`` is over orders on
    the route with both times.
    """
    per_seller_order = clean_order_items(items).groupBy("order_id", "seller_id").agg(
        F.count("*").alias("items"), F.sum("price").alias("gmv"))
    seller_state = sellers.groupBy("seller_id").agg(F.min("seller_state").alias("seller_state"))
    order_once = cleaned_orders.groupBy("order_id").agg(
        F.min("customer_id").alias("customer_id"),
        F.max("order_purchase_timestamp").alias("purchase"),
        F.max("order_delivered_customer_date").alias("delivered"))
    customer_state = customers.groupBy("customer_id").agg(F.min("customer_state").alias("customer_state"))
    j = (per_seller_order.join(seller_state, "seller_id", "left")
         .join(order_once, "order_id", "left").join(customer_state, "customer_id", "left"))
    return (j.groupBy("seller_state", "customer_state")
            .agg(F.sum("items").alias("items"), F.count_distinct("order_id").alias("orders"),
                 F.sum("gmv").cast("decimal(28,2)").alias("gmv"),
                 F.avg(days_between("purchase", "delivered")).alias("avg_delivery_days"))
            .orderBy(F.col("gmv").desc_nulls_last(), F.col("seller_state").asc_nulls_last(),
                     F.col("customer_state").asc_nulls_last()))


def review_response_times(reviews: DataFrame, late_after_days: int = 30) -> DataFrame:
    """Per month of review creation: reviews, mean days until the answer, and the
    share answered more than ``late_after_days`` days after creation."""
    r = clean_order_reviews(reviews)
    days = days_between("review_creation_date", "review_answer_timestamp")
    return (r.groupBy(month_start("review_creation_date").alias("review_month"))
            .agg(F.count("*").alias("reviews"), F.avg(days).alias("avg_answer_days"),
                 count_if(days > late_after_days).alias("late_answers"))
            .withColumn("late_answer_share", ratio("late_answers", "reviews"))
            .orderBy(F.col("review_month").asc_nulls_last()))


def late_delivery_by_seller_state(items: DataFrame, sellers: DataFrame, cleaned_orders: DataFrame) -> DataFrame:
    """Share of delivered orders that came after the estimate, per seller state and purchase month.

    An order counts once in every state that one of its sellers is in; unknown sellers are
    in the null state. Orders without items, a purchase or a delivery time are left out.
    """
    states = sellers.groupBy("seller_id").agg(F.min("seller_state").alias("seller_state"))
    order_states = (items.select("order_id", "seller_id").distinct().join(states, "seller_id", "left")
                    .select("order_id", "seller_state").distinct())
    delivered = F.col("order_delivered_customer_date")
    months = (cleaned_orders.where(F.col("order_purchase_timestamp").isNotNull() & delivered.isNotNull())
              .groupBy("order_id", month_start("order_purchase_timestamp").alias("order_month"))
              .agg(F.max(F.coalesce(delivered > F.col("order_estimated_delivery_date"), F.lit(False))).alias("late")))
    return (order_states.join(months, "order_id").groupBy("seller_state", "order_month")
            .agg(F.count("*").alias("delivered_orders"), count_if(F.col("late")).alias("late_orders"))
            .withColumn("late_share", ratio("late_orders", "delivered_orders")))


def freight_share_by_category(items: DataFrame, products: DataFrame) -> DataFrame:
    """Freight as a share of price plus freight per category and shipping-limit month.

    Items whose price or freight is missing count in ``items`` but not in the
    sums behind the share; a missing product or category is 'Unknown'.
    """
    cats = products.select("product_id", "product_category_name")
    rows = (clean_order_items(items).join(cats, "product_id", "left")
            .withColumn("product_category", F.coalesce("product_category_name", F.lit("Unknown"))))
    both = F.col("price").isNotNull() & F.col("freight_value").isNotNull()
    return (rows.groupBy("product_category", month_start("shipping_limit_date").alias("month"))
            .agg(F.count("*").alias("items"),
                 F.sum(F.when(both, F.col("price"))).alias("price"),
                 F.sum(F.when(both, F.col("freight_value"))).alias("freight"))
            .withColumn("freight_share", ratio("freight", F.col("price") + F.col("freight")))
            .orderBy("product_category", F.col("month").asc_nulls_last()))


def payment_type_by_state(payments: DataFrame, orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Clean payments, value and share of the state's payments per (customer state, payment type).

    Payments are reduced per (order, type) before meeting orders; an order's
    customer is its smallest customer id on record and that customer's state
    the smallest state text; unknown orders or customers fall under a null state.
    """
    per_order = clean_order_payments(payments).groupBy("order_id", "payment_type").agg(
        F.count("*").alias("payments"), F.sum("payment_value").alias("value"))
    order_customer = orders.groupBy("order_id").agg(F.min("customer_id").alias("customer_id"))
    customer_state = customers.groupBy("customer_id").agg(F.min("customer_state").alias("customer_state"))
    j = per_order.join(order_customer, "order_id", "left").join(customer_state, "customer_id", "left")
    grouped = j.groupBy("customer_state", "payment_type").agg(
        F.sum("payments").alias("payments"), F.sum("value").cast("decimal(28,2)").alias("total_value"))
    return (share_of_total(grouped, "payments", "share_of_state", ["customer_state"], scale=1.0)
            .orderBy(F.col("customer_state").asc_nulls_last(), F.col("payment_type").asc_nulls_last()))


SELLER_DELIVERY_PERFORMANCE_SQL = """
WITH co AS (
  SELECT order_id,
    CASE WHEN order_delivered_carrier_date < order_approved_at THEN NULL ELSE order_delivered_carrier_date END AS car,
    CASE WHEN order_delivered_customer_date < order_delivered_carrier_date THEN NULL
         ELSE order_delivered_customer_date END AS cus
  FROM shop_orders),
o AS (SELECT order_id, MAX(car) AS car, MAX(cus) AS cus FROM co GROUP BY order_id),
j AS (SELECT i.seller_id, i.order_id, i.shipping_limit_date, o.car, o.cus
      FROM order_items i JOIN o ON i.order_id = o.order_id WHERE i.seller_id IS NOT NULL)
SELECT seller_id, COUNT(*) AS items, COUNT(DISTINCT order_id) AS orders, COUNT(car) AS handed_over,
  COUNT(*) FILTER (WHERE car > shipping_limit_date) AS late_handovers,
  AVG(CAST(date_diff('microsecond', car, cus) AS DOUBLE) / 86400000000.0) AS avg_carrier_to_customer_days,
  CAST(COUNT(*) FILTER (WHERE car > shipping_limit_date) AS DOUBLE) / NULLIF(COUNT(car), 0) AS late_handover_share
FROM j GROUP BY seller_id ORDER BY seller_id
"""

CATEGORY_REVIEW_SCORES_SQL = """
WITH oc AS (SELECT DISTINCT i.order_id, COALESCE(p.product_category_name, 'Unknown') AS product_category
            FROM order_items i LEFT JOIN products p ON i.product_id = p.product_id),
r AS (SELECT order_id, COUNT(*) AS n, SUM(review_score) AS s, COUNT(review_score) AS k
      FROM order_reviews GROUP BY order_id)
SELECT product_category, CAST(SUM(n) AS BIGINT) AS reviews, CAST(SUM(k) AS BIGINT) AS scored_reviews,
  CAST(SUM(s) AS DOUBLE) / NULLIF(SUM(k), 0) AS average_review_score
FROM oc JOIN r ON oc.order_id = r.order_id GROUP BY product_category
ORDER BY reviews DESC, product_category
"""

CUSTOMER_COHORTS_SQL = """
WITH p AS (
  SELECT c.customer_unique_id, CAST(date_trunc('month', MIN(o.order_purchase_timestamp)) AS TIMESTAMP) AS cohort_month,
         CAST(date_trunc('month', MAX(o.order_purchase_timestamp)) AS TIMESTAMP) AS last_month
  FROM customers c JOIN shop_orders o ON c.customer_id = o.customer_id
  WHERE o.order_purchase_timestamp IS NOT NULL AND c.customer_unique_id IS NOT NULL
  GROUP BY c.customer_unique_id)
SELECT cohort_month, COUNT(*) AS people, COUNT(*) FILTER (WHERE last_month > cohort_month) AS returning_people,
  CAST(COUNT(*) FILTER (WHERE last_month > cohort_month) AS DOUBLE) / COUNT(*) AS returning_share
FROM p GROUP BY cohort_month ORDER BY cohort_month
"""

SELLER_STATE_FLOWS_SQL = """
WITH so AS (SELECT order_id, seller_id, COUNT(*) AS items, SUM(CAST(price AS DECIMAL(18,2))) AS gmv
            FROM order_items GROUP BY order_id, seller_id),
ss AS (SELECT seller_id, MIN(seller_state) AS seller_state FROM sellers GROUP BY seller_id),
co AS (SELECT order_id, customer_id, order_purchase_timestamp,
         CASE WHEN order_delivered_customer_date < order_delivered_carrier_date THEN NULL
              ELSE order_delivered_customer_date END AS d FROM shop_orders),
oo AS (SELECT order_id, MIN(customer_id) AS customer_id, MAX(order_purchase_timestamp) AS purchase, MAX(d) AS delivered
       FROM co GROUP BY order_id),
cs AS (SELECT customer_id, MIN(customer_state) AS customer_state FROM customers GROUP BY customer_id)
SELECT ss.seller_state, cs.customer_state, CAST(SUM(so.items) AS BIGINT) AS items,
  COUNT(DISTINCT so.order_id) AS orders, CAST(SUM(so.gmv) AS DECIMAL(28,2)) AS gmv,
  AVG(CAST(date_diff('microsecond', oo.purchase, oo.delivered) AS DOUBLE) / 86400000000.0) AS avg_delivery_days
FROM so LEFT JOIN ss ON so.seller_id = ss.seller_id LEFT JOIN oo ON so.order_id = oo.order_id
LEFT JOIN cs ON oo.customer_id = cs.customer_id
GROUP BY 1, 2 ORDER BY gmv DESC NULLS LAST, seller_state NULLS LAST, customer_state NULLS LAST
"""

REVIEW_RESPONSE_TIMES_SQL = """
SELECT CAST(date_trunc('month', review_creation_date) AS TIMESTAMP) AS review_month, COUNT(*) AS reviews,
  AVG(CAST(date_diff('microsecond', review_creation_date, review_answer_timestamp) AS DOUBLE) / 86400000000.0) AS avg_answer_days,
  COUNT(*) FILTER (WHERE CAST(date_diff('microsecond', review_creation_date, review_answer_timestamp) AS DOUBLE) / 86400000000.0 > 30) AS late_answers,
  CAST(COUNT(*) FILTER (WHERE CAST(date_diff('microsecond', review_creation_date, review_answer_timestamp) AS DOUBLE) / 86400000000.0 > 30) AS DOUBLE) / COUNT(*) AS late_answer_share
FROM order_reviews GROUP BY 1 ORDER BY 1 NULLS LAST
"""

FREIGHT_SHARE_BY_CATEGORY_SQL = """
WITH r AS (
  SELECT COALESCE(p.product_category_name, 'Unknown') AS product_category,
    CAST(date_trunc('month', i.shipping_limit_date) AS TIMESTAMP) AS month,
    CAST(i.price AS DECIMAL(18,2)) AS price, CAST(i.freight_value AS DECIMAL(18,2)) AS freight
  FROM order_items i LEFT JOIN products p ON i.product_id = p.product_id)
SELECT product_category, month, COUNT(*) AS items,
  CAST(SUM(CASE WHEN price IS NOT NULL AND freight IS NOT NULL THEN price END) AS DECIMAL(28,2)) AS price,
  CAST(SUM(CASE WHEN price IS NOT NULL AND freight IS NOT NULL THEN freight END) AS DECIMAL(28,2)) AS freight,
  CAST(SUM(CASE WHEN price IS NOT NULL AND freight IS NOT NULL THEN freight END) AS DOUBLE)
    / NULLIF(CAST(SUM(CASE WHEN price IS NOT NULL AND freight IS NOT NULL THEN price END)
                  + SUM(CASE WHEN price IS NOT NULL AND freight IS NOT NULL THEN freight END) AS DOUBLE), 0) AS freight_share
FROM r GROUP BY 1, 2 ORDER BY 1, 2 NULLS LAST
"""

PAYMENT_TYPE_BY_STATE_SQL = """
WITH p AS (SELECT order_id, payment_type, COUNT(*) AS payments, SUM(CAST(payment_value AS DECIMAL(18,2))) AS value
           FROM order_payments WHERE payment_installments >= 1 GROUP BY 1, 2),
oc AS (SELECT order_id, MIN(customer_id) AS customer_id FROM shop_orders GROUP BY 1),
cs AS (SELECT customer_id, MIN(customer_state) AS customer_state FROM customers GROUP BY 1),
g AS (SELECT cs.customer_state, p.payment_type, CAST(SUM(p.payments) AS BIGINT) AS payments,
        CAST(SUM(p.value) AS DECIMAL(28,2)) AS total_value
      FROM p LEFT JOIN oc ON p.order_id = oc.order_id LEFT JOIN cs ON oc.customer_id = cs.customer_id
      GROUP BY 1, 2)
SELECT customer_state, payment_type, payments, total_value,
  CAST(payments AS DOUBLE) / SUM(payments) OVER (PARTITION BY customer_state) AS share_of_state
FROM g ORDER BY customer_state NULLS LAST, payment_type NULLS LAST
"""

LATE_DELIVERY_BY_SELLER_STATE_SQL = f"""
WITH co AS ({CLEAN_ORDERS_SQL}),
d AS (SELECT order_id, CAST(date_trunc('month', order_purchase_timestamp) AS TIMESTAMP) AS order_month,
        order_delivered_customer_date > order_estimated_delivery_date AS late
      FROM co WHERE order_purchase_timestamp IS NOT NULL AND order_delivered_customer_date IS NOT NULL),
s AS (SELECT DISTINCT order_id, seller_state FROM order_items LEFT JOIN sellers USING (seller_id))
SELECT seller_state, order_month, COUNT(DISTINCT order_id) AS delivered_orders,
  COUNT(DISTINCT order_id) FILTER (WHERE late) AS late_orders,
  COUNT(DISTINCT order_id) FILTER (WHERE late)::DOUBLE / COUNT(DISTINCT order_id) AS late_share
FROM s JOIN d USING (order_id) GROUP BY 1, 2
"""
