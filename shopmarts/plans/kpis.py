"""The eight KPI views of the marketplace and the order-grain step that keeps
them free of fan-out.

Central rule: a child table (items) is aggregated to the order grain *before*
it meets orders, so three items and two payments never become six rows. All
money is summed as exact decimals of cents; ratios are computed as doubles from
those exact sums. None of the views filters on order status.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmarts.functions.columns import count_if, full_id, month_start, percentage, ratio, short_id, with_short_ids
from shopmarts.operators.aggregates import one_row, share_of_total
from shopmarts.plans.clean import clean_order_items, clean_order_payments, clean_order_reviews


# Exact sums of cents.
MONEY_TOTAL = "decimal(28,2)"


def order_item_totals(items: DataFrame) -> DataFrame:
    """Price and freight totals per order id (raw items in, rounded to cents).

    One ``groupBy(order_id)`` with map-side partial sums; orphans and repeats
    are included; a total is null when the order has no non-null value.
    """
    ci = clean_order_items(items)
    return ci.groupBy("order_id").agg(F.sum("price").alias("gmv"),
                                      F.sum("freight_value").alias("freight"))


def person_order_pairs(customers: DataFrame, orders: DataFrame, customer_cols: list[str],
                       totals: DataFrame | None = None) -> DataFrame:
    """Weighted (customer attributes, order) pairs without materialising repeats.

    Semantically every customers row is paired with every orders row of the
    same customer_id. Both sides are first reduced per key (customer rows per
    (customer_id, attributes), order rows per (customer_id, order_id)), so the
    join moves one row per distinct key combination and ``pairs`` carries how
    many raw pairs each output row stands for. With ``totals`` the order's item
    total ``p`` is attached. Also returns the order's first and last purchase time.
    """
    c = customers.groupBy("customer_id", *customer_cols).agg(F.count("*").alias("_c_rows"))
    o = orders.groupBy("customer_id", "order_id").agg(
        F.count("*").alias("_o_rows"), F.min("order_purchase_timestamp").alias("first_ts"),
        F.max("order_purchase_timestamp").alias("last_ts"))
    if totals is not None:
        o = o.join(totals, "order_id", "left")
    j = c.join(o, "customer_id", "inner")
    extra = ["p"] if totals is not None else []
    return j.select(*customer_cols, "order_id", (F.col("_c_rows") * F.col("_o_rows")).alias("pairs"),
                    "first_ts", "last_ts", *extra)


def order_kpis(orders: DataFrame, customers: DataFrame, items: DataFrame,
               reviews: DataFrame, people: DataFrame | None = None) -> DataFrame:
    """Headline KPIs in one row.

    Each input is aggregated on its own and the one-row results are placed side
    by side as scalar subqueries, so no table multiplies another. ``total_customers`` counts people who have an order
    (customers without orders are left out); ``aov`` divides item GMV by *all*
    orders, with or without items; the review average is per review row. ``people``
    is the stored result of :func:`customer_analysis` over the same tables, if there is one.
    """
    order_agg = orders.agg(F.count_distinct(short_id("order_id")).alias("total_orders"))
    if people is None:
        people = (person_order_pairs(customers, orders, ["customer_unique_id"])
                  .groupBy("customer_unique_id")
                  .agg(F.count_distinct("order_id").alias("total_orders")))
    people_agg = people.filter(F.col("customer_unique_id").isNotNull()).agg(
        F.count("*").alias("total_customers"), count_if(F.col("total_orders") > 1).alias("repeat_customers"))
    ci = clean_order_items(items)
    item_agg = ci.agg(F.sum("price").alias("gmv"), F.sum("freight_value").alias("total_freight"),
                      F.count("*").alias("total_items"))
    review_agg = clean_order_reviews(reviews).agg(
        ratio(F.sum("review_score"), F.count("review_score")).alias("average_review_score"))
    return (one_row(order_agg, people_agg, item_agg, review_agg)
            .select("total_orders", "total_customers", "gmv", "total_freight",
                    (F.col("gmv") + F.col("total_freight")).cast(MONEY_TOTAL).alias("merchandise_plus_freight"),
                    ratio("gmv", "total_orders").alias("aov"),
                    "total_items", "repeat_customers", "average_review_score"))


def monthly_sales(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Orders, GMV, freight and order value per purchase month, ascending, null month last.

    Items are totalled per order first (``order_item_totals``); every order row,
    repeats included, then carries its order's totals into its month. Orphan
    items match no order and are left out; orders without items count in
    ``total_orders`` only. Empty months are not filled.
    """
    totals = order_item_totals(with_short_ids(items, "order_id"))
    rows = (with_short_ids(orders, "order_id").select("order_id", month_start("order_purchase_timestamp").alias("order_month"))
            .join(totals, "order_id", "left"))
    both = F.when(F.col("gmv").isNotNull() & F.col("freight").isNotNull(),
                  F.col("gmv") + F.col("freight"))
    return (rows.groupBy("order_month")
            .agg(F.count_distinct("order_id").alias("total_orders"),
                 F.sum("gmv").cast(MONEY_TOTAL).alias("gmv"), F.sum("freight").cast(MONEY_TOTAL).alias("total_freight"),
                 F.sum(both).cast(MONEY_TOTAL).alias("merchandise_plus_freight"))
            .withColumn("aov", ratio("gmv", "total_orders"))
            .orderBy(F.col("order_month").asc_nulls_last()))


def _with_category(items: DataFrame, products: DataFrame) -> DataFrame:
    """Items with the category of their product, 'Unknown' when missing or null."""
    cats = with_short_ids(products.select("product_id", "product_category_name"), "product_id")
    return (clean_order_items(with_short_ids(items, "order_id", "product_id")).join(cats, "product_id", "left")
            .withColumn("product_category",
                        F.coalesce(F.col("product_category_name"), F.lit("Unknown"))))


def category_sales(items: DataFrame, products: DataFrame) -> DataFrame:
    """Items, GMV, freight and distinct orders per native category, GMV descending.

    Orphan items and products without a category fall under 'Unknown'. Category
    text is grouped exactly as stored. ``order_count`` does not add up across
    categories; ``total_items`` and ``gmv`` add up to the headline KPIs.
    """
    rows = _with_category(items, products)
    both = F.when(F.col("price").isNotNull() & F.col("freight_value").isNotNull(),
                  F.col("price") + F.col("freight_value"))
    return (rows.groupBy("product_category")
            .agg(F.count("*").alias("total_items"), F.sum("price").alias("gmv"),
                 F.sum("freight_value").alias("total_freight"),
                 F.sum(both).cast(MONEY_TOTAL).alias("merchandise_plus_freight"),
                 F.count_distinct("order_id").alias("order_count"))
            .orderBy(F.col("gmv").desc_nulls_first(), F.col("product_category")))


def payment_analysis(payments: DataFrame) -> DataFrame:
    """Orders, transactions, total and average value per payment type, over clean payments."""
    cp = clean_order_payments(with_short_ids(payments, "order_id"))
    return (cp.groupBy("payment_type")
            .agg(F.count_distinct("order_id").alias("total_orders"),
                 F.count("*").alias("payment_transaction_count"),
                 F.sum("payment_value").alias("total_payment_value"),
                 ratio(F.sum("payment_value"), F.count("payment_value")).alias("average_payment_value"))
            .orderBy(F.col("total_payment_value").desc_nulls_first(), F.col("payment_type")))


def review_analysis(reviews: DataFrame) -> DataFrame:
    """Review rows per score, score descending with the null score first."""
    return (clean_order_reviews(reviews).groupBy("review_score")
            .agg(F.count("*").alias("review_count"))
            .orderBy(F.col("review_score").desc_nulls_first()))


def order_status_share(orders: DataFrame) -> DataFrame:
    """Order rows and their percentage per exact status text (null is a group)."""
    counts = orders.groupBy("order_status").agg(F.count("*").alias("total_orders"))
    return (share_of_total(counts, "total_orders", "percentage_of_orders")
            .orderBy(F.col("total_orders").desc(), F.col("order_status").asc_nulls_last()))


def customer_analysis(customers: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per person: distinct orders, item GMV, first and last purchase, and type.

    Pairs are customers rows joined to orders rows on customer_id (repeated rows
    make extra pairs); each pair carries its order's item total. Both sides are
    reduced per key before the join, so repeats only add weight, never rows. The
    rows come in no order, as there is one per person.
    """
    totals = order_item_totals(with_short_ids(items, "order_id")).select("order_id", F.col("gmv").alias("p"))
    pairs = person_order_pairs(with_short_ids(customers, "customer_id", "customer_unique_id"),
                               with_short_ids(orders, "customer_id", "order_id"), ["customer_unique_id"], totals)
    weighted = F.col("p") * F.col("pairs").cast("decimal(20,0)")
    return (pairs.groupBy("customer_unique_id")
            .agg(F.count_distinct("order_id").alias("total_orders"),
                 F.sum(weighted).cast("decimal(28,2)").alias("total_gmv"),
                 F.min("first_ts").alias("first_order_date"),
                 F.max("last_ts").alias("last_order_date"))
            .withColumn("customer_unique_id", full_id("customer_unique_id"))
            .withColumn("customer_type", F.when(F.col("total_orders") > 1, F.lit("Repeat"))
                        .otherwise(F.lit("One-Time"))))


def data_quality_summary(invalid: DataFrame, cleaned_orders: DataFrame,
                         products: DataFrame) -> DataFrame:
    """One row of quality outcomes.

    ``valid_order_timestamp_percentage`` looks at the approval flag only, over
    rows where it is non-null, so it can read 100 while carrier or delivery
    times were repaired on many orders.
    """
    inv = invalid.agg(F.count("*").alias("total_invalid_records"),
                      count_if(F.col("source_table") == "products").alias("invalid_product_records"),
                      count_if(F.col("source_table") == "order_payments").alias("invalid_payment_records"))
    flags = ["is_order_approved_at_valid", "is_order_delivered_carrier_date_valid",
             "is_order_delivered_customer_date_valid"]
    any_false = None
    for f in flags:
        any_false = (~F.col(f)) if any_false is None else (any_false | ~F.col(f))
    ords = cleaned_orders.agg(
        count_if(any_false).alias("orders_with_timestamp_anomalies"),
        percentage(count_if(F.col(flags[0])), F.count(flags[0])).alias("valid_order_timestamp_percentage"))
    prods = products.agg(count_if(F.col("product_category_name").isNull())
                         .alias("products_with_missing_category"))
    return one_row(inv, ords, prods).select(
        "total_invalid_records", "invalid_product_records", "invalid_payment_records",
        "orders_with_timestamp_anomalies", "products_with_missing_category",
        "valid_order_timestamp_percentage")


ORDER_ITEM_TOTALS_SQL = """
SELECT order_id, CAST(SUM(CAST(price AS DECIMAL(18,2))) AS DECIMAL(28,2)) AS gmv,
  CAST(SUM(CAST(freight_value AS DECIMAL(18,2))) AS DECIMAL(28,2)) AS freight
FROM order_items GROUP BY order_id
"""

ORDER_KPIS_SQL = """
WITH o AS (SELECT COUNT(DISTINCT order_id) AS total_orders FROM shop_orders),
pp AS (
  SELECT c.customer_unique_id, COUNT(DISTINCT so.order_id) AS n
  FROM customers c JOIN shop_orders so ON c.customer_id = so.customer_id
  WHERE c.customer_unique_id IS NOT NULL GROUP BY c.customer_unique_id),
p AS (SELECT COUNT(*) AS total_customers, COUNT(*) FILTER (WHERE n > 1) AS repeat_customers FROM pp),
i AS (SELECT CAST(SUM(CAST(price AS DECIMAL(18,2))) AS DECIMAL(28,2)) AS gmv,
             CAST(SUM(CAST(freight_value AS DECIMAL(18,2))) AS DECIMAL(28,2)) AS total_freight,
             COUNT(*) AS total_items FROM order_items),
r AS (SELECT CAST(SUM(review_score) AS DOUBLE) / NULLIF(COUNT(review_score), 0) AS average_review_score
      FROM order_reviews)
SELECT o.total_orders, p.total_customers, i.gmv, i.total_freight,
  CAST(i.gmv + i.total_freight AS DECIMAL(28,2)) AS merchandise_plus_freight,
  CAST(i.gmv AS DOUBLE) / NULLIF(o.total_orders, 0) AS aov,
  i.total_items, p.repeat_customers, r.average_review_score
FROM o, p, i, r
"""

MONTHLY_SALES_SQL = """
WITH t AS (
  SELECT order_id, SUM(CAST(price AS DECIMAL(18,2))) AS p, SUM(CAST(freight_value AS DECIMAL(18,2))) AS f
  FROM order_items GROUP BY order_id)
SELECT CAST(date_trunc('month', o.order_purchase_timestamp) AS TIMESTAMP) AS order_month,
  COUNT(DISTINCT o.order_id) AS total_orders,
  CAST(SUM(t.p) AS DECIMAL(28,2)) AS gmv, CAST(SUM(t.f) AS DECIMAL(28,2)) AS total_freight,
  CAST(SUM(t.p + t.f) AS DECIMAL(28,2)) AS merchandise_plus_freight,
  CAST(SUM(t.p) AS DOUBLE) / COUNT(DISTINCT o.order_id) AS aov
FROM shop_orders o LEFT JOIN t ON o.order_id = t.order_id
GROUP BY 1 ORDER BY 1 NULLS LAST
"""

CATEGORY_SALES_SQL = """
SELECT COALESCE(p.product_category_name, 'Unknown') AS product_category,
  COUNT(*) AS total_items,
  CAST(SUM(CAST(i.price AS DECIMAL(18,2))) AS DECIMAL(28,2)) AS gmv,
  CAST(SUM(CAST(i.freight_value AS DECIMAL(18,2))) AS DECIMAL(28,2)) AS total_freight,
  CAST(SUM(CAST(i.price AS DECIMAL(18,2)) + CAST(i.freight_value AS DECIMAL(18,2))) AS DECIMAL(28,2)) AS merchandise_plus_freight,
  COUNT(DISTINCT i.order_id) AS order_count
FROM order_items i LEFT JOIN products p ON i.product_id = p.product_id
GROUP BY 1 ORDER BY gmv DESC NULLS FIRST, product_category
"""

PAYMENT_ANALYSIS_SQL = """
SELECT payment_type, COUNT(DISTINCT order_id) AS total_orders, COUNT(*) AS payment_transaction_count,
  CAST(SUM(CAST(payment_value AS DECIMAL(18,2))) AS DECIMAL(28,2)) AS total_payment_value,
  CAST(SUM(CAST(payment_value AS DECIMAL(18,2))) AS DOUBLE) / NULLIF(COUNT(payment_value), 0) AS average_payment_value
FROM order_payments WHERE payment_installments >= 1
GROUP BY payment_type ORDER BY total_payment_value DESC NULLS FIRST, payment_type
"""

REVIEW_ANALYSIS_SQL = """
SELECT CAST(review_score AS INTEGER) AS review_score, COUNT(*) AS review_count
FROM order_reviews GROUP BY 1 ORDER BY 1 DESC NULLS FIRST
"""

ORDER_STATUS_SHARE_SQL = """
SELECT order_status, COUNT(*) AS total_orders,
  CAST(COUNT(*) AS DOUBLE) * 100.0 / SUM(COUNT(*)) OVER () AS percentage_of_orders
FROM shop_orders GROUP BY order_status ORDER BY total_orders DESC, order_status NULLS LAST
"""

CUSTOMER_ANALYSIS_SQL = """
WITH t AS (SELECT order_id, SUM(CAST(price AS DECIMAL(18,2))) AS p FROM order_items GROUP BY order_id)
SELECT c.customer_unique_id, COUNT(DISTINCT o.order_id) AS total_orders,
  CAST(SUM(t.p) AS DECIMAL(28,2)) AS total_gmv,
  MIN(o.order_purchase_timestamp) AS first_order_date, MAX(o.order_purchase_timestamp) AS last_order_date,
  CASE WHEN COUNT(DISTINCT o.order_id) > 1 THEN 'Repeat' ELSE 'One-Time' END AS customer_type
FROM customers c JOIN shop_orders o ON c.customer_id = o.customer_id
LEFT JOIN t ON o.order_id = t.order_id
GROUP BY c.customer_unique_id
"""

DATA_QUALITY_SUMMARY_SQL = """
WITH pq AS (
  SELECT 1 AS x FROM products
  WHERE product_weight_g IS NULL OR product_length_cm IS NULL OR product_height_cm IS NULL
     OR product_width_cm IS NULL OR product_weight_g <= 0),
payq AS (SELECT 1 AS x FROM order_payments WHERE payment_installments < 1),
co AS (
  SELECT
    CASE WHEN order_approved_at IS NULL THEN NULL
         WHEN order_approved_at < order_purchase_timestamp THEN FALSE ELSE TRUE END AS a,
    CASE WHEN order_delivered_carrier_date IS NULL THEN NULL
         WHEN order_delivered_carrier_date < order_approved_at THEN FALSE ELSE TRUE END AS b,
    CASE WHEN order_delivered_customer_date IS NULL THEN NULL
         WHEN order_delivered_customer_date < order_delivered_carrier_date THEN FALSE ELSE TRUE END AS c
  FROM shop_orders)
SELECT
  (SELECT COUNT(*) FROM pq) + (SELECT COUNT(*) FROM payq) AS total_invalid_records,
  (SELECT COUNT(*) FROM pq) AS invalid_product_records,
  (SELECT COUNT(*) FROM payq) AS invalid_payment_records,
  (SELECT COUNT(*) FILTER (WHERE a = FALSE OR b = FALSE OR c = FALSE) FROM co) AS orders_with_timestamp_anomalies,
  (SELECT COUNT(*) FILTER (WHERE product_category_name IS NULL) FROM products) AS products_with_missing_category,
  (SELECT CAST(COUNT(*) FILTER (WHERE a) AS DOUBLE) * 100.0 / NULLIF(COUNT(a), 0) FROM co) AS valid_order_timestamp_percentage
"""
