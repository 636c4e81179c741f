"""The clean layer of the marketplace: typed tables, repaired times, masked
measures, dropped bad payments, and one quarantine table of rejected rows.

Only payments lose rows; nothing is deduplicated, trimmed or imputed, so repeated
raw rows pass through. Every function here is a narrow projection or filter over
one raw table: no shuffle, one pipelined stage per table.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmarts.functions.columns import MONEY, ntz_literal, to_int_sql
from shopmarts.operators.cleaning import conform, mask, quarantine, repair_chronology
from shopmarts.sources.schemas import ORDER_CHAIN, PRODUCT_MEASURES


def clean_orders(orders: DataFrame) -> DataFrame:
    """Orders with each fulfilment step checked against its raw predecessor.

    Adds ``is_<step>_valid`` before the approved, carrier and customer times and
    nulls only a time that precedes its predecessor. Every row is kept.
    """
    return repair_chronology(orders, ORDER_CHAIN)


# A product weight that makes all four physical measures unusable.
WEIGHT_UNUSABLE_SQL = "(product_weight_g IS NULL OR product_weight_g <= 0)"


def clean_products(products: DataFrame) -> DataFrame:
    """Products typed to cents; all four measures nulled when the weight is missing
    or not positive. The row and its (possibly null) category are kept.

    The weight test runs on the raw value, before rounding to cents.
    """
    masked = mask(products, WEIGHT_UNUSABLE_SQL, PRODUCT_MEASURES)
    return conform(masked, types={c: MONEY for c in products.columns
                                  if c not in ("product_id", "product_category_name")})


def product_quarantine(products: DataFrame) -> DataFrame:
    """Quarantine records for products with a missing measure or a weight <= 0.

    A non-positive weight is ``DOM-products-weight``; any other case (one or more
    missing measures) is ``COMP-products-dims``. A zero length, height or width
    alone is not quarantined.
    """
    w = F.col("product_weight_g")
    missing = None
    for c in PRODUCT_MEASURES:
        missing = F.col(c).isNull() if missing is None else (missing | F.col(c).isNull())
    bad_weight = w <= 0
    return quarantine(
        products, "products", missing | bad_weight, F.col("product_id"),
        rule_id=F.when(bad_weight, F.lit("DOM-products-weight")).otherwise(F.lit("COMP-products-dims")),
        rule_name="Physical Dimensions Validation",
        failure_reason=F.when(bad_weight, F.lit("Weight must be > 0"))
        .otherwise(F.lit("Missing all physical dimensions")))


def clean_order_items(items: DataFrame) -> DataFrame:
    """Items typed: item number as int, price and freight in cents. Negative prices stay."""
    return conform(items, types={"price": MONEY, "freight_value": MONEY},
                   exprs={"order_item_id": to_int_sql("order_item_id")})


def clean_order_reviews(reviews: DataFrame) -> DataFrame:
    """Reviews with the score as int; text untouched, out-of-range scores kept."""
    return conform(reviews, exprs={"review_score": to_int_sql("review_score")})


def clean_order_payments(payments: DataFrame) -> DataFrame:
    """Payments with at least one installment, typed.

    Rows with installments below 1 are quarantined; rows with null installments
    are dropped here and recorded nowhere (the enforcement plan closes that gap).
    """
    kept = payments.filter(F.col("payment_installments") >= 1)
    return conform(kept, types={"payment_value": MONEY},
                   exprs={"payment_sequential": to_int_sql("payment_sequential"),
                          "payment_installments": to_int_sql("payment_installments")})


def payment_quarantine(payments: DataFrame) -> DataFrame:
    """Quarantine records for payments with fewer than one installment."""
    ident = F.concat(F.col("order_id"), F.lit("-"), F.col("payment_sequential").cast("string"))
    return quarantine(payments, "order_payments", F.col("payment_installments") < 1, ident,
                      rule_id="DOM-order_payments-installments", rule_name="Installments > 0",
                      failure_reason="Installments is < 1")


def clean_text_table(df: DataFrame) -> DataFrame:
    """A dimension table with every column as text (customers, sellers, translations)."""
    return conform(df, types={c: "string" for c in df.columns})


def invalid_records(products: DataFrame, payments: DataFrame,
                    detected_at: _dt.datetime | None = None) -> DataFrame:
    """All quarantine records of a run, products first, with one shared detection time."""
    when = detected_at or _dt.datetime.now().replace(microsecond=0)
    return (product_quarantine(products).unionByName(payment_quarantine(payments))
            .withColumn("detected_at", ntz_literal(when)))


CLEAN_ORDERS_SQL = """
SELECT order_id, customer_id, order_status, order_purchase_timestamp,
  CASE WHEN order_approved_at IS NULL THEN NULL
       WHEN order_approved_at < order_purchase_timestamp THEN FALSE ELSE TRUE END AS is_order_approved_at_valid,
  CASE WHEN order_approved_at < order_purchase_timestamp THEN NULL ELSE order_approved_at END AS order_approved_at,
  CASE WHEN order_delivered_carrier_date IS NULL THEN NULL
       WHEN order_delivered_carrier_date < order_approved_at THEN FALSE ELSE TRUE END AS is_order_delivered_carrier_date_valid,
  CASE WHEN order_delivered_carrier_date < order_approved_at THEN NULL ELSE order_delivered_carrier_date END AS order_delivered_carrier_date,
  CASE WHEN order_delivered_customer_date IS NULL THEN NULL
       WHEN order_delivered_customer_date < order_delivered_carrier_date THEN FALSE ELSE TRUE END AS is_order_delivered_customer_date_valid,
  CASE WHEN order_delivered_customer_date < order_delivered_carrier_date THEN NULL ELSE order_delivered_customer_date END AS order_delivered_customer_date,
  order_estimated_delivery_date
FROM shop_orders
"""

CLEAN_PRODUCTS_SQL = """
SELECT product_id, product_category_name,
  CAST(product_name_lenght AS DECIMAL(18,2)) AS product_name_lenght,
  CAST(product_description_lenght AS DECIMAL(18,2)) AS product_description_lenght,
  CAST(product_photos_qty AS DECIMAL(18,2)) AS product_photos_qty,
  CASE WHEN product_weight_g IS NULL OR product_weight_g <= 0 THEN NULL ELSE CAST(product_weight_g AS DECIMAL(18,2)) END AS product_weight_g,
  CASE WHEN product_weight_g IS NULL OR product_weight_g <= 0 THEN NULL ELSE CAST(product_length_cm AS DECIMAL(18,2)) END AS product_length_cm,
  CASE WHEN product_weight_g IS NULL OR product_weight_g <= 0 THEN NULL ELSE CAST(product_height_cm AS DECIMAL(18,2)) END AS product_height_cm,
  CASE WHEN product_weight_g IS NULL OR product_weight_g <= 0 THEN NULL ELSE CAST(product_width_cm AS DECIMAL(18,2)) END AS product_width_cm
FROM products
"""

PRODUCT_QUARANTINE_SQL = """
SELECT 'products' AS source_table, product_id AS record_identifier,
  CASE WHEN product_weight_g <= 0 THEN 'DOM-products-weight' ELSE 'COMP-products-dims' END AS rule_id,
  'Physical Dimensions Validation' AS rule_name,
  CASE WHEN product_weight_g <= 0 THEN 'Weight must be > 0' ELSE 'Missing all physical dimensions' END AS failure_reason,
  CAST(to_json(t) AS VARCHAR) AS original_values_or_context
FROM products t
WHERE product_weight_g IS NULL OR product_length_cm IS NULL OR product_height_cm IS NULL
   OR product_width_cm IS NULL OR product_weight_g <= 0
"""

CLEAN_ORDER_ITEMS_SQL = """
SELECT order_id, CAST(order_item_id AS INTEGER) AS order_item_id, product_id, seller_id, shipping_limit_date,
  CAST(price AS DECIMAL(18,2)) AS price, CAST(freight_value AS DECIMAL(18,2)) AS freight_value
FROM order_items
"""

CLEAN_ORDER_REVIEWS_SQL = """
SELECT review_id, order_id, CAST(review_score AS INTEGER) AS review_score, review_comment_title,
  review_comment_message, review_creation_date, review_answer_timestamp
FROM order_reviews
"""

CLEAN_ORDER_PAYMENTS_SQL = """
SELECT order_id, CAST(payment_sequential AS INTEGER) AS payment_sequential, payment_type,
  CAST(payment_installments AS INTEGER) AS payment_installments,
  CAST(payment_value AS DECIMAL(18,2)) AS payment_value
FROM order_payments WHERE payment_installments >= 1
"""

PAYMENT_QUARANTINE_SQL = """
SELECT 'order_payments' AS source_table,
  order_id || '-' || CAST(payment_sequential AS VARCHAR) AS record_identifier,
  'DOM-order_payments-installments' AS rule_id, 'Installments > 0' AS rule_name,
  'Installments is < 1' AS failure_reason,
  CAST(to_json(t) AS VARCHAR) AS original_values_or_context
FROM order_payments t WHERE payment_installments < 1
"""

RAW_REVIEWS_SQL = "SELECT * FROM order_reviews"
