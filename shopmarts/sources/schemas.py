"""Declared schemas of the eight raw marketplace exports.

Nothing is inferred: zip prefixes stay text with their leading zeros, times are
zone-less wall-clock timestamps, money and product measures arrive as doubles.
Each table has a *logical* name (used in rule ids and reports) and a default
file stem (how the export names it on disk).
"""

from __future__ import annotations

from pyspark.sql.types import (DoubleType, LongType, StringType, StructField, StructType,
                               TimestampNTZType)


def _schema(*cols: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in cols])


S, L, D, T = StringType(), LongType(), DoubleType(), TimestampNTZType()

RAW_SCHEMAS: dict[str, StructType] = {
    "customers": _schema(
        ("customer_id", S), ("customer_unique_id", S), ("customer_zip_code_prefix", S),
        ("customer_city", S), ("customer_state", S)),
    "orders": _schema(
        ("order_id", S), ("customer_id", S), ("order_status", S),
        ("order_purchase_timestamp", T), ("order_approved_at", T),
        ("order_delivered_carrier_date", T), ("order_delivered_customer_date", T),
        ("order_estimated_delivery_date", T)),
    "order_items": _schema(
        ("order_id", S), ("order_item_id", L), ("product_id", S), ("seller_id", S),
        ("shipping_limit_date", T), ("price", D), ("freight_value", D)),
    "order_payments": _schema(
        ("order_id", S), ("payment_sequential", L), ("payment_type", S),
        ("payment_installments", L), ("payment_value", D)),
    "order_reviews": _schema(
        ("review_id", S), ("order_id", S), ("review_score", L), ("review_comment_title", S),
        ("review_comment_message", S), ("review_creation_date", T),
        ("review_answer_timestamp", T)),
    "products": _schema(
        ("product_id", S), ("product_category_name", S), ("product_name_lenght", D),
        ("product_description_lenght", D), ("product_photos_qty", D), ("product_weight_g", D),
        ("product_length_cm", D), ("product_height_cm", D), ("product_width_cm", D)),
    "sellers": _schema(
        ("seller_id", S), ("seller_zip_code_prefix", S), ("seller_city", S), ("seller_state", S)),
    "product_category_name_translation": _schema(
        ("product_category_name", S), ("product_category_name_english", S)),
}

# Logical table name -> file stem of the raw export.
DEFAULT_FILES: dict[str, str] = {
    "customers": "customers",
    "orders": "shop_orders",
    "order_items": "order_items",
    "order_payments": "order_payments",
    "order_reviews": "order_reviews",
    "products": "products",
    "sellers": "sellers",
    "product_category_name_translation": "category_translation",
}

LOGICAL_TABLES: tuple[str, ...] = tuple(RAW_SCHEMAS)

# Physical measures of a product, in the order reports list them.
PRODUCT_MEASURES = ("product_weight_g", "product_length_cm", "product_height_cm",
                    "product_width_cm")

# Order times that form the fulfilment chain, earliest step first.
ORDER_CHAIN = ("order_purchase_timestamp", "order_approved_at",
               "order_delivered_carrier_date", "order_delivered_customer_date")
