"""Small raw exports built by the tests themselves (all values are made up)."""

from __future__ import annotations

import datetime as dt
import tempfile

from shopmarts.sources.schemas import DEFAULT_FILES, RAW_SCHEMAS


def day(n: int, hour: int = 0) -> dt.datetime:
    """Day number ``n`` as a zone-less time (day 1 is 2022-01-01)."""
    return dt.datetime(2022, 1, 1) + dt.timedelta(days=n - 1, hours=hour)


def frame(spark, table: str, rows: list[dict]):
    schema = RAW_SCHEMAS[table]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def write_export(spark, tables: dict[str, list[dict]], skip: tuple[str, ...] = ()) -> str:
    """Write every raw table (empty when not given) as Parquet; return the folder."""
    folder = tempfile.mkdtemp(prefix="export-")
    for logical, stem in DEFAULT_FILES.items():
        if logical in skip:
            continue
        frame(spark, logical, tables.get(logical, [])).write.parquet(f"{folder}/{stem}.parquet")
    return folder


def tidy_export(spark) -> str:
    """A consistent export: unique keys, no orphans, so the report gate passes."""
    orders, items, pays, reviews, customers = [], [], [], [], []
    for k in range(1, 13):
        oid, cid = f"o{k}", f"c{k}"
        person = f"u{k % 5}"
        orders.append({"order_id": oid, "customer_id": cid, "order_status": "delivered",
                       "order_purchase_timestamp": day(k * 20), "order_approved_at": day(k * 20, 1),
                       "order_delivered_carrier_date": day(k * 20 + 1),
                       "order_delivered_customer_date": day(k * 20 + 5),
                       "order_estimated_delivery_date": day(k * 20 + 7)})
        customers.append({"customer_id": cid, "customer_unique_id": person,
                          "customer_zip_code_prefix": "01037", "customer_city": "sao paulo",
                          "customer_state": "SP"})
        items.append({"order_id": oid, "order_item_id": 1, "product_id": f"p{k % 3}", "seller_id": "s1",
                      "shipping_limit_date": day(k * 20 + 2), "price": 10.0 * k, "freight_value": 1.5})
        pays.append({"order_id": oid, "payment_sequential": 1, "payment_type": "credit_card",
                     "payment_installments": 1 + k % 3, "payment_value": 10.0 * k + 1.5})
        reviews.append({"review_id": f"r{k}", "order_id": oid, "review_score": 1 + k % 5,
                        "review_creation_date": day(k * 20 + 6), "review_answer_timestamp": day(k * 20 + 7)})
    products = [{"product_id": f"p{i}", "product_category_name": f"cat{i}", "product_name_lenght": 10.0,
                 "product_description_lenght": 100.0, "product_photos_qty": 1.0, "product_weight_g": 500.0,
                 "product_length_cm": 10.0, "product_height_cm": 10.0, "product_width_cm": 10.0}
                for i in range(3)]
    sellers = [{"seller_id": "s1", "seller_zip_code_prefix": "01001", "seller_city": "sao paulo",
                "seller_state": "SP"}]
    translation = [{"product_category_name": "cat0", "product_category_name_english": "zero"}]
    return write_export(spark, {"orders": orders, "order_items": items, "order_payments": pays,
                                "order_reviews": reviews, "customers": customers, "products": products,
                                "sellers": sellers, "product_category_name_translation": translation})
