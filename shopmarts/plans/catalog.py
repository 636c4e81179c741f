"""The marketplace's quality-rule catalog: 69 rules over the staging tables.

Rule ids, table names and column names are the published identifiers of the
quality report, so they are stated here exactly. Tables are named logically:
the orders export is ``orders`` and the translation export is
``product_category_name_translation``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from shopmarts.operators import rules as R
from shopmarts.sources.schemas import ORDER_CHAIN

# Completeness rules: (table, column), in report order. 42 rules.
COMPLETENESS_COLUMNS = [
    ("customers", "customer_id"), ("customers", "customer_unique_id"),
    ("customers", "customer_zip_code_prefix"), ("customers", "customer_city"),
    ("customers", "customer_state"),
    ("orders", "order_id"), ("orders", "customer_id"), ("orders", "order_status"),
    ("orders", "order_purchase_timestamp"), ("orders", "order_approved_at"),
    ("orders", "order_delivered_carrier_date"), ("orders", "order_delivered_customer_date"),
    ("orders", "order_estimated_delivery_date"),
    ("order_items", "order_id"), ("order_items", "order_item_id"), ("order_items", "product_id"),
    ("order_items", "seller_id"), ("order_items", "shipping_limit_date"), ("order_items", "price"),
    ("order_items", "freight_value"),
    ("order_payments", "order_id"), ("order_payments", "payment_sequential"),
    ("order_payments", "payment_type"), ("order_payments", "payment_installments"),
    ("order_payments", "payment_value"),
    ("order_reviews", "review_id"), ("order_reviews", "order_id"), ("order_reviews", "review_score"),
    ("order_reviews", "review_creation_date"), ("order_reviews", "review_answer_timestamp"),
    ("order_reviews", "review_comment_title"), ("order_reviews", "review_comment_message"),
    ("products", "product_id"), ("products", "product_category_name"),
    ("products", "product_weight_g"), ("products", "product_length_cm"),
    ("products", "product_height_cm"), ("products", "product_width_cm"),
    ("sellers", "seller_id"), ("sellers", "seller_zip_code_prefix"), ("sellers", "seller_city"),
    ("sellers", "seller_state"),
]

# Optional columns: a missing value is a warning (LOW), not a failure.
LOW_SEVERITY_COLUMNS = {"order_approved_at", "order_delivered_carrier_date",
                        "order_delivered_customer_date", "review_comment_title",
                        "review_comment_message", "product_category_name"}

# Key of each table. 8 rules.
UNIQUE_KEYS = [
    ("customers", ("customer_id",)),
    ("orders", ("order_id",)),
    ("order_items", ("order_id", "order_item_id")),
    ("order_payments", ("order_id", "payment_sequential")),
    ("order_reviews", ("review_id", "order_id")),
    ("products", ("product_id",)),
    ("sellers", ("seller_id",)),
    ("product_category_name_translation", ("product_category_name",)),
]

# Foreign keys: (child, column, parent, parent column). 6 rules.
FOREIGN_KEYS = [
    ("orders", "customer_id", "customers", "customer_id"),
    ("order_items", "order_id", "orders", "order_id"),
    ("order_items", "product_id", "products", "product_id"),
    ("order_items", "seller_id", "sellers", "seller_id"),
    ("order_payments", "order_id", "orders", "order_id"),
    ("order_reviews", "order_id", "orders", "order_id"),
]

# Numeric ranges: (table, column, violation). 10 rules.
RANGES = [
    ("order_items", "price", "price < 0"),
    ("order_items", "freight_value", "freight_value < 0"),
    ("order_payments", "payment_value", "payment_value < 0"),
    ("order_payments", "payment_installments", "payment_installments < 1"),
    ("order_payments", "payment_sequential", "payment_sequential < 1"),
    ("order_reviews", "review_score", "review_score < 1 OR review_score > 5"),
    ("products", "product_weight_g", "product_weight_g <= 0"),
    ("products", "product_length_cm", "product_length_cm <= 0"),
    ("products", "product_height_cm", "product_height_cm <= 0"),
    ("products", "product_width_cm", "product_width_cm <= 0"),
]


def completeness_rules() -> list[R.RowRule]:
    return [R.completeness(t, c, "LOW" if c in LOW_SEVERITY_COLUMNS else "HIGH")
            for t, c in COMPLETENESS_COLUMNS]


def uniqueness_rules() -> list[R.UniqueKeyRule]:
    return [R.UniqueKeyRule(t, keys) for t, keys in UNIQUE_KEYS]


def referential_rules() -> list[R.ForeignKeyRule]:
    return [R.ForeignKeyRule(c, col, p, pcol) for c, col, p, pcol in FOREIGN_KEYS]


def validity_rules() -> list[R.RowRule]:
    return [R.validity(t, c, v) for t, c, v in RANGES]


def chronology_rules() -> list[R.RowRule]:
    """Neighbouring pairs of the order chain; a row fails only when all four times exist."""
    return [R.chronology("orders", a, b, ORDER_CHAIN) for a, b in zip(ORDER_CHAIN, ORDER_CHAIN[1:])]


def all_rules() -> list[R.Rule]:
    return (completeness_rules() + uniqueness_rules() + referential_rules()
            + validity_rules() + chronology_rules())


def delivered_without_date_rule() -> R.RowRule:
    """A delivered order needs a delivery time; only the exact status 'delivered' is in scope."""
    return R.scoped_completeness("COMP-orders-delivered-order_delivered_customer_date", "orders",
                                 "order_delivered_customer_date",
                                 scope="order_status = 'delivered'")


def dq_delivered_without_date(orders: DataFrame) -> DataFrame:
    """Conditional completeness of delivery times among delivered orders."""
    scored = R.score({"orders": orders}, [delivered_without_date_rule()])
    return scored.select("total_records", "failed_records", "failure_percentage")


def _rule_select() -> str:
    return ("SELECT rule_id, table_name, column_name, quality_dimension, severity, total_records, "
            "failed_records, CASE WHEN total_records = 0 THEN 0.0 ELSE CAST(failed_records AS DOUBLE) "
            "* 100.0 / total_records END AS failure_percentage, CASE WHEN failed_records = 0 THEN "
            "'PASS' WHEN severity = 'LOW' THEN 'WARN' ELSE 'FAIL' END AS status FROM (")


def _file(table: str) -> str:
    return {"orders": "shop_orders",
            "product_category_name_translation": "category_translation"}.get(table, table)


def _completeness_sql() -> str:
    parts = [f"SELECT 'COMP-{t}-{c}' AS rule_id, '{t}' AS table_name, '{c}' AS column_name, "
             f"'COMPLETENESS' AS quality_dimension, "
             f"'{'LOW' if c in LOW_SEVERITY_COLUMNS else 'HIGH'}' AS severity, "
             f"CAST(COUNT(*) AS BIGINT) AS total_records, "
             f"CAST(COUNT(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS failed_records FROM {_file(t)}"
             for t, c in COMPLETENESS_COLUMNS]
    return _rule_select() + "\nUNION ALL\n".join(parts) + ")"


def _uniqueness_sql() -> str:
    parts = [f"SELECT 'UNIQ-{t}' AS rule_id, '{t}' AS table_name, '{', '.join(k)}' AS column_name, "
             f"'UNIQUENESS' AS quality_dimension, 'HIGH' AS severity, "
             f"CAST(COALESCE(SUM(n), 0) AS BIGINT) AS total_records, "
             f"CAST(COUNT(*) FILTER (WHERE n > 1) AS BIGINT) AS failed_records "
             f"FROM (SELECT COUNT(*) AS n FROM {_file(t)} GROUP BY {', '.join(k)})"
             for t, k in UNIQUE_KEYS]
    return _rule_select() + "\nUNION ALL\n".join(parts) + ")"


def _referential_sql() -> str:
    parts = [f"SELECT 'REF-{c}-{p}' AS rule_id, '{c}' AS table_name, '{col}' AS column_name, "
             f"'REFERENTIAL' AS quality_dimension, 'HIGH' AS severity, "
             f"CAST(COUNT(*) AS BIGINT) AS total_records, "
             f"CAST(COUNT(*) FILTER (WHERE x.{col} NOT IN (SELECT {pcol} FROM {_file(p)} "
             f"WHERE {pcol} IS NOT NULL) OR x.{col} IS NULL) AS BIGINT) AS failed_records "
             f"FROM {_file(c)} x"
             for c, col, p, pcol in FOREIGN_KEYS]
    return _rule_select() + "\nUNION ALL\n".join(parts) + ")"


def _validity_sql() -> str:
    parts = [f"SELECT 'DOM-{t}-{c}' AS rule_id, '{t}' AS table_name, '{c}' AS column_name, "
             f"'VALIDITY' AS quality_dimension, 'HIGH' AS severity, "
             f"CAST(COUNT({c}) AS BIGINT) AS total_records, "
             f"CAST(COUNT(*) FILTER (WHERE {c} IS NOT NULL AND ({v})) AS BIGINT) AS failed_records "
             f"FROM {_file(t)}" for t, c, v in RANGES]
    return _rule_select() + "\nUNION ALL\n".join(parts) + ")"


def _chronology_sql() -> str:
    present = " AND ".join(f"{c} IS NOT NULL" for c in ORDER_CHAIN)
    parts = [f"SELECT 'DATE-{a} <= {b}' AS rule_id, 'orders' AS table_name, '{a} <= {b}' AS column_name, "
             f"'CONSISTENCY' AS quality_dimension, 'HIGH' AS severity, "
             f"CAST(COUNT(*) AS BIGINT) AS total_records, "
             f"CAST(COUNT(*) FILTER (WHERE {present} AND {a} > {b}) AS BIGINT) AS failed_records "
             f"FROM shop_orders" for a, b in zip(ORDER_CHAIN, ORDER_CHAIN[1:])]
    return _rule_select() + "\nUNION ALL\n".join(parts) + ")"


# Reference SQL of each rule family, for DuckDB over the raw files.
DQ_COMPLETENESS_SQL = _completeness_sql()
DQ_UNIQUENESS_SQL = _uniqueness_sql()
DQ_REFERENTIAL_SQL = _referential_sql()
DQ_VALIDITY_SQL = _validity_sql()
DQ_CHRONOLOGY_SQL = _chronology_sql()

DQ_STATUS_SUMMARY_SQL = f"""
WITH r AS ({DQ_COMPLETENESS_SQL} UNION ALL {DQ_UNIQUENESS_SQL} UNION ALL {DQ_REFERENTIAL_SQL}
           UNION ALL {DQ_VALIDITY_SQL} UNION ALL {DQ_CHRONOLOGY_SQL})
SELECT CAST(COUNT(*) AS BIGINT) AS total_rules,
  CAST(COUNT(*) FILTER (WHERE status = 'PASS') AS BIGINT) AS passed,
  CAST(COUNT(*) FILTER (WHERE status = 'WARN') AS BIGINT) AS warned,
  CAST(COUNT(*) FILTER (WHERE status = 'FAIL') AS BIGINT) AS failed
FROM r
"""

DQ_DELIVERED_WITHOUT_DATE_SQL = """
SELECT CAST(COUNT(*) AS BIGINT) AS total_records,
  CAST(COUNT(*) FILTER (WHERE order_delivered_customer_date IS NULL) AS BIGINT) AS failed_records,
  CASE WHEN COUNT(*) = 0 THEN 0.0 ELSE CAST(COUNT(*) FILTER (WHERE order_delivered_customer_date IS NULL) AS DOUBLE) * 100.0 / COUNT(*) END AS failure_percentage
FROM shop_orders WHERE order_status = 'delivered'
"""

