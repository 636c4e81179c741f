"""Investigation of order chronology breaks and product measure defects.

Violation A: approval recorded after carrier handover; violation B: carrier
handover after customer delivery. Each needs its own pair and the purchase
time present. Everything runs on the raw (staging) tables as distributed
queries: key sets are never collected, overlaps are per-key aggregates, and
"which orders also have items or payments" are semi-joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopmarts.functions.columns import count_if
from shopmarts.operators.aggregates import first_by_priority, share_of_total
from shopmarts.sources.schemas import PRODUCT_MEASURES

ORDER_COLUMNS = ["order_id", "customer_id", "order_status", "order_purchase_timestamp",
                 "order_approved_at", "order_delivered_carrier_date",
                 "order_delivered_customer_date", "order_estimated_delivery_date"]


def violation_a() -> Column:
    p, a, c = (F.col("order_purchase_timestamp"), F.col("order_approved_at"),
               F.col("order_delivered_carrier_date"))
    return p.isNotNull() & a.isNotNull() & c.isNotNull() & (a > c)


def violation_b() -> Column:
    p, c, d = (F.col("order_purchase_timestamp"), F.col("order_delivered_carrier_date"),
               F.col("order_delivered_customer_date"))
    return p.isNotNull() & c.isNotNull() & d.isNotNull() & (c > d)


def timestamp_violations(orders: DataFrame) -> DataFrame:
    """One row per (violation, qualifying order row), in a single pass over orders.

    A row in both violations appears twice; repeated rows appear as often as
    they occur.
    """
    tags = F.filter(F.array(F.when(violation_a(), F.lit("A")), F.when(violation_b(), F.lit("B"))),
                    lambda x: x.isNotNull())
    return orders.select(F.explode(tags).alias("violation"), *ORDER_COLUMNS)


def _per_order_flags(orders: DataFrame) -> DataFrame:
    return orders.groupBy("order_id").agg(
        F.bool_or(F.coalesce(violation_a(), F.lit(False))).alias("in_a"),
        F.bool_or(F.coalesce(violation_b(), F.lit(False))).alias("in_b"))


def violation_overlap(orders: DataFrame) -> DataFrame:
    """Distinct orders in A, in B, in both, in either and in neither (one row)."""
    flags = _per_order_flags(orders)
    either = F.col("in_a") | F.col("in_b")
    return flags.agg(count_if(F.col("in_a")).alias("in_a"), count_if(F.col("in_b")).alias("in_b"),
                     count_if(F.col("in_a") & F.col("in_b")).alias("in_both"),
                     count_if(either).alias("in_either"),
                     count_if(~either).alias("in_neither"))


def affected_orders(orders: DataFrame) -> DataFrame:
    """One row per order in A or B, from its A row when it has one.

    Among several qualifying rows of the chosen violation, the one that sorts
    first by its columns is taken.
    """
    v = timestamp_violations(orders)
    payload = ["violation", "order_status", "order_purchase_timestamp", "order_approved_at",
               "order_delivered_carrier_date", "order_delivered_customer_date",
               "order_estimated_delivery_date"]
    best = first_by_priority(v, "order_id", [F.col(c) for c in payload], payload)
    return best.select("order_id", F.col("violation").alias("source"), *payload[1:])


def affected_status_share(affected: DataFrame) -> DataFrame:
    """Affected orders and their percentage per status; null status is left out of both."""
    known = affected.filter(F.col("order_status").isNotNull())
    counts = known.groupBy("order_status").agg(F.count("*").alias("orders"))
    return (share_of_total(counts, "orders", "percentage")
            .orderBy(F.col("orders").desc(), "order_status"))


EXAMPLE_COLUMNS = ["violation", "order_id", "order_status", "order_purchase_timestamp",
                   "order_approved_at", "order_delivered_carrier_date",
                   "order_delivered_customer_date"]


def violation_examples(violations: DataFrame, n: int = 3) -> DataFrame:
    """The first ``n`` rows of each violation by order id, then the other columns.

    Each violation is its own bounded top-n, so no violation's rows are ever
    gathered into a single task.
    """
    order = [F.col(c).asc_nulls_first() for c in EXAMPLE_COLUMNS[1:]]
    parts = [violations.filter(F.col("violation") == v).select(*EXAMPLE_COLUMNS)
             .orderBy(*order).limit(n) for v in ("A", "B")]
    return parts[0].unionByName(parts[1])


def anomaly_impact(orders: DataFrame, items: DataFrame, payments: DataFrame,
                   customers: DataFrame) -> DataFrame:
    """How far affected orders reach into items, prices, payments and customers.

    The affected key set is joined (semi-join first, so only affected children
    move) with per-order facts, and counted in one aggregate.
    """
    affected = _per_order_flags(orders).filter(F.col("in_a") | F.col("in_b")).select("order_id")
    item_facts = (items.join(affected, "order_id", "left_semi").groupBy("order_id")
                  .agg(F.lit(True).alias("_items"),
                       F.bool_or(F.coalesce(F.col("price") > 0, F.lit(False))).alias("_positive")))
    paid = (payments.join(affected, "order_id", "left_semi").select("order_id").distinct()
            .withColumn("_paid", F.lit(True)))
    with_customer = (orders.join(affected, "order_id", "left_semi")
                     .join(customers.select("customer_id").distinct(), "customer_id", "left_semi")
                     .select("order_id").distinct().withColumn("_cust", F.lit(True)))
    j = (affected.join(item_facts, "order_id", "left").join(paid, "order_id", "left")
         .join(with_customer, "order_id", "left"))
    return j.agg(F.count("*").alias("affected"),
                 count_if(F.col("_items")).alias("with_items"),
                 count_if(F.col("_positive")).alias("with_positive_price"),
                 count_if(F.col("_paid")).alias("with_payments"),
                 count_if(F.col("_cust")).alias("with_customer"))


def _missing_measure() -> Column:
    out = None
    for c in PRODUCT_MEASURES:
        out = F.col(c).isNull() if out is None else (out | F.col(c).isNull())
    return out


def _bad_weight() -> Column:
    return F.col("product_weight_g").isNotNull() & (F.col("product_weight_g") <= 0)


def product_defect_overlap(products: DataFrame) -> DataFrame:
    """Distinct products with a missing measure, a non-positive weight, both, either."""
    flags = products.groupBy("product_id").agg(F.bool_or(_missing_measure()).alias("m"),
                                               F.bool_or(_bad_weight()).alias("w"))
    return flags.agg(count_if(F.col("m")).alias("missing_measure"),
                     count_if(F.col("w")).alias("bad_weight"),
                     count_if(F.col("m") & F.col("w")).alias("in_both"),
                     count_if(F.col("m") | F.col("w")).alias("in_either"))


def affected_products(products: DataFrame) -> DataFrame:
    """One row per defective product with its four measures as stored."""
    tagged = products.filter(_missing_measure() | _bad_weight()).withColumn(
        "defect", F.when(_missing_measure(), F.lit("missing_measure")).otherwise(F.lit("bad_weight")))
    payload = ["defect", *PRODUCT_MEASURES]
    return first_by_priority(tagged, "product_id", [F.col(c) for c in payload], payload)


def investigation_findings(overlap: DataFrame, impact: DataFrame, defects: DataFrame) -> DataFrame:
    """The count results of the investigation as (finding, value) rows."""
    def long(df: DataFrame, prefix: str) -> DataFrame:
        rows = F.array(*[F.struct(F.lit(prefix + c).alias("finding"),
                                  F.col(c).cast("long").alias("value")) for c in df.columns])
        return df.select(F.inline(rows))
    return long(overlap, "orders_").unionByName(long(impact, "impact_")).unionByName(
        long(defects, "products_"))


_A = ("order_purchase_timestamp IS NOT NULL AND order_approved_at IS NOT NULL AND "
      "order_delivered_carrier_date IS NOT NULL AND order_approved_at > order_delivered_carrier_date")
_B = ("order_purchase_timestamp IS NOT NULL AND order_delivered_carrier_date IS NOT NULL AND "
      "order_delivered_customer_date IS NOT NULL AND order_delivered_carrier_date > order_delivered_customer_date")

TIMESTAMP_VIOLATIONS_SQL = f"""
SELECT 'A' AS violation, * FROM shop_orders WHERE {_A}
UNION ALL
SELECT 'B' AS violation, * FROM shop_orders WHERE {_B}
"""

_FLAGS = f"""(SELECT order_id, bool_or(COALESCE({_A}, FALSE)) AS in_a, bool_or(COALESCE({_B}, FALSE)) AS in_b
  FROM shop_orders GROUP BY order_id)"""

VIOLATION_OVERLAP_SQL = f"""
SELECT COUNT(*) FILTER (WHERE in_a) AS in_a, COUNT(*) FILTER (WHERE in_b) AS in_b,
  COUNT(*) FILTER (WHERE in_a AND in_b) AS in_both, COUNT(*) FILTER (WHERE in_a OR in_b) AS in_either,
  COUNT(*) FILTER (WHERE NOT (in_a OR in_b)) AS in_neither
FROM {_FLAGS} f
"""

AFFECTED_ORDERS_SQL = f"""
WITH v AS ({TIMESTAMP_VIOLATIONS_SQL}),
b AS (SELECT order_id, min(struct_pack(v := violation, s := order_status, p := order_purchase_timestamp,
        a := order_approved_at, c := order_delivered_carrier_date, d := order_delivered_customer_date,
        e := order_estimated_delivery_date)) AS s FROM v GROUP BY order_id)
SELECT order_id, s.v AS source, s.s AS order_status, s.p AS order_purchase_timestamp, s.a AS order_approved_at,
  s.c AS order_delivered_carrier_date, s.d AS order_delivered_customer_date, s.e AS order_estimated_delivery_date
FROM b
"""

AFFECTED_STATUS_SHARE_SQL = f"""
WITH a AS ({AFFECTED_ORDERS_SQL})
SELECT order_status, COUNT(*) AS orders, CAST(COUNT(*) AS DOUBLE) * 100.0 / SUM(COUNT(*)) OVER () AS percentage
FROM a WHERE order_status IS NOT NULL GROUP BY order_status
"""

VIOLATION_EXAMPLES_SQL = f"""
WITH v AS ({TIMESTAMP_VIOLATIONS_SQL})
SELECT * FROM (SELECT violation, order_id, order_status, order_purchase_timestamp, order_approved_at,
    order_delivered_carrier_date, order_delivered_customer_date FROM v WHERE violation = 'A'
  ORDER BY order_id, order_status NULLS FIRST, order_purchase_timestamp NULLS FIRST, order_approved_at NULLS FIRST,
    order_delivered_carrier_date NULLS FIRST, order_delivered_customer_date NULLS FIRST LIMIT 3)
UNION ALL
SELECT * FROM (SELECT violation, order_id, order_status, order_purchase_timestamp, order_approved_at,
    order_delivered_carrier_date, order_delivered_customer_date FROM v WHERE violation = 'B'
  ORDER BY order_id, order_status NULLS FIRST, order_purchase_timestamp NULLS FIRST, order_approved_at NULLS FIRST,
    order_delivered_carrier_date NULLS FIRST, order_delivered_customer_date NULLS FIRST LIMIT 3)
"""

ANOMALY_IMPACT_SQL = f"""
WITH a AS (SELECT order_id FROM {_FLAGS} f WHERE in_a OR in_b)
SELECT COUNT(*) AS affected,
  COUNT(*) FILTER (WHERE order_id IN (SELECT order_id FROM order_items)) AS with_items,
  COUNT(*) FILTER (WHERE order_id IN (SELECT order_id FROM order_items WHERE price > 0)) AS with_positive_price,
  COUNT(*) FILTER (WHERE order_id IN (SELECT order_id FROM order_payments)) AS with_payments,
  COUNT(*) FILTER (WHERE order_id IN (SELECT o.order_id FROM shop_orders o
                                      WHERE o.customer_id IN (SELECT customer_id FROM customers))) AS with_customer
FROM a
"""

_PFLAGS = """(SELECT product_id,
    bool_or(product_weight_g IS NULL OR product_length_cm IS NULL OR product_height_cm IS NULL OR product_width_cm IS NULL) AS m,
    bool_or(product_weight_g IS NOT NULL AND product_weight_g <= 0) AS w
  FROM products GROUP BY product_id)"""

PRODUCT_DEFECT_OVERLAP_SQL = f"""
SELECT COUNT(*) FILTER (WHERE m) AS missing_measure, COUNT(*) FILTER (WHERE w) AS bad_weight,
  COUNT(*) FILTER (WHERE m AND w) AS in_both, COUNT(*) FILTER (WHERE m OR w) AS in_either
FROM {_PFLAGS} f
"""

AFFECTED_PRODUCTS_SQL = """
WITH t AS (
  SELECT product_id, CASE WHEN product_weight_g IS NULL OR product_length_cm IS NULL OR product_height_cm IS NULL
      OR product_width_cm IS NULL THEN 'missing_measure' ELSE 'bad_weight' END AS defect,
    product_weight_g, product_length_cm, product_height_cm, product_width_cm
  FROM products
  WHERE product_weight_g IS NULL OR product_length_cm IS NULL OR product_height_cm IS NULL
     OR product_width_cm IS NULL OR product_weight_g <= 0),
b AS (SELECT product_id, min(struct_pack(d := defect, w := product_weight_g, l := product_length_cm,
        h := product_height_cm, x := product_width_cm)) AS s FROM t GROUP BY product_id)
SELECT product_id, s.d AS defect, s.w AS product_weight_g, s.l AS product_length_cm, s.h AS product_height_cm,
  s.x AS product_width_cm FROM b
"""


def _findings_sql() -> str:
    def long(sql: str, prefix: str, cols: list[str]) -> str:
        return " UNION ALL ".join(f"SELECT '{prefix}{c}' AS finding, CAST({c} AS BIGINT) AS value FROM ({sql})"
                                  for c in cols)
    return " UNION ALL ".join([
        long(VIOLATION_OVERLAP_SQL, "orders_", ["in_a", "in_b", "in_both", "in_either", "in_neither"]),
        long(ANOMALY_IMPACT_SQL, "impact_", ["affected", "with_items", "with_positive_price",
                                             "with_payments", "with_customer"]),
        long(PRODUCT_DEFECT_OVERLAP_SQL, "products_", ["missing_measure", "bad_weight", "in_both",
                                                       "in_either"]),
    ])


ANOMALY_INVESTIGATION_SQL = _findings_sql()
