"""Reconciliation of the clean layer, the KPI views and the report.

* ``row_count_audit``, ``volume_reconciliation``, ``quarantine_counts`` and
  ``nullified_timestamp_counts`` show what cleaning changed.
* ``kpi_reconciliation`` compares each published view with its base table
  (informational).
* ``report_gate`` blocks the report when category or monthly GMV drifts from
  KPI GMV, or monthly orders differ; ``report_cross_checks`` adds customer
  order totals and the payment total.
* ``baseline_validation`` compares published metrics with expected values.

All comparisons are one-row aggregates: only a handful of numbers ever reach
the driver, and only where a gate must decide.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmarts.functions.columns import count_if
from shopmarts.operators.reconcile import Check, one_row, reconcile
from shopmarts.plans import clean as C


def _zero():
    return F.lit(0)


def row_count_audit(raw: dict[str, DataFrame], clean: dict[str, DataFrame]) -> DataFrame:
    """Rows before and after cleaning for the six cleaned tables."""
    names = [("customers", "customers"), ("orders", "orders"), ("order_items", "order_items"),
             ("order_payments", "order_payments"), ("order_reviews", "order_reviews"),
             ("products", "products")]
    parts = []
    for label, key in names:
        s = raw[key].agg(F.count("*").alias("staging_rows"))
        c = clean[key].agg(F.count("*").alias("clean_rows"))
        parts.append(one_row(s, c).select(F.lit(label).alias("table_name"), "staging_rows",
                                          "clean_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("removed", F.col("staging_rows") - F.col("clean_rows"))


def quarantine_counts(invalid: DataFrame) -> DataFrame:
    """Quarantined rows per source table (sources without records have no row)."""
    return invalid.groupBy("source_table").agg(F.count("*").alias("records")).orderBy("source_table")


def nullified_timestamp_counts(cleaned_orders: DataFrame) -> DataFrame:
    """Clean order rows whose carrier or customer time was nulled for breaking chronology."""
    return cleaned_orders.agg(
        count_if(~F.col("is_order_delivered_carrier_date_valid")).alias("carrier_nullified"),
        count_if(~F.col("is_order_delivered_customer_date_valid")).alias("customer_nullified"))


def volume_reconciliation(items: DataFrame, payments: DataFrame) -> DataFrame:
    """Price, freight and payment totals before and after cleaning, exact in cents."""
    raw_i = items.agg(F.sum(F.col("price").cast("decimal(18,2)")).alias("price"),
                      F.sum(F.col("freight_value").cast("decimal(18,2)")).alias("freight_value"))
    cln_i = C.clean_order_items(items).agg(F.sum("price").alias("c_price"),
                                           F.sum("freight_value").alias("c_freight_value"))
    raw_p = payments.agg(F.sum(F.col("payment_value").cast("decimal(18,2)")).alias("payment_value"))
    cln_p = C.clean_order_payments(payments).agg(F.sum("payment_value").alias("c_payment_value"))
    m = one_row(raw_i, cln_i, raw_p, cln_p)
    rows = F.array(*[F.struct(F.lit(k).alias("measure"), F.col(k).alias("staging_total"),
                              F.col(f"c_{k}").alias("clean_total"),
                              (F.col(k) - F.col(f"c_{k}")).cast("decimal(28,2)").alias("difference"))
                     for k in ("price", "freight_value", "payment_value")])
    return m.select(F.inline(rows))


def kpi_reconciliation(kpis: DataFrame, monthly: DataFrame, category: DataFrame,
                       payments_view: DataFrame, clean_items: DataFrame,
                       cleaned_orders: DataFrame, customers: DataFrame,
                       clean_payments: DataFrame) -> DataFrame:
    """Eight exact comparisons of published views with their base tables (informational).

    Orphan items, repeated order rows and customers without orders make checks
    fail; nothing stops.
    """
    base = one_row(
        clean_items.agg(F.sum("price").alias("b_gmv"), F.sum("freight_value").alias("b_freight")),
        cleaned_orders.agg(F.count_distinct("order_id").alias("b_orders")),
        customers.agg(F.count_distinct("customer_unique_id").alias("b_customers")),
        clean_payments.agg(F.sum("payment_value").alias("b_payments")))
    views = one_row(
        kpis.select("gmv", "total_freight", "total_orders", "total_customers"),
        payments_view.agg(F.sum("total_payment_value").alias("v_payments")),
        category.agg(F.sum("gmv").alias("v_category_gmv")),
        monthly.agg(F.sum("gmv").alias("v_monthly_gmv"),
                    F.sum("total_orders").alias("v_monthly_orders")))
    checks = [
        Check("gmv", "b_gmv", "gmv"),
        Check("freight", "b_freight", "total_freight"),
        Check("orders", "b_orders", "total_orders"),
        Check("customers", "b_customers", "total_customers"),
        Check("payments", "b_payments", "v_payments"),
        Check("category_gmv", "b_gmv", "v_category_gmv"),
        Check("monthly_gmv", "b_gmv", "v_monthly_gmv"),
        Check("monthly_orders", "b_orders", "v_monthly_orders"),
    ]
    return reconcile(one_row(base, views), checks)


def report_gate(kpis: DataFrame, category: DataFrame, monthly: DataFrame,
                tolerance: float = 0.1) -> DataFrame:
    """The three checks that must pass before the report is written.

    Category and monthly GMV may drift from KPI GMV by at most ``tolerance``;
    monthly orders must equal KPI orders. Sums over view rows read null as 0; a
    null KPI value fails its check.
    """
    m = one_row(kpis.select("gmv", "total_orders"),
                category.agg(F.coalesce(F.sum("gmv"), _zero()).alias("cat_gmv")),
                monthly.agg(F.coalesce(F.sum("gmv"), _zero()).alias("mon_gmv"),
                            F.coalesce(F.sum("total_orders"), _zero()).alias("mon_orders")))
    return reconcile(m, [
        Check("category_gmv", "gmv", "cat_gmv", "within", tolerance),
        Check("monthly_gmv", "gmv", "mon_gmv", "within", tolerance),
        Check("monthly_orders", "total_orders", "mon_orders", "equal"),
    ])


def report_cross_checks(kpis: DataFrame, customers_view: DataFrame, payments_view: DataFrame,
                        clean_payments: DataFrame) -> DataFrame:
    """Customer order totals against KPI orders; reported payments against clean payments."""
    m = one_row(kpis.select(F.coalesce("total_orders", _zero()).alias("k_orders")),
                customers_view.agg(F.coalesce(F.sum("total_orders"), _zero()).alias("c_orders")),
                clean_payments.agg(F.coalesce(F.sum("payment_value"), _zero()).alias("b_pay")),
                payments_view.agg(F.coalesce(F.sum("total_payment_value"), _zero()).alias("v_pay")))
    return reconcile(m, [Check("customer_orders", "k_orders", "c_orders", "equal"),
                         Check("payment_total", "b_pay", "v_pay", "equal")])


def payment_gap(items: DataFrame, payments: DataFrame) -> DataFrame:
    """Total clean payments minus merchandise plus freight."""
    ci = C.clean_order_items(items)
    m = one_row(C.clean_order_payments(payments).agg(F.sum("payment_value").alias("total_payments")),
                ci.agg((F.sum("price") + F.sum("freight_value")).cast("decimal(28,2)").alias("merchandise_plus_freight")))
    return m.select("total_payments", "merchandise_plus_freight",
                    (F.col("total_payments") - F.col("merchandise_plus_freight"))
                    .cast("decimal(28,2)").alias("payment_gap"))


BASELINE_METRICS = [
    # (metric, is_count)
    ("total_orders", True), ("total_customers", True), ("repeat_customers", True),
    ("gmv", False), ("total_freight", False), ("merchandise_plus_freight", False),
    ("total_items", True), ("average_review_score", False), ("clean_payment_value", False),
    ("orders_with_timestamp_anomalies", True), ("products_with_missing_category", True),
    ("quarantined_payments", True), ("quarantined_products", True), ("quarantined_records", True),
]


def baseline_metrics(kpis: DataFrame, clean_payments: DataFrame, summary: DataFrame,
                     invalid: DataFrame) -> DataFrame:
    """The 14 published metrics as one row."""
    return one_row(
        kpis.select("total_orders", "total_customers", "repeat_customers", "gmv", "total_freight",
                    "merchandise_plus_freight", "total_items", "average_review_score"),
        clean_payments.agg(F.sum("payment_value").alias("clean_payment_value")),
        summary.select("orders_with_timestamp_anomalies", "products_with_missing_category"),
        invalid.agg(count_if(F.col("source_table") == "order_payments").alias("quarantined_payments"),
                    count_if(F.col("source_table") == "products").alias("quarantined_products"),
                    F.count("*").alias("quarantined_records")))


def baseline_validation(metrics: DataFrame, expected: DataFrame) -> DataFrame:
    """Compare each metric with its expectation (``metric``, ``expected`` rows).

    Counts pass only when equal; other metrics when ``|actual - expected| < 0.01``.
    A null actual reads as 0; a metric without expectation fails.
    """
    rows = F.array(*[F.struct(F.lit(m).alias("metric"), F.lit(is_count).alias("_count"),
                              F.coalesce(F.col(m).cast("double"), F.lit(0.0)).alias("actual"))
                     for m, is_count in BASELINE_METRICS])
    actual = metrics.select(F.inline(rows))
    exp = expected.select("metric", F.col("expected").cast("double").alias("expected"))
    joined = actual.join(exp, "metric", "left")
    ok = F.when(F.col("_count"), F.col("actual") == F.col("expected")).otherwise(
        F.abs(F.col("actual") - F.col("expected")) < 0.01)
    return joined.select("metric", "expected", "actual",
                         F.coalesce(ok, F.lit(False)).alias("passed"))


ROW_COUNT_AUDIT_SQL = """
SELECT t AS table_name, s AS staging_rows, c AS clean_rows, s - c AS removed FROM (
  SELECT 'customers' AS t, (SELECT COUNT(*) FROM customers) AS s, (SELECT COUNT(*) FROM customers) AS c UNION ALL
  SELECT 'orders', (SELECT COUNT(*) FROM shop_orders), (SELECT COUNT(*) FROM shop_orders) UNION ALL
  SELECT 'order_items', (SELECT COUNT(*) FROM order_items), (SELECT COUNT(*) FROM order_items) UNION ALL
  SELECT 'order_payments', (SELECT COUNT(*) FROM order_payments),
         (SELECT COUNT(*) FROM order_payments WHERE payment_installments >= 1) UNION ALL
  SELECT 'order_reviews', (SELECT COUNT(*) FROM order_reviews), (SELECT COUNT(*) FROM order_reviews) UNION ALL
  SELECT 'products', (SELECT COUNT(*) FROM products), (SELECT COUNT(*) FROM products))
"""

QUARANTINE_COUNTS_SQL = """
SELECT source_table, COUNT(*) AS records FROM (
  SELECT 'products' AS source_table FROM products
  WHERE product_weight_g IS NULL OR product_length_cm IS NULL OR product_height_cm IS NULL
     OR product_width_cm IS NULL OR product_weight_g <= 0
  UNION ALL SELECT 'order_payments' FROM order_payments WHERE payment_installments < 1)
GROUP BY source_table ORDER BY source_table
"""

NULLIFIED_TIMESTAMP_COUNTS_SQL = """
SELECT
  COUNT(*) FILTER (WHERE order_delivered_carrier_date < order_approved_at) AS carrier_nullified,
  COUNT(*) FILTER (WHERE order_delivered_customer_date < order_delivered_carrier_date) AS customer_nullified
FROM shop_orders
"""

VOLUME_RECONCILIATION_SQL = """
WITH i AS (SELECT SUM(CAST(price AS DECIMAL(18,2))) AS p, SUM(CAST(freight_value AS DECIMAL(18,2))) AS f
           FROM order_items),
pr AS (SELECT SUM(CAST(payment_value AS DECIMAL(18,2))) AS v FROM order_payments),
pc AS (SELECT SUM(CAST(payment_value AS DECIMAL(18,2))) AS v FROM order_payments WHERE payment_installments >= 1)
SELECT 'price' AS measure, CAST(p AS DECIMAL(28,2)) AS staging_total, CAST(p AS DECIMAL(28,2)) AS clean_total,
       CAST(p - p AS DECIMAL(28,2)) AS difference FROM i UNION ALL
SELECT 'freight_value', CAST(f AS DECIMAL(28,2)), CAST(f AS DECIMAL(28,2)), CAST(f - f AS DECIMAL(28,2)) FROM i UNION ALL
SELECT 'payment_value', CAST(pr.v AS DECIMAL(28,2)), CAST(pc.v AS DECIMAL(28,2)), CAST(pr.v - pc.v AS DECIMAL(28,2))
FROM pr, pc
"""

_BASE_SQL = """
base AS (
  SELECT (SELECT SUM(CAST(price AS DECIMAL(18,2))) FROM order_items) AS b_gmv,
         (SELECT SUM(CAST(freight_value AS DECIMAL(18,2))) FROM order_items) AS b_freight,
         (SELECT COUNT(DISTINCT order_id) FROM shop_orders) AS b_orders,
         (SELECT COUNT(DISTINCT customer_unique_id) FROM customers) AS b_customers,
         (SELECT SUM(CAST(payment_value AS DECIMAL(18,2))) FROM order_payments WHERE payment_installments >= 1) AS b_payments)
"""


def _check_sql(name: str, expected: str, actual: str, passed: str) -> str:
    return (f"SELECT '{name}' AS check_name, CAST({expected} AS DOUBLE) AS expected, "
            f"CAST({actual} AS DOUBLE) AS actual, CAST(({actual}) - ({expected}) AS DOUBLE) AS difference, "
            f"{passed} AS passed FROM base, v")


def _kpi_reconciliation_sql() -> str:
    from shopmarts.plans import kpis as K
    views = f"""
v AS (
  SELECT k.gmv, k.total_freight, k.total_orders, k.total_customers,
    (SELECT SUM(total_payment_value) FROM ({K.PAYMENT_ANALYSIS_SQL})) AS v_payments,
    (SELECT SUM(gmv) FROM ({K.CATEGORY_SALES_SQL})) AS v_category_gmv,
    (SELECT SUM(gmv) FROM ({K.MONTHLY_SALES_SQL})) AS v_monthly_gmv,
    (SELECT SUM(total_orders) FROM ({K.MONTHLY_SALES_SQL})) AS v_monthly_orders
  FROM ({K.ORDER_KPIS_SQL}) k)
"""
    pairs = [("gmv", "b_gmv", "gmv"), ("freight", "b_freight", "total_freight"),
             ("orders", "b_orders", "total_orders"), ("customers", "b_customers", "total_customers"),
             ("payments", "b_payments", "v_payments"), ("category_gmv", "b_gmv", "v_category_gmv"),
             ("monthly_gmv", "b_gmv", "v_monthly_gmv"), ("monthly_orders", "b_orders", "v_monthly_orders")]
    body = "\nUNION ALL\n".join(_check_sql(n, e, a, f"({e}) IS NOT DISTINCT FROM ({a})")
                                for n, e, a in pairs)
    return "WITH " + _BASE_SQL + "," + views + body


def _report_gate_sql() -> str:
    from shopmarts.plans import kpis as K
    return f"""
WITH base AS (SELECT gmv, total_orders FROM ({K.ORDER_KPIS_SQL})),
v AS (SELECT (SELECT COALESCE(SUM(gmv), 0) FROM ({K.CATEGORY_SALES_SQL})) AS cat_gmv,
             (SELECT COALESCE(SUM(gmv), 0) FROM ({K.MONTHLY_SALES_SQL})) AS mon_gmv,
             (SELECT COALESCE(SUM(total_orders), 0) FROM ({K.MONTHLY_SALES_SQL})) AS mon_orders)
{_check_sql("category_gmv", "gmv", "cat_gmv", "COALESCE(ABS(cat_gmv - gmv) <= 0.1, FALSE)")}
UNION ALL
{_check_sql("monthly_gmv", "gmv", "mon_gmv", "COALESCE(ABS(mon_gmv - gmv) <= 0.1, FALSE)")}
UNION ALL
{_check_sql("monthly_orders", "total_orders", "mon_orders", "COALESCE(mon_orders = total_orders, FALSE)")}
"""


def _report_cross_checks_sql() -> str:
    from shopmarts.plans import kpis as K
    return f"""
WITH base AS (
  SELECT (SELECT COALESCE(total_orders, 0) FROM ({K.ORDER_KPIS_SQL})) AS k_orders,
         (SELECT COALESCE(SUM(CAST(payment_value AS DECIMAL(18,2))), 0) FROM order_payments
          WHERE payment_installments >= 1) AS b_pay),
v AS (SELECT (SELECT COALESCE(SUM(total_orders), 0) FROM ({K.CUSTOMER_ANALYSIS_SQL})) AS c_orders,
             (SELECT COALESCE(SUM(total_payment_value), 0) FROM ({K.PAYMENT_ANALYSIS_SQL})) AS v_pay)
{_check_sql("customer_orders", "k_orders", "c_orders", "COALESCE(c_orders = k_orders, FALSE)")}
UNION ALL
{_check_sql("payment_total", "b_pay", "v_pay", "COALESCE(v_pay = b_pay, FALSE)")}
"""


KPI_RECONCILIATION_SQL = _kpi_reconciliation_sql()
REPORT_GATE_SQL = _report_gate_sql()
REPORT_CROSS_CHECKS_SQL = _report_cross_checks_sql()

PAYMENT_GAP_SQL = """
WITH p AS (SELECT SUM(CAST(payment_value AS DECIMAL(18,2))) AS total_payments FROM order_payments
           WHERE payment_installments >= 1),
i AS (SELECT SUM(CAST(price AS DECIMAL(18,2))) + SUM(CAST(freight_value AS DECIMAL(18,2))) AS mpf FROM order_items)
SELECT CAST(total_payments AS DECIMAL(28,2)) AS total_payments, CAST(mpf AS DECIMAL(28,2)) AS merchandise_plus_freight,
  CAST(total_payments - mpf AS DECIMAL(28,2)) AS payment_gap FROM p, i
"""
