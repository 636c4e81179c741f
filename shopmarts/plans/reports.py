"""Report datasets: the data behind the summary cards, trend and bar charts and
tables of the business report, plus the histogram and frequency views of the
dashboard. All read the KPI views; top-n lists use bounded per-partition heaps.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmarts.operators.aggregates import ranked_top
from shopmarts.plans import kpis as K

# Summary-card labels and the order_kpis column behind each.
EXECUTIVE_LABELS = [
    ("Total Orders", "total_orders"), ("Customers", "total_customers"), ("GMV", "gmv"),
    ("AOV", "aov"), ("Repeat Customers", "repeat_customers"), ("Items Sold", "total_items"),
    ("Freight", "total_freight"), ("Avg Review", "average_review_score"),
]

QUALITY_METRICS = ["total_invalid_records", "invalid_product_records", "invalid_payment_records",
                   "orders_with_timestamp_anomalies", "products_with_missing_category",
                   "valid_order_timestamp_percentage"]


def _long(one_row: DataFrame, pairs: list[tuple[str, str]], key: str, value: str) -> DataFrame:
    rows = F.array(*[F.struct(F.lit(label).alias(key), F.col(c).cast("double").alias(value))
                     for label, c in pairs])
    return one_row.select(F.inline(rows))


def executive_summary(kpis: DataFrame) -> DataFrame:
    """Eight labelled headline values (as doubles; a null stays null)."""
    return _long(kpis, EXECUTIVE_LABELS, "label", "value")


def quality_metrics_long(summary: DataFrame) -> DataFrame:
    """The quality summary's six values as Metric / Value rows, nulls kept."""
    return _long(summary, [(c, c) for c in QUALITY_METRICS], "Metric", "Value")


def monthly_trend(monthly: DataFrame) -> DataFrame:
    """Monthly sales labelled 'YYYY-MM' (built from year and month, zone-free)."""
    m = F.col("order_month")
    label = F.when(m.isNotNull(), F.format_string("%04d-%02d", F.year(m), F.month(m)))
    return monthly.select(label.alias("month"), *[c for c in monthly.columns if c != "order_month"])


def _gmv_desc(col: str, null_first: bool):
    return F.col(col).desc_nulls_first() if null_first else F.col(col).desc_nulls_last()


def top_categories(category: DataFrame, n: int = 10, null_gmv_first: bool = False) -> DataFrame:
    """The ``n`` categories with the highest GMV ('Unknown' included), ranked.

    Null GMV ranks last unless ``null_gmv_first`` (the views' own ordering).
    """
    return ranked_top(category, n, [_gmv_desc("gmv", null_gmv_first), F.col("product_category").asc()])


def top_customers(customers: DataFrame, n: int = 500, null_gmv_first: bool = False) -> DataFrame:
    """The ``n`` people with the highest item GMV, ranked; ties by id.

    Null GMV (people whose orders have no items) ranks last unless
    ``null_gmv_first`` (the customer view's own ordering).
    """
    return ranked_top(customers, n, [_gmv_desc("total_gmv", null_gmv_first),
                                     F.col("customer_unique_id").asc()])


def customer_type_summary(customers: DataFrame) -> DataFrame:
    """People and GMV per customer type; an all-null GMV sums to 0."""
    return (customers.groupBy("customer_type")
            .agg(F.count("customer_unique_id").alias("total_customers"),
                 F.coalesce(F.sum("total_gmv"), F.lit(0)).cast("decimal(28,2)").alias("total_gmv"))
            .orderBy("customer_type"))


def order_frequency(customers: DataFrame) -> DataFrame:
    """Number of people per count of distinct orders placed."""
    return customers.groupBy("total_orders").agg(F.count("*").alias("customers")).orderBy("total_orders")


def customer_gmv_histogram(customers: DataFrame, width: Decimal | str = Decimal("100.00")) -> DataFrame:
    """People per fixed-width GMV bucket ``[start, start + width)``; null GMV is its own bucket."""
    w = F.lit(Decimal(str(width))).cast("decimal(18,2)")
    start = (F.floor(F.col("total_gmv") / w) * w).cast("decimal(28,2)")
    return (customers.groupBy(start.alias("bucket_start")).agg(F.count("*").alias("customers"))
            .orderBy(F.col("bucket_start").asc_nulls_first()))


def category_sales_english(category: DataFrame, translation: DataFrame) -> DataFrame:
    """Category sales with the English name, falling back to the native name.

    The translation is reduced to one row per native category name first.
    """
    names = (translation.groupBy("product_category_name")
             .agg(F.min("product_category_name_english").alias("_english"))
             .withColumnRenamed("product_category_name", "product_category"))
    joined = category.join(names, "product_category", "left")
    return joined.select("product_category",
                         F.coalesce("_english", "product_category").alias("product_category_english"),
                         "total_items", "gmv", "total_freight", "merchandise_plus_freight",
                         "order_count")


EXECUTIVE_SUMMARY_SQL = """
WITH k AS ({order_kpis})
SELECT * FROM (
  SELECT 'Total Orders' AS label, CAST(total_orders AS DOUBLE) AS value FROM k UNION ALL
  SELECT 'Customers', CAST(total_customers AS DOUBLE) FROM k UNION ALL
  SELECT 'GMV', CAST(gmv AS DOUBLE) FROM k UNION ALL
  SELECT 'AOV', CAST(aov AS DOUBLE) FROM k UNION ALL
  SELECT 'Repeat Customers', CAST(repeat_customers AS DOUBLE) FROM k UNION ALL
  SELECT 'Items Sold', CAST(total_items AS DOUBLE) FROM k UNION ALL
  SELECT 'Freight', CAST(total_freight AS DOUBLE) FROM k UNION ALL
  SELECT 'Avg Review', CAST(average_review_score AS DOUBLE) FROM k)
"""

MONTHLY_TREND_SQL = """
WITH m AS ({monthly_sales})
SELECT strftime(order_month, '%Y-%m') AS month, total_orders, gmv, total_freight,
  merchandise_plus_freight, aov FROM m ORDER BY order_month NULLS LAST
"""

TOP_CATEGORIES_SQL = """
WITH c AS ({category_sales})
SELECT CAST(ROW_NUMBER() OVER (ORDER BY gmv DESC NULLS LAST, product_category) AS INTEGER) AS rank, *
FROM c ORDER BY gmv DESC NULLS LAST, product_category LIMIT 10
"""

TOP_CUSTOMERS_SQL = """
WITH c AS ({customer_analysis})
SELECT CAST(ROW_NUMBER() OVER (ORDER BY total_gmv DESC NULLS LAST, customer_unique_id) AS INTEGER) AS rank, *
FROM c ORDER BY total_gmv DESC NULLS LAST, customer_unique_id LIMIT 500
"""

CUSTOMER_TYPE_SUMMARY_SQL = """
WITH c AS ({customer_analysis})
SELECT customer_type, COUNT(customer_unique_id) AS total_customers,
  CAST(COALESCE(SUM(total_gmv), 0) AS DECIMAL(28,2)) AS total_gmv
FROM c GROUP BY customer_type ORDER BY customer_type
"""

ORDER_FREQUENCY_SQL = """
WITH c AS ({customer_analysis})
SELECT total_orders, COUNT(*) AS customers FROM c GROUP BY total_orders ORDER BY total_orders
"""

CUSTOMER_GMV_HISTOGRAM_SQL = """
WITH c AS ({customer_analysis})
SELECT CAST(floor(total_gmv / 100.00) * 100.00 AS DECIMAL(28,2)) AS bucket_start, COUNT(*) AS customers
FROM c GROUP BY 1 ORDER BY 1 NULLS FIRST
"""

QUALITY_METRICS_LONG_SQL = """
WITH s AS ({data_quality_summary})
SELECT * FROM (
  SELECT 'total_invalid_records' AS Metric, CAST(total_invalid_records AS DOUBLE) AS Value FROM s UNION ALL
  SELECT 'invalid_product_records', CAST(invalid_product_records AS DOUBLE) FROM s UNION ALL
  SELECT 'invalid_payment_records', CAST(invalid_payment_records AS DOUBLE) FROM s UNION ALL
  SELECT 'orders_with_timestamp_anomalies', CAST(orders_with_timestamp_anomalies AS DOUBLE) FROM s UNION ALL
  SELECT 'products_with_missing_category', CAST(products_with_missing_category AS DOUBLE) FROM s UNION ALL
  SELECT 'valid_order_timestamp_percentage', CAST(valid_order_timestamp_percentage AS DOUBLE) FROM s)
"""

CATEGORY_SALES_ENGLISH_SQL = """
WITH c AS ({category_sales})
SELECT c.product_category, COALESCE(t.product_category_name_english, c.product_category) AS product_category_english,
  c.total_items, c.gmv, c.total_freight, c.merchandise_plus_freight, c.order_count
FROM c LEFT JOIN category_translation t ON c.product_category = t.product_category_name
"""


def _with_views(sql: str) -> str:
    """Inline the KPI views a report statement reads from."""
    for name, body in (("order_kpis", K.ORDER_KPIS_SQL), ("monthly_sales", K.MONTHLY_SALES_SQL),
                       ("category_sales", K.CATEGORY_SALES_SQL),
                       ("customer_analysis", K.CUSTOMER_ANALYSIS_SQL),
                       ("data_quality_summary", K.DATA_QUALITY_SUMMARY_SQL)):
        sql = sql.replace("{" + name + "}", body)
    return sql


EXECUTIVE_SUMMARY_SQL = _with_views(EXECUTIVE_SUMMARY_SQL)
MONTHLY_TREND_SQL = _with_views(MONTHLY_TREND_SQL)
TOP_CATEGORIES_SQL = _with_views(TOP_CATEGORIES_SQL)
TOP_CUSTOMERS_SQL = _with_views(TOP_CUSTOMERS_SQL)
CUSTOMER_TYPE_SUMMARY_SQL = _with_views(CUSTOMER_TYPE_SUMMARY_SQL)
ORDER_FREQUENCY_SQL = _with_views(ORDER_FREQUENCY_SQL)
CUSTOMER_GMV_HISTOGRAM_SQL = _with_views(CUSTOMER_GMV_HISTOGRAM_SQL)
QUALITY_METRICS_LONG_SQL = _with_views(QUALITY_METRICS_LONG_SQL)
CATEGORY_SALES_ENGLISH_SQL = _with_views(CATEGORY_SALES_ENGLISH_SQL)
