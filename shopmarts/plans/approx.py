"""Approximate marketplace statistics: distinct buyers and orders per month
(HyperLogLog++), delivery-time percentiles (Greenwald-Khanna style summaries)
and heavy-hitter products (frequent-items sketches).

Each keeps a fixed-size summary per group, so memory and shuffle volume do
not grow with the rows behind a group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmarts.functions.columns import days_between, month_start
from shopmarts.operators.sketches import heavy_hitters


def approx_monthly_customers(customers: DataFrame, orders: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct people and distinct orders per purchase month.

    ``rsd`` is the relative standard deviation of each estimate; 0.01 keeps
    estimates well within 5% of the exact counts. The set of months is exact.
    """
    people = customers.select("customer_id", "customer_unique_id")  # repeats don't change the estimates
    months = orders.select("customer_id", "order_id",
                           month_start("order_purchase_timestamp").alias("order_month"))
    pairs = people.join(months, "customer_id", "inner")
    return (pairs.groupBy("order_month")
            .agg(F.approx_count_distinct("customer_unique_id", rsd).alias("customers"),
                 F.approx_count_distinct("order_id", rsd).alias("orders"))
            .orderBy(F.col("order_month").asc_nulls_last()))


def approx_delivery_quantiles(cleaned_orders: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate median and 90th percentile of delivery days per purchase month.

    Each returned value is one of the month's values, with rank error at most
    ``n / accuracy``; ``n`` is exact.
    """
    d = cleaned_orders.filter(F.col("order_purchase_timestamp").isNotNull()
                              & F.col("order_delivered_customer_date").isNotNull())
    days = days_between("order_purchase_timestamp", "order_delivered_customer_date")
    q = F.percentile_approx(days, [0.5, 0.9], accuracy)
    return (d.groupBy(month_start("order_purchase_timestamp").alias("order_month"))
            .agg(F.count("*").alias("n"), q.alias("_q"))
            .select("order_month", "n", F.col("_q")[0].alias("p50_days"),
                    F.col("_q")[1].alias("p90_days"))
            .orderBy("order_month"))


def approx_top_products(items: DataFrame, support: float = 0.005, eps: float = 0.0009) -> DataFrame:
    """Products holding at least ``support`` of all item rows, with estimated units.

    Every product at or above ``support`` is returned, none below
    ``support - eps``, and each estimate is within ``eps`` of all rows of the
    exact count.
    """
    hh = heavy_hitters(items, "product_id", support, eps)
    return hh.select(F.col("value").alias("product_id"), F.col("estimate").alias("units")) \
        .orderBy(F.col("units").desc(), "product_id")
