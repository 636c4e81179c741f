"""Approximate statistics against exact brute-force answers computed in DuckDB."""

from __future__ import annotations

import math

import pytest

from shopmarts import jobs
from tests.conftest import data_dir, duck_for

CLEAN_DELIVERY = """
SELECT date_trunc('month', order_purchase_timestamp) AS m,
  CAST(date_diff('microsecond', order_purchase_timestamp, d) AS DOUBLE) / 86400000000.0 AS days
FROM (SELECT order_purchase_timestamp,
        CASE WHEN order_delivered_customer_date < order_delivered_carrier_date THEN NULL
             ELSE order_delivered_customer_date END AS d FROM shop_orders)
WHERE order_purchase_timestamp IS NOT NULL AND d IS NOT NULL
"""


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_monthly_distinct_estimates_within_five_percent(spark, scale):
    src = data_dir(scale)
    exact = {r[0]: (r[1], r[2]) for r in duck_for(src).execute("""
        SELECT date_trunc('month', o.order_purchase_timestamp), COUNT(DISTINCT c.customer_unique_id),
               COUNT(DISTINCT o.order_id)
        FROM customers c JOIN shop_orders o ON c.customer_id = o.customer_id GROUP BY 1""").fetchall()}
    got = {r["order_month"]: (r["customers"], r["orders"])
           for r in jobs.approx_monthly_customers(spark, src).collect()}
    assert set(got) == set(exact)
    for month, (people, orders) in exact.items():
        assert abs(got[month][0] - people) <= 0.05 * people
        assert abs(got[month][1] - orders) <= 0.05 * orders


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_delivery_quantiles_rank_error(spark, scale):
    src = data_dir(scale)
    rows = duck_for(src).execute(CLEAN_DELIVERY).fetchall()
    by_month: dict = {}
    for m, d in rows:
        by_month.setdefault(m, []).append(d)
    got = {r["order_month"]: r for r in jobs.approx_delivery_quantiles(spark, src).collect()}
    assert set(got) == set(by_month)
    for m, values in by_month.items():
        values.sort()
        n = len(values)
        r = got[m]
        assert r["n"] == n
        for q, col in ((0.5, "p50_days"), (0.9, "p90_days")):
            v = r[col]
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if math.isclose(x, v, abs_tol=1e-9)]
            assert ranks, f"{col} {v} is not one of the month's values"
            assert min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_heavy_hitter_products(spark, scale):
    src = data_dir(scale)
    con = duck_for(src)
    n = con.execute("SELECT COUNT(*) FROM order_items").fetchall()[0][0]
    exact = dict(con.execute("SELECT product_id, COUNT(*) FROM order_items GROUP BY 1").fetchall())
    got = {r["product_id"]: r["units"] for r in jobs.approx_top_products(spark, src).collect()}
    for pid, c in exact.items():
        if c >= 0.005 * n:
            assert pid in got
    for pid, est in got.items():
        assert exact[pid] >= 0.004 * n
        assert abs(est - exact[pid]) <= 0.001 * n


def test_heavy_hitters_across_many_partitions(spark):
    """Skewed made-up values spread over many partitions: summaries still find the hot keys."""
    from pyspark.sql import functions as F

    from shopmarts.operators.sketches import heavy_hitters
    df = spark.range(200_000).repartition(16).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot"))
        .when(F.col("id") % 97 == 0, F.lit("warm"))
        .otherwise(F.concat(F.lit("v"), (F.col("id") % 5000).cast("string"))).alias("k"))
    got = {r["value"]: r["estimate"] for r in heavy_hitters(df, "k", 0.005, 0.0009).collect()}
    assert set(got) == {"hot", "warm"}
    assert abs(got["hot"] - 66_667) <= 200
