"""Heavy hitters by Spark's own frequent-items sketch."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def heavy_hitters(df: DataFrame, column: str, support: float, eps: float) -> DataFrame:
    """Values of ``column`` that hold at least the share ``support`` of all rows.

    Returns (value, estimate, n): ``n`` is the number of rows, and an estimate is off by
    less than ``eps * n``. Every value with at least ``support * n`` rows is returned, none
    with under ``(support - eps) * n``. The sketch's size depends on ``eps`` alone.
    """
    if not 0 < eps < support:
        raise ValueError("need 0 < eps < support")
    tracked = math.ceil(10 / eps)
    top = df.select(F.col(column).cast("string").alias("value")).agg(
        F.expr(f"approx_top_k(value, {math.ceil(1 / (support - eps))}, {tracked})").alias("top"), F.count("*").alias("n"))
    return top.select(F.inline("top"), "n").where("item IS NOT NULL").select(
        F.col("item").alias("value"), F.col("count").alias("estimate"), "n").where(
        F.col("estimate") >= F.lit(support - eps / 2) * F.col("n"))
