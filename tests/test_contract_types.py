"""Money columns keep their declared type in every published view."""

from __future__ import annotations

import pytest

from shopmarts import jobs
from tests.conftest import data_dir

MONEY = "decimal(28,2)"


@pytest.mark.parametrize("job, columns", [
    ("order_kpis", ["gmv", "total_freight", "merchandise_plus_freight"]),
    ("monthly_sales", ["gmv", "total_freight", "merchandise_plus_freight"]),
    ("monthly_trend", ["gmv", "total_freight", "merchandise_plus_freight"]),
    ("category_sales", ["gmv", "total_freight", "merchandise_plus_freight"]),
    ("category_sales_english", ["gmv", "total_freight", "merchandise_plus_freight"]),
    ("top_categories", ["gmv", "merchandise_plus_freight"]),
    ("payment_gap", ["total_payments", "merchandise_plus_freight", "payment_gap"]),
    ("customer_type_summary", ["total_gmv"]),
])
def test_money_is_exact_cents(spark, job, columns):
    types = dict(getattr(jobs, job)(spark, data_dir("sf0.001")).dtypes)
    assert {c: types.get(c) for c in columns} == {c: MONEY for c in columns}
