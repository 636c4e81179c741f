"""KPI datasets merged from batches equal a full rebuild, however the rows are split."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shopmarts.plans import clean as C
from shopmarts.plans.dataflow import build_views
from shopmarts.plans.kpi_state import PARTIALS, kpi_datasets, measures, merge_batch
from shopmarts.sources.tables import RawTables
from tests.compare import assert_same_rows, spark_rows
from tests.conftest import data_dir


def _split(raw, batches):
    """Every raw row in one batch; rows that belong together in different ones."""
    return [{t: raw[t].where((F.col("_metadata.row_index") + k) % batches == b) for k, t in enumerate(PARTIALS)}
            for b in range(batches)]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_merged_batches_equal_a_rebuild(spark, tmp_path, scale):
    raw = RawTables(spark, data_dir(scale))
    tables = {t: raw[t] for t in PARTIALS}
    views = build_views({**tables, "orders": C.clean_orders(raw.orders), "products": C.clean_products(raw.products),
                         "order_payments": C.clean_order_payments(raw.payments)},
                        C.product_quarantine(raw.products).unionByName(C.payment_quarantine(raw.payments)))
    expected = {name: spark_rows(v) for name, v in views.items()}
    for name, order in (("forth", (0, 1, 2, 1)), ("back", (2, 2, 0, 1))):
        batches = _split(raw, 3)
        for b in order:
            state = merge_batch(spark, str(tmp_path / name), str(b), batches[b])
        found = kpi_datasets(state)
        assert found.keys() == views.keys()
        for view, data in found.items():
            assert data.columns == views[view].columns
            assert [f.dataType for f in data.schema] == [f.dataType for f in views[view].schema], view
            assert_same_rows(data, expected[view])
    assert_same_rows(measures(found), spark_rows(measures(views)))


def test_tables_may_be_missing_from_a_batch(spark, tmp_path):
    raw = RawTables(spark, data_dir("sf0.001"))
    empty = kpi_datasets(merge_batch(spark, str(tmp_path), "none", {}))
    assert empty["order_kpis"].first().total_orders == 0 and empty["monthly_sales"].count() == 0
    state = merge_batch(spark, str(tmp_path), "reviews", {"order_reviews": raw.reviews})
    assert sum(r.review_count for r in kpi_datasets(state)["review_analysis"].collect()) == raw.reviews.count()
