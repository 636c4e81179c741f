"""Newly arrived rows add to a full build instead of replacing it."""

from __future__ import annotations

from pyspark.sql import functions as F

from shopmarts.plans import dataflow as DF
from shopmarts.sources.tables import RawTables
from shopmarts.sources.schemas import DEFAULT_FILES
from shopmarts.sources.warehouse import Warehouse
from tests.conftest import data_dir


def test_batch_after_a_full_build_equals_a_rebuild(spark, tmp_path):
    raw = RawTables(spark, data_dir("sf0.001")).as_dict()
    late = F.pmod(F.xxhash64("order_id"), F.lit(5)) == 0
    early = tmp_path / "early"
    for table, frame in raw.items():
        part = frame.where(~late) if table in ("orders", "order_items") else frame
        part.write.parquet(f"{early}/{DEFAULT_FILES[table]}.parquet")
    both = Warehouse(spark, str(tmp_path / "both"))
    DF.staging_load(spark, str(early), both)
    DF.clean_layer_build(both)
    new = {t: raw[t].where(late) for t in ("orders", "order_items")}
    first = DF.incremental_clean_refresh(both, new, "1").collect()
    again = DF.incremental_clean_refresh(both, new, "1").collect()
    assert again == first

    whole = Warehouse(spark, str(tmp_path / "whole"))
    DF.staging_load(spark, data_dir("sf0.001"), whole)
    DF.clean_layer_build(whole)
    DF.analytics_publish(whole)
    for view in ("order_kpis", "monthly_sales", "category_sales", "order_status_share", "customer_analysis"):
        assert sorted(map(str, both.read("analytics", view).collect())) == sorted(
            map(str, whole.read("analytics", view).collect())), view
