"""Rule enforcement against a brute-force split; incremental refresh against a full rebuild."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from shopmarts.plans import dataflow as DF
from shopmarts.plans import enforce as EN
from shopmarts.sources.tables import RawTables
from shopmarts.sources.warehouse import Warehouse
from tests.compare import spark_rows
from tests.conftest import data_dir, duck_for

BRUTE_ORDERS = """
WITH t AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY order_id ORDER BY customer_id NULLS FIRST, order_status NULLS FIRST,
      order_purchase_timestamp NULLS FIRST, order_approved_at NULLS FIRST, order_delivered_carrier_date NULLS FIRST,
      order_delivered_customer_date NULLS FIRST, order_estimated_delivery_date NULLS FIRST) AS rn
  FROM shop_orders)
SELECT COUNT(*) FILTER (WHERE rn > 1 OR order_id IS NULL OR customer_id IS NULL OR order_status IS NULL
    OR order_purchase_timestamp IS NULL OR order_estimated_delivery_date IS NULL
    OR customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)
    OR (order_purchase_timestamp IS NOT NULL AND order_approved_at IS NOT NULL
        AND order_delivered_carrier_date IS NOT NULL AND order_delivered_customer_date IS NOT NULL
        AND (order_purchase_timestamp > order_approved_at OR order_approved_at > order_delivered_carrier_date
             OR order_delivered_carrier_date > order_delivered_customer_date))) AS quarantined,
  COUNT(*) AS total
FROM t
"""


def test_enforcement_matches_brute_force_on_orders(spark):
    for scale in ("sf0.01", "odd"):
        src = data_dir(scale)
        raw = RawTables(spark, src).as_dict()
        result = EN.enforce_rules(raw)
        quarantined, total = duck_for(src).execute(BRUTE_ORDERS).fetchall()[0]
        e = result["orders"]
        assert e.quarantined.count() == quarantined
        assert e.kept.count() + e.quarantined.count() == total
        # every kept order id is unique
        assert e.kept.groupBy("order_id").count().filter("count > 1").count() == 0


def test_enforcement_lists_every_failed_rule(spark):
    from tests.builders import day, frame
    orders = frame(spark, "orders", [
        {"order_id": "o1", "customer_id": "ghost", "order_status": None,
         "order_purchase_timestamp": day(5), "order_approved_at": day(1),
         "order_delivered_carrier_date": day(6), "order_delivered_customer_date": day(7),
         "order_estimated_delivery_date": day(9)}])
    customers = frame(spark, "customers", [{"customer_id": "c1", "customer_unique_id": "u1"}])
    products = frame(spark, "products", [{"product_id": "p1", "product_category_name": None,
                                          "product_weight_g": 1.0, "product_length_cm": 1.0,
                                          "product_height_cm": 1.0, "product_width_cm": 1.0}])
    result = EN.enforce_rules({"orders": orders, "customers": customers, "products": products})
    ids = sorted(result["orders"].quarantined.collect()[0]["failed_rule_ids"])
    assert ids == ["COMP-orders-order_status", "DATE-order_purchase_timestamp <= order_approved_at",
                   "REF-orders-customers"]
    assert result["products"].kept.collect()[0]["product_category_name"] == "Unknown"


def test_incremental_refresh_equals_full_rebuild(spark):
    src = data_dir("odd")
    raw = RawTables(spark, src).as_dict()
    wh_inc = Warehouse(spark, tempfile.mkdtemp(prefix="inc-"))
    for b in range(3):
        batch = {t: df.filter(F.pmod(F.xxhash64(*df.columns), F.lit(3)) == b) for t, df in raw.items()}
        DF.incremental_clean_refresh(wh_inc, batch, str(b))
    # replaying a batch replaces it instead of adding rows
    batch0 = {t: df.filter(F.pmod(F.xxhash64(*df.columns), F.lit(3)) == 0) for t, df in raw.items()}
    DF.incremental_clean_refresh(wh_inc, batch0, "0")
    wh_full = Warehouse(spark, tempfile.mkdtemp(prefix="full-"))
    DF.staging_load(spark, src, wh_full)
    DF.clean_layer_build(wh_full)
    DF.analytics_publish(wh_full)
    for view in DF.VIEW_NAMES:
        a = wh_inc.read("analytics", view)
        b = wh_full.read("analytics", view)
        if view == "data_quality_summary":
            a, b = a.drop("detected_at"), b.drop("detected_at")
        assert sorted(spark_rows(a), key=repr) == sorted(spark_rows(b), key=repr), view


def test_expand_copies_handles_huge_groups_in_ranges(spark):
    from shopmarts.operators.aggregates import expand_copies
    df = spark.createDataFrame([("a", 3), ("b", 250_001), ("c", 1)], "k string, n long")
    out = expand_copies(df, "n", chunk=100_000)
    counts = {r["k"]: (r["c"], r["lo"], r["hi"], r["d"]) for r in out.groupBy("k").agg(
        F.count("*").alias("c"), F.min("_copy").alias("lo"), F.max("_copy").alias("hi"),
        F.count_distinct("_copy").alias("d")).collect()}
    assert counts == {"a": (3, 1, 3, 3), "b": (250_001, 1, 250_001, 250_001), "c": (1, 1, 1, 1)}


def test_enforcement_keeps_one_copy_of_a_much_repeated_row(spark):
    from tests.builders import frame
    # made-up seller rows: one row repeated many times, plus a second row with the same key
    rows = [{"seller_id": "s1", "seller_zip_code_prefix": "01001", "seller_city": "x", "seller_state": "SP"}] * 1200
    rows.append({"seller_id": "s1", "seller_zip_code_prefix": "99999", "seller_city": "y", "seller_state": "RJ"})
    sellers = frame(spark, "sellers", rows)
    from shopmarts.operators import rules as R
    e = EN.enforce_table("sellers", sellers, {"sellers": sellers}, [R.UniqueKeyRule("sellers", ("seller_id",))],
                         {"UNIQ-sellers": EN.QUARANTINE_DUPLICATE})
    kept = e.kept.collect()
    assert len(kept) == 1 and kept[0]["seller_zip_code_prefix"] == "01001"
    assert e.quarantined.count() == 1200


def test_enforcement_shuffles_only_rows_with_a_repeated_key(spark):
    from shopmarts.operators import rules as R
    from tests.builders import frame
    # made-up sellers: one repeated key among single ones
    sellers = frame(spark, "sellers", [{"seller_id": i, "seller_city": c} for i, c in ("ax", "by", "cz", "ay")])
    tagged = EN.tag_table("sellers", sellers, {"sellers": sellers}, [R.UniqueKeyRule("sellers", ("seller_id",))],
                          {"UNIQ-sellers": EN.QUARANTINE_DUPLICATE})
    assert sorted((r.seller_id, r.seller_city, r.quarantined) for r in tagged.collect()) == [
        ("a", "x", False), ("a", "y", True), ("b", "y", False), ("c", "z", False)]
    plan = tagged._jdf.queryExecution().sparkPlan().toString()
    assert any("BroadcastHashJoin" in line and "LeftAnti" in line for line in plan.splitlines())
