"""Hand-written edge cases with expected values worked out by hand."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shopmarts import jobs
from shopmarts.operators import rules as R
from shopmarts.plans import clean as C
from shopmarts.plans import kpis as K
from shopmarts.plans import reconciliation as RC
from tests.builders import day, frame, write_export


def _order(k, times, status="delivered", customer="c1"):
    p, a, c, d = times
    return {"order_id": f"o{k}", "customer_id": customer, "order_status": status,
            "order_purchase_timestamp": day(p) if p else None,
            "order_approved_at": day(a) if a else None,
            "order_delivered_carrier_date": day(c) if c else None,
            "order_delivered_customer_date": day(d) if d else None,
            "order_estimated_delivery_date": day(30)}


CHRONOLOGY = [
    ((1, 1, 1, 1), (True, True, True), (1, 1, 1)),
    ((1, 5, 3, 2), (True, False, False), (5, None, None)),
    ((1, 5, 3, 4), (True, False, True), (5, None, 4)),
    ((5, None, 3, 4), (None, True, True), (None, 3, 4)),
]


@pytest.mark.parametrize("times,flags,kept", CHRONOLOGY)
def test_order_time_repair(spark, times, flags, kept):
    df = C.clean_orders(frame(spark, "orders", [_order(1, times)]))
    r = df.collect()[0]
    assert (r["is_order_approved_at_valid"], r["is_order_delivered_carrier_date_valid"],
            r["is_order_delivered_customer_date_valid"]) == flags
    got = (r["order_approved_at"], r["order_delivered_carrier_date"], r["order_delivered_customer_date"])
    assert got == tuple(day(x) if x else None for x in kept)


def test_three_null_guards_differ(spark):
    """Times 1, 5, 3, missing: no chronology-rule failure, violation A, carrier nulled."""
    from shopmarts.plans import catalog as Q
    from shopmarts.plans import investigation as IV
    orders = frame(spark, "orders", [_order(1, (1, 5, 3, None))])
    scored = {r["rule_id"]: r["failed_records"] for r in R.score({"orders": orders}, Q.chronology_rules()).collect()}
    assert set(scored.values()) == {0}
    assert [r["violation"] for r in IV.timestamp_violations(orders).collect()] == ["A"]
    assert C.clean_orders(orders).collect()[0]["order_delivered_carrier_date"] is None


def _product(pid, w, length, h, width, cat="x"):
    return {"product_id": pid, "product_category_name": cat, "product_weight_g": w,
            "product_length_cm": length, "product_height_cm": h, "product_width_cm": width}


def test_product_quarantine_and_masking(spark):
    products = frame(spark, "products", [_product("a", 0.0, 10.0, 10.0, 10.0),
                                         _product("b", 100.0, None, 10.0, 10.0),
                                         _product("c", 100.0, 0.0, 10.0, 10.0)])
    q = {r["record_identifier"]: r for r in C.product_quarantine(products).collect()}
    assert set(q) == {"a", "b"}
    assert q["a"]["rule_id"] == "DOM-products-weight"
    assert q["b"]["rule_id"] == "COMP-products-dims"
    import json
    assert json.loads(q["b"]["original_values_or_context"])["product_length_cm"] is None
    cleaned = {r["product_id"]: r for r in C.clean_products(products).collect()}
    assert all(cleaned["a"][c] is None for c in ("product_weight_g", "product_length_cm",
                                                 "product_height_cm", "product_width_cm"))
    assert cleaned["b"]["product_weight_g"] == Decimal("100.00") and cleaned["b"]["product_length_cm"] is None
    assert cleaned["c"]["product_length_cm"] == Decimal("0.00")
    from shopmarts.plans import catalog as Q
    dom = {r["rule_id"]: r for r in R.score({"products": products}, Q.validity_rules()[6:]).collect()}
    assert dom["DOM-products-product_length_cm"]["failed_records"] == 1


def test_installments_zero_null_one(spark):
    pays = frame(spark, "order_payments", [
        {"order_id": "o1", "payment_sequential": 1, "payment_type": "boleto", "payment_installments": 0,
         "payment_value": 5.0},
        {"order_id": "o1", "payment_sequential": 2, "payment_type": "boleto", "payment_installments": None,
         "payment_value": 5.0},
        {"order_id": "o1", "payment_sequential": 3, "payment_type": "boleto", "payment_installments": 1,
         "payment_value": 5.0}])
    assert [r["record_identifier"] for r in C.payment_quarantine(pays).collect()] == ["o1-1"]
    assert [r["payment_sequential"] for r in C.clean_order_payments(pays).collect()] == [3]
    from shopmarts.plans import catalog as Q
    rule = [r for r in Q.validity_rules() if r.column_name == "payment_installments"]
    row = R.score({"order_payments": pays}, rule).collect()[0]
    assert (row["total_records"], row["failed_records"]) == (2, 1)


def test_uniqueness_counts_keys_not_surplus_rows(spark):
    df = spark.createDataFrame([("a",), ("a",), ("a",), (None,), (None,), ("b",)], "k string")
    row = R.score({"t": df}, [R.UniqueKeyRule("t", ("k",))]).collect()[0]
    assert (row["total_records"], row["failed_records"], row["status"]) == (6, 2, "FAIL")


def test_referential_null_key_is_orphan(spark):
    child = spark.createDataFrame([("a",), ("x",), (None,)], "k string")
    parent = spark.createDataFrame([("a",), ("a",)], "k string")
    row = R.score({"c": child, "p": parent}, [R.ForeignKeyRule("c", "k", "p", "k")]).collect()[0]
    assert (row["total_records"], row["failed_records"]) == (3, 2)


def test_empty_table_passes_with_zero_percentage(spark):
    df = spark.createDataFrame([], "k string")
    rules = [R.completeness("t", "k"), R.UniqueKeyRule("t", ("k",))]
    for row in R.score({"t": df}, rules).collect():
        assert (row["total_records"], row["failure_percentage"], row["status"]) == (0, 0.0, "PASS")


def test_no_fan_out_between_items_and_payments(spark):
    folder = write_export(spark, {
        "orders": [_order(1, (1, 1, 2, 3))],
        "order_items": [{"order_id": "o1", "order_item_id": i, "product_id": "p", "price": 10.0,
                         "freight_value": 0.0, "shipping_limit_date": day(2)} for i in (1, 2, 3)],
        "order_payments": [{"order_id": "o1", "payment_sequential": s, "payment_type": "voucher",
                            "payment_installments": 1, "payment_value": 15.0} for s in (1, 2)]})
    f = jobs.order_facts(spark, folder).collect()[0]
    assert (f["items_price"], f["payment_total"]) == (Decimal("30.00"), Decimal("30.00"))
    assert jobs.order_payment_reconciliation(spark, folder).collect()[0]["status"] == "matched"


def test_aov_counts_orders_without_items(spark):
    folder = write_export(spark, {
        "orders": [_order(1, (1, 1, 2, 3)), _order(2, (1, 1, 2, 3))],
        "order_items": [{"order_id": "o1", "order_item_id": 1, "product_id": "p", "price": 100.0,
                         "freight_value": 0.0, "shipping_limit_date": day(2)}]})
    assert jobs.order_kpis(spark, folder).collect()[0]["aov"] == 50.0
    assert jobs.monthly_sales(spark, folder).collect()[0]["aov"] == 50.0


def test_three_formulas_of_merchandise_plus_freight(spark):
    folder = write_export(spark, {
        "orders": [_order(1, (1, 1, 2, 3))],
        "order_items": [{"order_id": "o1", "order_item_id": 1, "product_id": "p", "price": 10.0,
                         "freight_value": 1.0, "shipping_limit_date": day(2)},
                        {"order_id": "o1", "order_item_id": 2, "product_id": "p", "price": 20.0,
                         "freight_value": None, "shipping_limit_date": day(2)}]})
    assert jobs.order_kpis(spark, folder).collect()[0]["merchandise_plus_freight"] == Decimal("31.00")
    assert jobs.monthly_sales(spark, folder).collect()[0]["merchandise_plus_freight"] == Decimal("31.00")
    assert jobs.category_sales(spark, folder).collect()[0]["merchandise_plus_freight"] == Decimal("11.00")


def test_people_not_customer_ids(spark):
    folder = write_export(spark, {
        "orders": [_order(1, (1, 1, 2, 3), customer="c1"), _order(2, (40, 40, 41, 42), customer="c2"),
                   _order(3, (50, 50, 51, 52), customer="c3")],
        "customers": [{"customer_id": "c1", "customer_unique_id": "u1"},
                      {"customer_id": "c2", "customer_unique_id": "u1"},
                      {"customer_id": "c3", "customer_unique_id": "u2"}],
        "order_items": [{"order_id": "o1", "order_item_id": 1, "product_id": "p", "price": 5.0,
                         "freight_value": 1.0, "shipping_limit_date": day(2)}]})
    rows = jobs.customer_analysis(spark, folder).collect()
    people = {r["customer_unique_id"]: r for r in rows}
    assert len(rows) == 2 and people.keys() == {"u1", "u2"}
    assert people["u2"]["total_gmv"] is None  # u2's only order has no items
    assert (people["u1"]["total_orders"], people["u1"]["customer_type"]) == (2, "Repeat")
    k = jobs.order_kpis(spark, folder).collect()[0]
    assert (k["total_customers"], k["repeat_customers"]) == (2, 1)


def test_null_purchase_month_sorts_last_and_orphan_item_trips_gate(spark):
    folder = write_export(spark, {
        "orders": [_order(1, (1, 1, 2, 3)), _order(2, (None, 1, 2, 3))],
        "products": [_product("p", 1.0, 1.0, 1.0, 1.0)],
        "order_items": [{"order_id": "o1", "order_item_id": 1, "product_id": "p", "price": 10.0,
                         "freight_value": 1.0, "shipping_limit_date": day(2)},
                        {"order_id": "ghost", "order_item_id": 1, "product_id": "p", "price": 5.0,
                         "freight_value": 1.0, "shipping_limit_date": day(2)}]})
    months = [r["order_month"] for r in jobs.monthly_sales(spark, folder).collect()]
    assert months[-1] is None and len(months) == 2
    assert jobs.order_kpis(spark, folder).collect()[0]["gmv"] == Decimal("15.00")
    assert jobs.category_sales(spark, folder).collect()[0]["gmv"] == Decimal("15.00")
    gate = {r["check_name"]: r["passed"] for r in jobs.report_gate(spark, folder).collect()}
    assert gate == {"category_gmv": True, "monthly_gmv": False, "monthly_orders": True}


@pytest.mark.parametrize("actual,passes", [(4.086, True), (4.07, False)])
def test_baseline_tolerance_is_strict(spark, actual, passes):
    metrics = spark.createDataFrame([(actual,)], "average_review_score double")
    for m, _ in RC.BASELINE_METRICS:
        if m != "average_review_score":
            metrics = metrics.withColumn(m, F.lit(1).cast("long"))
    expected = spark.createDataFrame([(m, 4.09 if m == "average_review_score" else 1.0)
                                      for m, _ in RC.BASELINE_METRICS], "metric string, expected double")
    rows = {r["metric"]: r["passed"] for r in RC.baseline_validation(metrics, expected).collect()}
    assert rows["average_review_score"] is passes
    assert all(v for k, v in rows.items() if k != "average_review_score")


def test_missing_expectation_fails(spark):
    metrics = spark.createDataFrame([(1,)], "total_orders long")
    for m, _ in RC.BASELINE_METRICS[1:]:
        metrics = metrics.withColumn(m, F.lit(0).cast("long"))
    expected = spark.createDataFrame([("total_orders", 1.0)], "metric string, expected double")
    rows = {r["metric"]: r["passed"] for r in RC.baseline_validation(metrics, expected).collect()}
    assert rows["total_orders"] is True and rows["gmv"] is False


def test_view_sort_orders(spark, ):
    folder = write_export(spark, {
        "order_reviews": [{"review_id": "r1", "order_id": "o1", "review_score": s,
                           "review_creation_date": day(1), "review_answer_timestamp": day(2)}
                          for s in (5, None, 1, 5)]})
    scores = [r["review_score"] for r in jobs.review_analysis(spark, folder).collect()]
    assert scores == [None, 5, 1]
    assert K.review_analysis is not None


def test_top_customers_null_gmv_option(spark):
    from shopmarts.plans import reports as P
    people = spark.createDataFrame([("u1", 1, Decimal("5.00")), ("u2", 1, None), ("u3", 2, Decimal("9.00"))],
                                   "customer_unique_id string, total_orders long, total_gmv decimal(28,2)")
    last = [r["customer_unique_id"] for r in P.top_customers(people, 3).collect()]
    first = [r["customer_unique_id"] for r in P.top_customers(people, 3, null_gmv_first=True).collect()]
    assert last == ["u3", "u1", "u2"] and first == ["u2", "u3", "u1"]
