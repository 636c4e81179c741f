"""Plan shape: no row-at-a-time Python, one scan per table for row rules, bounded top-n,
pruned and pushed-down scans."""

from __future__ import annotations

import pytest

from shopmarts import jobs
from shopmarts.functions.columns import full_id, short_id
from tests.conftest import data_dir

SRC = data_dir("sf0.01")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.mark.parametrize("name", ["order_kpis", "monthly_sales", "category_sales", "customer_analysis",
                                  "order_facts", "dq_completeness", "dq_referential", "kpi_reconciliation",
                                  "timestamp_violations", "anomaly_impact", "top_sellers"])
def test_no_python_in_core_queries(spark, name):
    plan = _plan(getattr(jobs, name)(spark, SRC))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "MapInPandas" not in plan


def test_row_rules_scan_each_table_once(spark):
    plan = _formatted(jobs.dq_completeness(spark, SRC))
    scans = [line for line in plan.splitlines() if line.startswith("(") and "Scan parquet" in line]
    assert len(scans) == 7


def test_ids_are_shuffled_as_bytes(spark):
    """Half of what their text takes."""
    for name in ("customer_analysis", "monthly_sales", "category_sales", "payment_analysis", "dq_uniqueness",
                 "dq_referential"):
        assert "unhex(" in _plan(getattr(jobs, name)(spark, SRC)), name


def test_short_ids_are_as_distinct_as_their_texts(spark):
    number = "0001a4f05a98d93fffd4e404eb13ab52"
    texts = [None, "", "a", "x" * 15, "x" * 16, "x" * 15 + "\0", "x" * 17, number, number.upper(), number[:31] + "g",
             number[:30], number + "0", "\u00e9" * 8, "\u00e9" * 16, "a" * 16, "61" * 16]
    rows = spark.createDataFrame([(x,) for x in texts], "text string").select(
        "text", short_id("text").alias("id"), full_id(short_id("text")).alias("back")).collect()
    assert [r.back for r in rows] == texts
    assert len({bytes(r.id) for r in rows if r.id is not None}) == len(texts) - 1
    assert {r.text: len(r.id) for r in rows if r.id is not None}[number] == 16


def test_top_n_uses_bounded_heap(spark):
    for name in ("top_customers", "top_categories", "best_selling_products", "top_sellers"):
        plan = _plan(getattr(jobs, name)(spark, SRC))
        assert "TakeOrderedAndProject" in plan, name


def test_scan_reads_only_needed_columns_and_pushes_filters(spark):
    plan = _formatted(jobs.dq_delivered_without_date(spark, SRC))
    assert "ReadSchema: struct<order_status:string,order_delivered_customer_date:timestamp_ntz>" in plan
    plan = _formatted(jobs.monthly_sales(spark, SRC))
    assert "ReadSchema: struct<order_id:string,order_purchase_timestamp:timestamp_ntz>" in plan
    assert "PushedFilters: [IsNotNull(order_id)]" in plan or "ReadSchema: struct<order_id:string,price" in plan


def test_distinct_counts_do_not_expand_rows(spark):
    for name in ("customer_analysis", "monthly_sales", "order_kpis"):
        assert "Expand" not in _plan(getattr(jobs, name)(spark, SRC)), name


@pytest.mark.parametrize("name", ["order_kpis", "data_quality_summary", "kpi_reconciliation", "report_gate",
                                  "report_cross_checks", "row_count_audit", "volume_reconciliation",
                                  "payment_gap", "order_status_share", "approx_top_products"])
def test_no_cartesian_or_nested_loop_joins(spark, name):
    plan = _plan(getattr(jobs, name)(spark, SRC))
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan


def test_product_lookup_is_reduced_before_it_is_shuffled(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = jobs.best_selling_products(spark, SRC)
        found.collect()
        plan = _plan(found).split("== Initial Plan ==")[0]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "LeftSemi, BuildRight" in plan
    assert "ReusedExchange" in plan  # the items are read and added up once


def test_referential_rules_read_keys_once_and_join_nothing(spark):
    plan = jobs.dq_referential(spark, data_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan
