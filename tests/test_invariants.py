"""Invariants: row order and partitioning never change results; checks pass on a
consistent export and catch the faults of an inconsistent one."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from shopmarts import jobs
from shopmarts.sources.schemas import DEFAULT_FILES
from tests.builders import tidy_export
from tests.compare import assert_same_rows, spark_rows
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def reshuffled(spark):
    """The odd tables rewritten in a different row order and file layout."""
    src = data_dir("odd")
    out = tempfile.mkdtemp(prefix="reshuffled-")
    for stem in DEFAULT_FILES.values():
        df = spark.read.parquet(f"{src}/{stem}.parquet")
        (df.withColumn("_o", F.xxhash64(*df.columns, F.lit(7))).repartition(5).sortWithinPartitions("_o")
         .drop("_o").write.parquet(f"{out}/{stem}.parquet"))
    return src, out


@pytest.mark.parametrize("name", ["monthly_sales", "customer_analysis", "dq_completeness", "dq_uniqueness",
                                  "dq_referential", "order_facts", "sales_by_customer_state",
                                  "affected_orders", "category_sales", "enforce_rules"])
def test_row_order_and_partitioning_do_not_change_results(spark, reshuffled, name):
    src, out = reshuffled
    assert_same_rows(getattr(jobs, name)(spark, out), spark_rows(getattr(jobs, name)(spark, src)))


def test_checks_pass_on_consistent_export(spark):
    src = tidy_export(spark)
    for name in ("kpi_reconciliation", "report_gate", "report_cross_checks"):
        failed = [r["check_name"] for r in getattr(jobs, name)(spark, src).collect() if not r["passed"]]
        assert failed == [], (name, failed)


def test_checks_catch_faults_of_given_tables(spark):
    src = data_dir("sf0.01")
    failed = {r["check_name"] for r in jobs.kpi_reconciliation(spark, src).collect() if not r["passed"]}
    # repeated order rows inflate monthly GMV; customers without orders differ from KPI customers
    assert "monthly_gmv" in failed
    gate = {r["check_name"]: r["passed"] for r in jobs.report_gate(spark, src).collect()}
    assert gate["monthly_gmv"] is False
