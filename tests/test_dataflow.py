"""The layered dataflow: staging audit, idempotent reruns, gate, export, validation, snapshots."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from shopmarts.operators.reconcile import CheckFailed
from shopmarts.plans import dataflow as DF
from shopmarts.sources.schemas import DEFAULT_FILES
from shopmarts.sources.warehouse import Warehouse
from tests.builders import tidy_export, write_export
from tests.compare import spark_rows
from tests.conftest import data_dir


def _wh(spark):
    return Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))


def test_staging_load_audits_and_reruns_identically(spark):
    wh = _wh(spark)
    src = data_dir("odd")
    audit = {r["table_name"]: r for r in DF.staging_load(spark, src, wh).collect()}
    assert all(r["status"] == "OK" for r in audit.values())
    assert audit["shop_orders"]["source_rows"] == spark.read.parquet(f"{src}/shop_orders.parquet").count()
    before = sorted(spark_rows(wh.read("staging", "customers")))
    DF.staging_load(spark, src, wh)
    assert sorted(spark_rows(wh.read("staging", "customers"))) == before
    # zip prefixes stay text with leading zeros
    assert dict(wh.read("staging", "customers").dtypes)["customer_zip_code_prefix"] == "string"


def test_missing_input_is_reported_and_skipped(spark):
    src = write_export(spark, {}, skip=("sellers",))
    audit = {r["table_name"]: r["status"] for r in DF.staging_load(spark, src, _wh(spark)).collect()}
    assert audit["sellers"] == "MISSING"
    assert sum(1 for s in audit.values() if s == "OK") == 7
    wh = _wh(spark)
    with pytest.raises(FileNotFoundError):
        DF.staging_load(spark, src, wh, on_missing="raise")
    assert not os.path.exists(wh.path("staging", "customers"))


def test_scoring_run_is_union_of_rule_families_and_replaced(spark):
    from shopmarts import jobs
    src = data_dir("sf0.01")
    wh = _wh(spark)
    DF.staging_load(spark, src, wh)
    first = DF.quality_scoring_run(wh, detected_at=dt.datetime(2024, 1, 1)).drop("detected_at").collect()
    second = DF.quality_scoring_run(wh, detected_at=dt.datetime(2024, 1, 2))
    assert second.count() == 69
    assert {r["detected_at"] for r in second.collect()} == {dt.datetime(2024, 1, 2)}
    assert sorted(map(tuple, first)) == sorted(spark_rows(second.drop("detected_at")))
    union = None
    for f in (jobs.dq_completeness, jobs.dq_uniqueness, jobs.dq_referential, jobs.dq_validity,
              jobs.dq_chronology):
        union = f(spark, src) if union is None else union.unionByName(f(spark, src))
    assert sorted(spark_rows(second.drop("detected_at"))) == sorted(spark_rows(union))


def test_gate_failure_stops_export_and_writes_nothing(spark):
    wh = _wh(spark)
    DF.staging_load(spark, data_dir("sf0.01"), wh)
    DF.clean_layer_build(wh)
    DF.analytics_publish(wh)
    with pytest.raises(CheckFailed):
        DF.report_export(wh)
    assert not os.path.exists(wh.path("report", "executive_summary"))


def _expected(spark, wh):
    from shopmarts.plans import reconciliation as RC
    m = RC.baseline_metrics(DF.published_views(wh)["order_kpis"], DF.clean_tables(wh)["order_payments"],
                            DF.published_views(wh)["data_quality_summary"],
                            wh.read("quality", "invalid_records")).collect()[0]
    return spark.createDataFrame([(k, float(m[k] or 0)) for k, _ in RC.BASELINE_METRICS],
                                 "metric string, expected double")


def test_full_refresh_end_to_end_and_rerun(spark):
    src = tidy_export(spark)
    wh, hist = _wh(spark), tempfile.mkdtemp(prefix="hist-")
    DF.staging_load(spark, src, wh)
    DF.clean_layer_build(wh)
    DF.analytics_publish(wh)
    expected = _expected(spark, wh)
    at = dt.datetime(2024, 5, 1, 12, 0, 0)
    first = {(r["layer"], r["name"]): r["rows"] for r in
             DF.full_refresh(spark, src, wh, expected, at, hist).collect()}
    assert first[("staging", "shop_orders")] == 12
    assert first[("report", "executive_summary")] == 8
    manifest = {r["section"]: r["rows"] for r in wh.read("report", "_manifest").collect()}
    assert len(manifest) == 9 and manifest["Top Customers"] == 5
    second = {(r["layer"], r["name"]): r["rows"] for r in
              DF.full_refresh(spark, src, wh, expected, at, hist).collect()}
    assert first == second
    history = DF.snapshot_history(spark, hist)
    labels = sorted({r["snapshot"] for r in history.collect()})
    assert labels == ["20240501_120000", "20240501_120000_1"]
    assert history.count() == 18


def test_baseline_miss_fails_after_all_metrics(spark):
    src = tidy_export(spark)
    wh = _wh(spark)
    DF.staging_load(spark, src, wh)
    DF.clean_layer_build(wh)
    DF.analytics_publish(wh)
    from pyspark.sql import functions as F
    exp = _expected(spark, wh)
    expected = exp.withColumn("expected", F.when(F.col("metric") == "total_orders", F.col("expected") + 1)
                              .otherwise(F.col("expected")))
    with pytest.raises(DF.BaselineFailed) as err:
        DF.baseline_validation(wh, expected)
    assert len(err.value.rows) == 14
    assert [r["metric"] for r in err.value.rows if not r["passed"]] == ["total_orders"]


def test_full_refresh_stops_at_gate_without_snapshot(spark):
    wh, hist = _wh(spark), tempfile.mkdtemp(prefix="hist-")
    expected = spark.createDataFrame([], "metric string, expected double")
    with pytest.raises(CheckFailed):
        DF.full_refresh(spark, data_dir("sf0.01"), wh, expected, dt.datetime(2024, 1, 1), hist)
    assert wh.exists("analytics", "monthly_sales")
    assert not os.path.exists(f"{hist}/manifest")


def test_staging_load_from_csv_exports(spark):
    src = data_dir("odd")
    csv_dir = tempfile.mkdtemp(prefix="csv-export-")
    for stem in DEFAULT_FILES.values():
        (spark.read.parquet(f"{src}/{stem}.parquet").repartition(3).write.option("header", True)
         .option("escape", '"').option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
         .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
         .csv(f"{csv_dir}/{stem}.csv"))
    wh = _wh(spark)
    audit = {r["table_name"]: r["status"] for r in DF.staging_load(spark, csv_dir, wh, fmt="csv").collect()}
    assert set(audit.values()) == {"OK"}
    for stem in DEFAULT_FILES.values():
        staged = wh.read("staging", stem)
        original = spark.read.parquet(f"{src}/{stem}.parquet")
        assert staged.exceptAll(original).count() == 0 and original.exceptAll(staged).count() == 0, stem


def test_report_sections_as_csv_files(spark):
    import glob
    src = tidy_export(spark)
    wh = _wh(spark)
    DF.staging_load(spark, src, wh)
    DF.clean_layer_build(wh)
    DF.analytics_publish(wh)
    out = tempfile.mkdtemp(prefix="report-csv-")
    manifest = {r["source"]: r["rows"] for r in DF.report_export(wh, csv_dir=out).collect()}
    for source, n in manifest.items():
        files = glob.glob(f"{out}/{source}/*.csv")
        assert len(files) == 1
        with open(files[0], encoding="utf-8") as f:
            assert len(f.read().strip().splitlines()) == n + 1


def test_headline_kpis_count_the_people_of_the_stored_customer_view(spark):
    from shopmarts.plans import kpis as K
    src = data_dir("odd")
    raw = {t: spark.read.parquet(f"{src}/{stem}.parquet") for t, stem in DEFAULT_FILES.items()}
    tables = [raw[t] for t in ("orders", "customers", "order_items", "order_reviews")]
    people = K.customer_analysis(raw["customers"], raw["orders"], raw["order_items"])
    assert K.order_kpis(*tables, people).collect() == K.order_kpis(*tables).collect()
