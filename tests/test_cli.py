"""The command-line entry point."""

from __future__ import annotations

import tempfile

import pytest

from shopmarts.__main__ import available_jobs, main
from tests.conftest import data_dir


def test_lists_jobs_runnable_from_a_folder(capsys):
    assert main(["list"]) == 0
    listed = capsys.readouterr().out.split()
    assert "monthly_sales" in listed and "dq_completeness" in listed
    assert {"baseline_validation", "full_refresh"} <= set(available_jobs())


def test_jobs_with_expectations_ask_for_them(spark):
    with pytest.raises(SystemExit):
        main(["baseline_validation", "unused"])


def test_runs_a_job_and_writes_the_result(spark):
    out = tempfile.mkdtemp(prefix="cli-") + "/status"
    assert main(["order_status_share", data_dir("sf0.01"), "--out", out]) == 0
    rows = spark.read.parquet(out).collect()
    assert abs(sum(r["percentage_of_orders"] for r in rows) - 100.0) < 1e-9
