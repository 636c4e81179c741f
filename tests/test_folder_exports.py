"""Streaming jobs read an export that is a folder of several files."""

from __future__ import annotations

import pytest

from shopmarts import jobs
from shopmarts.sources.schemas import DEFAULT_FILES
from shopmarts.sources.tables import RawTables
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("folders"))
    for table, frame in RawTables(spark, data_dir("sf0.001")).as_dict().items():
        frame.repartition(3).write.parquet(f"{out}/{DEFAULT_FILES[table]}.parquet")
    return out


@pytest.mark.parametrize("job", [
    "streaming_order_ingest", "streaming_monthly_sales", "streaming_order_quality", "streaming_key_uniqueness"])
def test_same_result_as_from_single_files(spark, folders, job):
    single = getattr(jobs, job)(spark, data_dir("sf0.001")).collect()
    several = getattr(jobs, job)(spark, folders).collect()
    assert sorted(map(str, several)) == sorted(map(str, single))
    assert single
