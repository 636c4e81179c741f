"""Shared fixtures: one local Spark session and DuckDB views over the raw tables."""

from __future__ import annotations

import os
import tempfile

import pytest

from shopmarts.session import build_session

RAW_FILES = ("shop_orders", "customers", "order_items", "order_payments", "order_reviews",
             "products", "sellers", "category_translation")


def data_dir(scale: str) -> str:
    """Folder of one data scale (sf0.001, sf0.01, sf0.1 or odd) under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="shopmarts-tests-")
    session = build_session("local[4]", "shopmarts-tests", shuffle_partitions=4,
                            extra={"spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
                                   "spark.sql.session.timeZone": "America/Sao_Paulo"})
    yield session
    session.stop()


def duck_for(source_dir: str):
    import duckdb
    con = duckdb.connect()
    for name in RAW_FILES:
        path = os.path.join(source_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con
