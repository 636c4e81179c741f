"""Intermediate tables in the folder that all machines of the cluster share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopmarts.session import run_dir


def keep(spark: SparkSession, frame: DataFrame, purpose: str) -> DataFrame:
    """Write a table to the shared folder and read it back.

    Later steps then start from files instead of repeating the work before them, also
    after an executor is lost.
    """
    path = f"{run_dir(spark, 'llm')}/{purpose}"
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)
