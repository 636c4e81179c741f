"""Streaming reads of raw exports: a folder of files under a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopmarts.sources.schemas import RAW_SCHEMAS


def read_stream(spark: SparkSession, folder: str, table: str, file_glob: str | None = None,
                max_files_per_trigger: int | None = None, fmt: str = "parquet") -> DataFrame:
    """Stream the files of ``folder`` (optionally only those matching ``file_glob``)
    as rows of a raw table. New files are picked up as they arrive; the schema is
    declared, never inferred, so every micro-batch has the same columns."""
    reader = spark.readStream.schema(RAW_SCHEMAS[table]).format(fmt)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder)


def run_until_caught_up(query) -> None:
    """Wait for a query started with an ``availableNow`` trigger and surface its error."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise err
