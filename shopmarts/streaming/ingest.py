"""Continuous ingestion of order rows into the staging table.

The file sink commits each micro-batch atomically in its metadata log and the
checkpoint records which input files each batch took, so a stopped job
restarts where it left off: every input row lands exactly once, repeats in
the input stay repeats, late rows are simply rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopmarts.streaming.sources import read_stream, run_until_caught_up


def ingest_orders(spark: SparkSession, folder: str, table_path: str, checkpoint: str,
                  file_glob: str | None = None, max_files_per_trigger: int | None = None):
    """Start appending streamed order rows to ``table_path``; returns the query.

    Uses an ``availableNow`` trigger: everything present is processed (in
    batches of ``max_files_per_trigger`` files) and the query stops; start it
    again, with the same checkpoint, to pick up files that arrived since.
    """
    stream = read_stream(spark, folder, "orders", file_glob, max_files_per_trigger)
    return (stream.writeStream.format("parquet").outputMode("append")
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start(table_path))


def ingest_orders_until_caught_up(spark: SparkSession, folder: str, table_path: str, checkpoint: str,
                                  file_glob: str | None = None,
                                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Run one catch-up pass of the ingestion and return the staging table as committed."""
    run_until_caught_up(ingest_orders(spark, folder, table_path, checkpoint, file_glob,
                                      max_files_per_trigger))
    return spark.read.parquet(table_path)


STREAMING_ORDER_INGEST_SQL = "SELECT * FROM shop_orders"
