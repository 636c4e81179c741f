"""Monthly sales kept current while orders and items arrive as two streams.

Each micro-batch of each stream is reduced to order-grain partials and
written under its batch id (a replayed batch replaces its own partials, so
the result is exactly-once):

* orders: rows per (order id, purchase month);
* items: price and freight sums per order id.

No watermark drops anything: an item that arrives before, or long after, its
order is still matched when the partials are merged. The monthly figures are
a merge of the partials, which are far smaller than the raw streams; summing
partial sums is exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmarts.functions.columns import month_start, ratio
from shopmarts.plans.clean import clean_order_items
from shopmarts.streaming import partials as P
from shopmarts.streaming.sources import read_stream, run_until_caught_up


def order_partials(batch: DataFrame) -> DataFrame:
    return (batch.groupBy("order_id", month_start("order_purchase_timestamp").alias("order_month"))
            .agg(F.count("*").alias("rows")))


def item_partials(batch: DataFrame) -> DataFrame:
    ci = clean_order_items(batch)
    return ci.groupBy("order_id").agg(F.sum("price").alias("p"), F.sum("freight_value").alias("f"))


def start_partials(spark: SparkSession, orders_folder: str, items_folder: str, state_dir: str,
                   orders_glob: str | None = None, items_glob: str | None = None,
                   max_files_per_trigger: int | None = None) -> list:
    """Start both streams (``availableNow``); returns the two queries."""
    queries = []
    for table, folder, glob, reduce, name in (
            ("orders", orders_folder, orders_glob, order_partials, "orders"),
            ("order_items", items_folder, items_glob, item_partials, "items")):
        stream = read_stream(spark, folder, table, glob, max_files_per_trigger)
        queries.append(stream.writeStream
                       .foreachBatch(P.batch_writer(f"{state_dir}/{name}", reduce))
                       .option("checkpointLocation", f"{state_dir}/_checkpoints/{name}")
                       .trigger(availableNow=True).start())
    return queries


def _reduce(name: str, df: DataFrame) -> DataFrame:
    """Merge partials of one stream: sums of sums are exact (null only if all null)."""
    if name == "orders":
        return df.groupBy("order_id", "order_month").agg(F.sum("rows").alias("rows"))
    return df.groupBy("order_id").agg(F.sum("p").alias("p"), F.sum("f").alias("f"))


def _merged(spark: SparkSession, state_dir: str, name: str) -> DataFrame:
    return P.merged(spark, f"{state_dir}/{name}", f"{state_dir}/compacted/{name}")


def compact_partials(spark: SparkSession, state_dir: str) -> dict[str, int]:
    """Fold every committed batch's partials into one merged snapshot per stream
    (see :mod:`shopmarts.streaming.partials`); returns the batch id each stream
    was compacted up to, for streams with something new."""
    done = {}
    for name in ("orders", "items"):
        upto = P.compact(spark, f"{state_dir}/{name}", f"{state_dir}/compacted/{name}",
                         lambda df, n=name: _reduce(n, df))
        if upto is not None:
            done[name] = upto
    return done


def monthly_from_partials(spark: SparkSession, state_dir: str) -> DataFrame:
    """Monthly sales merged from everything both streams have committed so far."""
    orders = _reduce("orders", _merged(spark, state_dir, "orders"))
    items = _reduce("items", _merged(spark, state_dir, "items"))
    j = orders.join(items, "order_id", "left")
    n = F.col("rows").cast("decimal(20,0)")
    both = F.when(F.col("p").isNotNull() & F.col("f").isNotNull(), (F.col("p") + F.col("f")) * n)
    return (j.groupBy("order_month")
            .agg(F.count("order_id").alias("total_orders"),
                 F.sum(F.col("p") * n).cast("decimal(28,2)").alias("gmv"),
                 F.sum(F.col("f") * n).cast("decimal(28,2)").alias("total_freight"),
                 F.sum(both).cast("decimal(28,2)").alias("merchandise_plus_freight"))
            .withColumn("aov", ratio("gmv", "total_orders"))
            .orderBy(F.col("order_month").asc_nulls_last()))


def streaming_monthly_sales(spark: SparkSession, orders_folder: str, items_folder: str, state_dir: str,
                            orders_glob: str | None = None, items_glob: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Catch both streams up, then return the merged monthly sales."""
    for q in start_partials(spark, orders_folder, items_folder, state_dir, orders_glob, items_glob,
                            max_files_per_trigger):
        run_until_caught_up(q)
    return monthly_from_partials(spark, state_dir)


def _reference_sql() -> str:
    from shopmarts.plans.kpis import MONTHLY_SALES_SQL
    return MONTHLY_SALES_SQL


STREAMING_MONTHLY_SALES_SQL = _reference_sql()
