"""Quality rule scores kept current as order rows stream in.

* Order completeness and chronology rules are conditional counts, so they are
  a single global streaming aggregate (state: two counters per rule) whose
  complete result replaces the stored scores after every micro-batch.
* Key uniqueness needs per-key state: a streaming count per order id (map-side
  combined, so hot ids cost one row per task) whose updated values are logged
  per batch; the largest logged count of an id is its count. However far apart
  the repeats arrive, the id's state sees them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmarts.operators import rules as R
from shopmarts.plans import catalog as Q
from shopmarts.streaming import partials as P
from shopmarts.streaming.sources import read_stream, run_until_caught_up


def order_row_rules() -> list[R.RowRule]:
    return [r for r in Q.completeness_rules() if r.table == "orders"] + Q.chronology_rules()


def streaming_order_quality(spark: SparkSession, folder: str, state_dir: str,
                            file_glob: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Catch the order stream up and return the 11 order-table rule scores."""
    stream = read_stream(spark, folder, "orders", file_glob, max_files_per_trigger)
    counts = R.row_rule_counts(stream, order_row_rules())
    scores_path = f"{state_dir}/scores"

    def publish(batch: DataFrame, batch_id: int) -> None:
        R.finalize(batch).write.mode("overwrite").parquet(scores_path)

    q = (counts.writeStream.outputMode("complete").foreachBatch(publish)
         .option("checkpointLocation", f"{state_dir}/_checkpoints/scores")
         .trigger(availableNow=True).start())
    run_until_caught_up(q)
    return spark.read.parquet(scores_path)


def _latest_counts(df: DataFrame) -> DataFrame:
    """Counts only grow, so an id's count is its largest logged value."""
    return df.groupBy("order_id").agg(F.max("n").alias("n"))


def compact_key_counts(spark: SparkSession, state_dir: str) -> int | None:
    """Fold the logged key counters into one snapshot (nothing is deleted)."""
    return P.compact(spark, f"{state_dir}/counts", f"{state_dir}/compacted/counts", _latest_counts)


def streaming_key_uniqueness(spark: SparkSession, folder: str, state_dir: str,
                             file_glob: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Catch the order stream up and return the ``UNIQ-orders`` rule over everything seen.

    A streaming ``groupBy(order_id).count()`` keeps one counter per order id in
    the state store; Spark combines rows map-side before the state update, so
    a hot id costs one row per task. Each micro-batch's updated counters are
    logged under its batch id (a replay rewrites its own entry); counts only
    grow, so an id's count is the largest logged value.
    """
    stream = read_stream(spark, folder, "orders", file_glob, max_files_per_trigger).select("order_id")
    counts = stream.groupBy("order_id").agg(F.count("*").alias("n"))
    q = (counts.writeStream.outputMode("update")
         .foreachBatch(P.batch_writer(f"{state_dir}/counts", lambda b: b))
         .option("checkpointLocation", f"{state_dir}/_checkpoints/keys")
         .trigger(availableNow=True).start())
    run_until_caught_up(q)
    rule = R.UniqueKeyRule("orders", ("order_id",))
    latest = _latest_counts(P.merged(spark, f"{state_dir}/counts", f"{state_dir}/compacted/counts"))
    totals = latest.selectExpr("CAST(coalesce(sum(n), 0) AS BIGINT) AS total_records",
                               "count(CASE WHEN n > 1 THEN 1 END) AS failed_records")
    meta = [F.lit(rule.rule_id).alias("rule_id"), F.lit(rule.table).alias("table_name"),
            F.lit(rule.column_name).alias("column_name"),
            F.lit(rule.dimension).alias("quality_dimension"), F.lit(rule.severity).alias("severity")]
    return R.finalize(totals.select(*meta, "total_records", "failed_records"))


STREAMING_ORDER_QUALITY_SQL = (f"SELECT * FROM ({Q.DQ_COMPLETENESS_SQL}) WHERE table_name = 'orders' "
                               f"UNION ALL {Q.DQ_CHRONOLOGY_SQL}")
STREAMING_KEY_UNIQUENESS_SQL = f"SELECT * FROM ({Q.DQ_UNIQUENESS_SQL}) WHERE rule_id = 'UNIQ-orders'"
