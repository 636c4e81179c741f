"""Referential rule scores kept current while child and parent rows arrive as streams.

Every row is reduced to the keys it brings: as a child it waits for its parent, as a parent
it clears all children with its key, whenever they came. What is stored per key is how many
children it has and whether a parent was seen, so a late parent needs no watermark and
no earlier row is read again.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmarts.operators import rules as R
from shopmarts.plans.catalog import DQ_REFERENTIAL_SQL, referential_rules
from shopmarts.streaming import partials as P
from shopmarts.streaming.sources import read_stream, run_until_caught_up


def rule_keys(table: str, rows: DataFrame, rules: list[R.ForeignKeyRule]) -> DataFrame | None:
    """Per row and rule that the table takes part in: ``rule_id, key, children, parent``."""
    parts = [F.struct(F.lit(r.rule_id).alias("rule_id"), F.col(r.column).alias("key"), F.lit(1).cast("long").alias("children"),
                      F.lit(False).alias("parent")) for r in rules if r.child == table]
    parts += [F.struct(F.lit(r.rule_id).alias("rule_id"), F.col(r.parent_column).alias("key"), F.lit(0).cast("long").alias("children"),
                       F.col(r.parent_column).isNotNull().alias("parent")) for r in rules if r.parent == table]
    return rows.select(F.explode(F.array(*parts)).alias("k")).select("k.*") if parts else None


def _per_key(rows: DataFrame) -> DataFrame:
    return rows.groupBy("rule_id", "key").agg(F.sum("children").alias("children"), F.max("parent").alias("parent"))


def compact_referential_keys(spark: SparkSession, state_dir: str) -> int | None:
    """Fold the stored keys of all batches into one snapshot (nothing is deleted)."""
    return P.compact(spark, f"{state_dir}/keys", f"{state_dir}/compacted/keys", _per_key)


def streaming_referential_quality(spark: SparkSession, tables: Mapping[str, tuple[str, str | None]], state_dir: str,
                                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Catch all streams up and return the referential rule scores over everything seen.

    ``tables`` maps table names to the folder to stream and the file name to look for in
    it, if only one counts. Progress is saved in ``state_dir``: the next call goes on from
    there, and a batch that is repeated after a failure replaces its own keys.
    """
    rules = referential_rules()
    arriving = None
    for table in sorted({t for r in rules for t in (r.child, r.parent)}):
        folder, name = tables[table]
        keys = rule_keys(table, read_stream(spark, folder, table, name, max_files_per_trigger), rules)
        arriving = keys if arriving is None else arriving.unionByName(keys)
    query = arriving.writeStream.foreachBatch(P.batch_writer(f"{state_dir}/keys", _per_key)).option(
        "checkpointLocation", f"{state_dir}/_checkpoints/keys").trigger(availableNow=True).start()
    run_until_caught_up(query)

    listed = spark.createDataFrame([(r.rule_id, r.table, r.column_name, r.dimension, r.severity) for r in rules],
                                   "rule_id string, table_name string, column_name string, quality_dimension string, severity string")
    if not P.committed(spark, f"{state_dir}/keys", "batch_id"):
        return R.finalize(listed.selectExpr("*", "0L AS total_records", "0L AS failed_records"))
    counts = _per_key(P.merged(spark, f"{state_dir}/keys", f"{state_dir}/compacted/keys")).groupBy("rule_id").agg(
        F.sum("children").alias("total"), F.sum(F.when(~F.col("parent"), F.col("children"))).alias("failed"))
    return R.finalize(listed.join(counts, "rule_id", "left").selectExpr(
        *listed.columns, "coalesce(total, 0L) AS total_records", "coalesce(failed, 0L) AS failed_records"))


STREAMING_REFERENTIAL_QUALITY_SQL = DQ_REFERENTIAL_SQL
