"""Per-batch partial results of a streaming job, and their compaction.

A ``foreachBatch`` sink writes each micro-batch's partial result under
``<batches>/batch_id=<n>`` (a replayed batch rewrites its own folder, so the
store is exactly-once). Partials are mergeable: a reducer folds any set of
them into one equivalent set. Compaction writes the fold of everything up to
batch ``n`` to ``<compacted>/upto=<n>`` and never overwrites or deletes;
readers take the newest compaction plus the batches after it, so reading
costs stay proportional to the merged state, not to the number of batches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Reducer = Callable[[DataFrame], DataFrame]


def committed(spark: SparkSession, folder: str, prefix: str) -> list[int]:
    """Numbers ``n`` of committed ``<prefix>=<n>`` sub-folders (with a _SUCCESS marker)."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    out = []
    for st in fs.listStatus(path):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith(prefix + "=") and fs.exists(
                jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            out.append(int(name.split("=", 1)[1]))
    return sorted(out)


def batch_writer(batches: str, reduce: Reducer):
    """A ``foreachBatch`` function storing the batch's partial under its batch id."""
    def write(batch: DataFrame, batch_id: int) -> None:
        reduce(batch).write.mode("overwrite").parquet(f"{batches}/batch_id={batch_id}")
    return write


def merged(spark: SparkSession, batches: str, compacted: str, upto: int | None = None) -> DataFrame:
    """Committed partials (up to batch ``upto`` if given): the newest compaction at
    or below that point plus the batches after it. Apply the reducer to fold them."""
    compactions = [c for c in committed(spark, compacted, "upto") if upto is None or c <= upto]
    rows = spark.read.parquet(batches)
    if upto is not None:
        rows = rows.filter(F.col("batch_id") <= upto)
    if not compactions:
        return rows.drop("batch_id")
    last = compactions[-1]
    base = spark.read.parquet(f"{compacted}/upto={last}")
    return base.unionByName(rows.filter(F.col("batch_id") > last).drop("batch_id"))


def compact(spark: SparkSession, batches: str, compacted: str, reduce: Reducer) -> int | None:
    """Fold every committed batch into ``<compacted>/upto=<last batch>``.

    Returns the batch id compacted up to, or None when there is nothing new.
    """
    done = committed(spark, batches, "batch_id")
    have = committed(spark, compacted, "upto")
    if not done or (have and have[-1] >= done[-1]):
        return None
    upto = done[-1]
    reduce(merged(spark, batches, compacted, upto)).write.mode("errorifexists").parquet(
        f"{compacted}/upto={upto}")
    return upto
