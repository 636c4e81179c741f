"""Layered table storage: staging, quality, clean, analytics and report.

Each table is a Parquet dataset at ``<root>/<layer>/<name>``. Writes replace
the table in full (Spark's commit protocol makes a retried task or a rerun
leave the same files), and every write returns the table as read back from
storage, so later steps and counts see exactly what was stored. Files are
compressed with zstd, which stores id columns in about two thirds of the space
that Spark's default takes.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

LAYERS = ("staging", "quality", "clean", "analytics", "report")


class Warehouse:
    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fmt = fmt

    def path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def write(self, df: DataFrame, layer: str, name: str, mode: str = "overwrite",
              partition_by: list[str] | None = None) -> DataFrame:
        """Replace (or, with ``mode``, add to) a table and return it read back."""
        w = df.write.mode(mode).format(self.fmt).option("compression", "zstd")
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.save(self.path(layer, name))
        return self.read(layer, name)

    def write_all(self, frames: Mapping[str, DataFrame], layer: str, concurrency: int = 4,
                  after: Callable[[str, DataFrame], object] | None = None) -> dict[str, object]:
        """Replace several independent tables of a layer, running up to
        ``concurrency`` write jobs at once so small tables do not leave the
        cluster idle. ``after(name, stored)`` runs for each stored table (for
        example a count) and its result is returned per name."""
        def one(item):
            name, df = item
            stored = self.write(df, layer, name)
            return name, (after(name, stored) if after else stored)
        with ThreadPoolExecutor(max_workers=max(1, concurrency)) as pool:
            return dict(pool.map(one, frames.items()))

    def read(self, layer: str, name: str) -> DataFrame:
        return self.spark.read.format(self.fmt).load(self.path(layer, name))

    def exists(self, layer: str, name: str) -> bool:
        return path_exists(self.spark, self.path(layer, name))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a path names a folder, on whatever file system."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(files.exists(where) and files.getFileStatus(where).isDirectory())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whatever file system the path names."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))
