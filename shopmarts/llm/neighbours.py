"""Nearest neighbours of vectors by cosine, found in small-world graphs.

The vectors are dealt over shards at random. Each shard's task builds a graph of its
vectors, lets every query walk it, and scores what the walks met in double precision;
the shards' best rows are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopmarts.llm.small_world import SmallWorld, rows_of

SHARD_ROWS = 250_000
SMALL_SHARD_ROWS = 8192


def usable(vector: Column) -> Column:
    """Whether a vector is not null, holds only finite numbers and not only zeros."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def matrix(column: pa.Array) -> np.ndarray:
    """Vectors of equal length as the rows of a matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1) if len(column) else np.zeros((0, 0))


def units(vectors: np.ndarray) -> np.ndarray:
    """The vectors, in double precision, at length 1."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True).astype(np.float64)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


class Shard:
    """The graph of one shard's vectors and the ids that share each vector."""

    def __init__(self, table: pa.Table):
        self.vectors = matrix(table.column("vector"))
        ids = table.column("ids").combine_chunks()
        self.counts = pc.list_value_length(ids).to_numpy(zero_copy_only=False)
        self.first = np.concatenate(([0], np.cumsum(self.counts)))
        self.ids = ids.flatten().to_numpy(zero_copy_only=False)
        self.graph = SmallWorld(np.concatenate([units(self.vectors[i:i + 65536]).astype(np.float32)
                                                for i in range(0, len(self.vectors), 65536)]))

    def nearest(self, queries: np.ndarray, own: np.ndarray, k: int, keep: int):
        """Query position, id and cosine of the ``k`` nearest ids of each query but its own."""
        queries = units(queries)
        met = self.graph.search(queries, keep)
        query, column = np.nonzero(met >= 0)
        node = met[query, column]
        score = np.concatenate([rows_of(units(self.vectors[node[i:i + 65536]]), queries[query[i:i + 65536]])
                                for i in range(0, len(node), 65536)] or [np.zeros(0)])
        count = self.counts[node]
        spot = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + np.repeat(self.first[node], count)
        query, score, found = np.repeat(query, count), np.repeat(score, count), self.ids[spot]
        other = found != own[query]
        query, score, found = query[other], score[other], found[other]
        order = np.lexsort((found, -score, query))
        query, score, found = query[order], score[order], found[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        return query[rank < k], found[rank < k], score[rank < k]


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 5, keep: int = 128,
                       shard_rows: int = SHARD_ROWS) -> DataFrame:
    """The ``k`` vectors with about the largest cosine to each query, other than its own.

    Both tables need an integer ``vec_id`` and an array ``embedding``; other columns are
    ignored. Returns ``query_id, rank, vec_id, score``: nearest first, ties to the smaller
    id. ``score`` is the exact cosine in double precision. A walk holds on to ``keep``
    vectors: a larger number finds more of the true neighbours and takes longer. A shard
    holds about ``shard_rows`` vectors.

    Vectors that are null, zero or hold null or non-finite numbers take no part, nor do rows
    without an id. Vectors are compared with those of their own length. Equal vectors stand
    in a graph once, with the ids that can still be among the ``k``. Repeated rows count
    once; an id with several vectors is found by each, and each is a query of its own.
    Without other vectors a query has no rows; empty tables give an empty result.
    """
    spark = vectors.sparkSession
    total = vectors.count()
    cores = spark.sparkContext.defaultParallelism
    shards = max(-(-total // shard_rows), min(cores, -(-total // SMALL_SHARD_ROWS)), 1)

    def rows(table: DataFrame) -> DataFrame:
        return table.select(F.col("vec_id").cast("long"), F.col("embedding").alias("vector")).where(
            F.col("vec_id").isNotNull() & usable(F.col("vector"))).distinct()

    # Of a vector that many rows share, every task passes on its smallest ids only.
    same = Window.partitionBy("vector").orderBy("vec_id")
    distinct = rows(vectors).withColumn("nth", F.row_number().over(same)).where(F.col("nth") <= k + 1).groupBy(
        "vector").agg(F.collect_list("vec_id").alias("ids"))
    mixed = F.xxhash64("vector")
    placed = distinct.select(
        F.size("vector").alias("size"), F.pmod(mixed, F.lit(shards)).cast("int").alias("shard"), mixed.alias("place"),
        F.lit(False).alias("asks"), "ids", "vector")
    asked = rows(queries).select(
        F.size("vector").alias("size"), F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"),
        mixed.alias("place"), F.lit(True).alias("asks"), F.array("vec_id").alias("ids"), "vector")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, waiting, shard = None, [], None
        for batch in batches:
            keys = np.stack([batch.column(name).to_numpy(zero_copy_only=False).astype(np.int64)
                             for name in ("size", "shard", "asks")])
            edges = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(0)) + 1).tolist(), batch.num_rows]
            for start, end in zip(edges, edges[1:]):
                part = batch.slice(start, end - start)
                if key != tuple(keys[:2, start]):
                    key, waiting, shard = tuple(keys[:2, start]), [], None
                if not keys[2, start]:
                    waiting.append(part.select(["ids", "vector"]))
                    continue
                if waiting:
                    shard, waiting = Shard(pa.Table.from_batches(waiting)), []
                if shard is None:
                    continue
                own = part.column("ids").flatten().to_numpy()
                query, found, score = shard.nearest(matrix(part.column("vector")), own, k, keep)
                yield pa.record_batch([pa.array(own[query]), part.column("place").take(pa.array(query)),
                                       pa.array(found), pa.array(score)], ["query_id", "place", "vec_id", "score"])

    found = placed.union(asked).repartition(shards, "size", "shard").sortWithinPartitions(
        "size", "shard", "asks", "place").mapInArrow(run, "query_id long, place long, vec_id long, score double")
    order = Window.partitionBy("query_id", "place").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
