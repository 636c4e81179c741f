"""Binary token files: frequency-ranked ids in a byte-aligned variable-length code.

Frequent ids get small ranks, and a rank takes as many bytes as it needs. Two bits per
rank in a separate control stream say how many, so that numpy decodes whole files with
one table lookup. The files are Parquet: one row per document, in id order, with its
control bytes and its data bytes; any store Spark can write to will do.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopmarts.llm.store import keep
from shopmarts.llm.tokens import encoder
from shopmarts.llm.wordhash import slices

# How many bytes the four values behind each control byte take.
WIDTHS = ((np.arange(256)[:, None] >> np.array([0, 2, 4, 6])) & 3) + 1


def encode_ranks(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """Control and data bytes of a sequence of unsigned 32-bit values."""
    values = np.ascontiguousarray(ranks, dtype="<u4")
    extra = (values > 0xFF).astype(np.uint8) + (values > 0xFFFF) + (values > 0xFFFFFF)
    codes = np.zeros(-(-len(values) // 4) * 4, np.uint8)
    codes[:len(values)] = extra
    codes = codes.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)
    used = np.arange(4) <= extra[:, None]
    return codes.sum(axis=1, dtype=np.uint8).tobytes(), values.view(np.uint8).reshape(-1, 4)[used].tobytes()


def decode_ranks(control: bytes, data: bytes, n: int) -> np.ndarray:
    """The ``n`` values that ``encode_ranks`` wrote."""
    widths = WIDTHS[np.frombuffer(control, np.uint8)].reshape(-1)[:n]
    out = np.zeros((n, 4), np.uint8)
    out[np.arange(4) < widths[:, None]] = np.frombuffer(data, np.uint8)
    return out.view("<u4").reshape(-1)


def _tokenised(docs: DataFrame, tokenizer: str, end_id: int, id_type: str) -> DataFrame:
    """doc_id, number of ids of the whole text with the end id, and the ids, compressed for their way through the cluster."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode
        for batch in batches:
            for a, b in slices(batch.column(1)):
                ids, at = encode(batch.column(1)[a:b])
                ids = np.insert(ids, at[1:], end_id).astype(id_type)
                at = (at + np.arange(len(at))).tolist()
                packed = [pa.compress(ids[x:y].tobytes(), "zstd", asbytes=True) for x, y in zip(at, at[1:])]
                yield pa.record_batch([batch.column(0)[a:b], pa.array(np.diff(at)), pa.array(packed, pa.binary())],
                                      ["doc_id", "n_tokens", "ids"])

    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(
        run, f"doc_id {_type(docs)}, n_tokens long, ids binary")


def _id_type(tokenizer: str, end_id: int) -> str:
    """The narrowest unsigned type that holds all ids."""
    return "<u2" if max(encoder(tokenizer).tokenizer.get_vocab_size() - 1, end_id) < 1 << 16 else "<u4"


def _unpacked(packed: pa.Scalar, n: int, kind: str) -> np.ndarray:
    return np.frombuffer(pa.decompress(packed.as_buffer(), n * np.dtype(kind).itemsize, "zstd"), kind)


def _type(docs: DataFrame) -> str:
    return docs.schema["doc_id"].dataType.simpleString()


def _id_counts(tokenised: DataFrame, id_type: str) -> DataFrame:
    """How often each id occurs; a task sends one row per distinct id."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for n, ids in zip(batch.column(0).to_pylist(), batch.column(1)):
                found = np.bincount(_unpacked(ids, n, id_type))
                if len(found) > len(total):
                    total = np.concatenate((total, np.zeros(len(found) - len(total), np.int64)))
                total[:len(found)] += found
        ids = np.flatnonzero(total)
        yield pa.record_batch([pa.array(ids), pa.array(total[ids])], ["id", "n"])

    return tokenised.select("n_tokens", "ids").mapInArrow(run, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))


def write_token_files(spark: SparkSession, docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Encode every whole text and write token files in ascending ``doc_id`` order to ``path``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A null or empty text
    has the end id alone. Rows without an id come first; rows that repeat an id follow each
    other. An empty table writes no rows. ``path/ids`` lists each rank's id.
    """
    id_type = _id_type(tokenizer, end_id)
    tokenised = keep(spark, _tokenised(docs, tokenizer, end_id, id_type), "tokenised")
    # At most one row per id of the tokenizer's vocabulary reaches the driver.
    ranked = [x.id for x in _id_counts(tokenised, id_type).orderBy(F.desc("n"), "id").collect()]
    spark.createDataFrame([(k, i) for k, i in enumerate(ranked)], "rank int, id long").coalesce(1).write.parquet(
        f"{path}/ids")
    ranks = np.zeros(max(ranked, default=0) + 1, np.uint32)
    ranks[ranked] = np.arange(len(ranked))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            coded, starts = [], []
            for n, ids in zip(batch.column(1).to_pylist(), batch.column(2)):
                coded.append(encode_ranks(ranks[_unpacked(ids, n, id_type)]))
                starts.append(before)
                before += n
            yield pa.record_batch([
                batch.column(0), pa.array([shard] * len(batch), pa.int32()), pa.array(starts, pa.int64()),
                batch.column(1), pa.array([x for x, _ in coded], pa.binary()),
                pa.array([x for _, x in coded], pa.binary()),
            ], ["doc_id", "shard", "shard_start", "n_tokens", "control", "data"])

    tokenised.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(
        run, f"doc_id {_type(docs)}, shard int, shard_start long, n_tokens long, control binary, data binary",
    ).write.option("compression", "zstd").parquet(f"{path}/tokens")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` of every document in the files.

    ``start`` counts the ids of all documents before it; ``ids`` are little-endian unsigned
    32-bit integers.
    """
    ranked = np.array([x.id for x in spark.read.parquet(f"{path}/ids").orderBy("rank").collect()], "<u4")
    tokens = spark.read.parquet(f"{path}/tokens")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            control, data, sizes = (batch.column(k) for k in (4, 5, 3))
            ids = [ranked[decode_ranks(c.as_buffer(), d.as_buffer(), n)].tobytes()
                   for c, d, n in zip(control, data, sizes.to_pylist())]
            yield pa.record_batch([*batch.columns[:4], pa.array(ids, pa.binary())],
                                  ["doc_id", "shard", "shard_start", "n_tokens", "ids"])

    decoded = tokens.select("doc_id", "shard", "shard_start", "n_tokens", "control", "data").mapInArrow(
        run, f"doc_id {_type(tokens)}, shard int, shard_start long, n_tokens long, ids binary")
    # One row per written file.
    totals = tokens.groupBy("shard").agg(F.sum("n_tokens").alias("total")).select(
        "shard", (F.sum("total").over(Window.orderBy("shard")) - F.col("total")).alias("before"))
    return decoded.join(F.broadcast(totals), "shard").select(
        "doc_id", (F.col("before") + F.col("shard_start")).alias("start"), "n_tokens", "ids")
