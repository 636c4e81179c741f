"""Best-fit packing of documents into fixed-length sequences, with certified bin counts.

Pieces are packed group by group with best-fit decreasing. Dual-feasible functions give a
lower bound on the sequences a group needs. A group that meets its bound keeps its
sequences; a group with a gap gives up its emptiest ones, whose pieces are exchanged
between groups and packed again. The last sequence of each group, which is rarely full,
takes part in the exchange too.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmarts.llm.store import keep
from shopmarts.llm.tokens import encoder
from shopmarts.llm.wordhash import slices

GROUP_PIECES = 50_000
ROUNDS = 4


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32`` of each document's pieces of at most ``capacity`` ids.

    A document is its whole text's ids and the end id; only longer ones are cut. A null or
    empty text is the end id alone.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode
        for batch in batches:
            for a, b in slices(batch.column(1)):
                ids, at = encode(batch.column(1)[a:b])
                ids = np.insert(ids, at[1:], end_id).astype("<u4")
                at = at + np.arange(len(at))
                sizes = np.diff(at)
                pieces = -(-sizes // capacity)
                owner = np.repeat(np.arange(b - a), pieces)
                piece = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                start = piece * capacity
                length = np.minimum(capacity, sizes[owner] - start)
                first = at[owner] + start
                view = memoryview(ids).cast("B")
                crc = [zlib.crc32(view[4 * x:4 * y]) for x, y in zip(first.tolist(), (first + length).tolist())]
                yield pa.record_batch([
                    batch.column(0)[a:b].take(pa.array(owner)), pa.array(piece, pa.int32()), pa.array(start),
                    pa.array(length), pa.array(crc, pa.int64())], ["doc_id", "piece", "start", "length", "ids_crc32"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(
        run, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long")


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """The fewest sequences that pieces of these lengths can need, by dual-feasible functions.

    One family counts a piece that leaves less than e as a full sequence and drops those
    shorter than e; the other rounds the share of a sequence to multiples of 1 / k.
    """
    counts = np.bincount(lengths, minlength=capacity + 1)
    number, volume = np.cumsum(counts), np.cumsum(counts * np.arange(capacity + 1))
    e = np.arange(1, capacity // 2 + 1)
    full = (number[-1] - number[capacity - e]) * capacity
    between = volume[capacity - e] - volume[e - 1]
    best = max(volume[-1], int(np.max(full + between, initial=0)))
    bounds = [-(-best // capacity)]
    for k in range(1, 21):
        x = np.arange(capacity + 1) * (k + 1)
        share = np.where(x % capacity == 0, x * k // capacity, (x // capacity) * (k + 1))
        bounds.append(-(-int(np.sum(counts * share)) // (k * (k + 1))))
    return int(max(bounds))


def best_fit(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """The sequence of each piece; the lengths must be in descending order."""
    open_by_room: dict[int, list[int]] = {}
    rooms, sequences = 0, 0  # rooms: bit r is set if a sequence has room for exactly r more
    out = np.empty(len(lengths), np.int64)
    for k, length in enumerate(lengths.tolist()):
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            at = open_by_room[room].pop()
            if not open_by_room[room]:
                rooms ^= 1 << room
        else:
            room, at = capacity, sequences
            sequences += 1
        out[k] = at
        if room > length:
            open_by_room.setdefault(room - length, []).append(at)
            rooms |= 1 << (room - length)
    return out


def _packer(turn: int, last: bool, capacity: int):
    """Packs one group of pieces and marks the sequences that the group keeps."""
    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop(columns="packing_group").sort_values(
            ["length", "doc_id", "piece"], ascending=[False, True, True], ignore_index=True)
        lengths = rows["length"].to_numpy(np.int64)
        sequence = best_fit(lengths, capacity)
        fill = np.bincount(sequence, lengths).astype(np.int64)
        order = np.argsort(sequence, kind="stable")
        before = np.cumsum(lengths[order]) - lengths[order]
        offset = np.empty(len(rows), np.int64)
        offset[order] = before - (np.cumsum(fill) - fill)[sequence[order]]
        given_up = np.zeros(len(fill), dtype=bool)
        if not last:
            gap = len(fill) - lower_bound(lengths, capacity)
            emptiest = np.argsort(fill, kind="stable")[:8 * gap + 1]
            given_up[emptiest[fill[emptiest] < capacity]] = True
        return rows.assign(sequence_id=(turn << 58) + (int(key[0]) << 30) + sequence, offset=offset,
                           packing_settled=~given_up[sequence])

    return run


def pack(spark: SparkSession, pieces: DataFrame, capacity: int, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with ``doc_id, piece, length``.

    Every row is placed, in sequences of at most ``capacity`` without gaps; lengths must lie
    between 1 and ``capacity``. Other columns pass through. An empty table stays empty.
    """
    schema = ", ".join(f"`{x.name}` {x.dataType.simpleString()}" for x in pieces.schema)
    left, settled = pieces, []
    for turn in range(ROUNDS):
        count = left.count()
        if turn and not count:
            break
        groups = max(1, -(-count // group_pieces))
        last = turn == ROUNDS - 1 or (turn > 0 and groups == 1)

        placed = keep(spark, left.withColumn(
            "packing_group", F.pmod(F.xxhash64("doc_id", "piece", F.lit(turn)), F.lit(groups)),
        ).groupBy("packing_group").applyInPandas(
            _packer(turn, last, capacity), f"{schema}, sequence_id long, offset long, packing_settled boolean"), f"packed_{turn}")
        settled.append(placed.where("packing_settled").drop("packing_settled"))
        left = placed.where("NOT packing_settled").select(*pieces.columns)
    out = settled[0]
    for more in settled[1:]:
        out = out.unionByName(more)
    return out
