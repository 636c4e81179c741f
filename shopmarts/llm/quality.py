"""Quality scores by nearest-neighbour voting in a latent semantic space.

A text's terms are the byte trigrams it is written with, hashed into a fixed number of
buckets and weighted by their rarity, and one term for how often it repeats the last word.
The leading directions of a labelled sample span the latent space. Every document is
compared with all labelled vectors, a block at a time, and its nearest neighbours vote with
their labels, each weighted by its cosine similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmarts.llm.wordhash import per_text, slices, text_bytes, words

TRIGRAMS = 1024
# Shares of words equal to the word before them at which the next repetition term begins.
REPETITION = (0.03, 0.1, 0.3)
REPETITION_WEIGHT = 0.7
TERMS = TRIGRAMS + len(REPETITION) + 1
DIMENSIONS = 64
NEIGHBOURS = 15
# The labelled rows that are used at most: 10,000 rows of 2 KB pass through the driver, and
# 10,000 vectors of 64 numbers go to each executor, at any size of the corpus.
MOST_LABELLED = 10_000
_BLOCK = 1_000


@dataclass
class QualityModel:
    """The latent space, and the vectors and labels of the labelled documents."""

    rarity: np.ndarray
    directions: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    prior: float


def term_counts(column: pa.Array) -> np.ndarray:
    """A row per text with the number of its byte trigrams in each bucket, and a mark on one repetition term."""
    data, offsets = text_bytes(column)
    rows = len(offsets) - 1
    out = np.zeros(rows * TRIGRAMS, np.int64)
    step = 1 << 20
    for at in range(0, max(0, len(data) - 2), step):  # memory doesn't follow the length of a text
        part = data[at:at + step + 2].astype(np.uint32)
        term = ((part[:-2] << 16 | part[1:-1] << 8 | part[2:]) * np.uint32(2654435761)) >> np.uint32(22)
        place = np.arange(at, at + len(term))
        owner = np.repeat(np.arange(rows), np.diff(np.clip(offsets, at, at + len(term))))
        inside = place + 2 < offsets[owner + 1]
        first, last = owner[0], owner[-1] + 1
        out[first * TRIGRAMS:last * TRIGRAMS] += np.bincount(
            ((owner - first) * TRIGRAMS + term)[inside], minlength=(last - first) * TRIGRAMS)
    starts, _, hashes = words(data, offsets)
    bounds = per_text(starts, offsets)
    again = np.concatenate(([0], np.cumsum(np.concatenate(([False], hashes[1:] == hashes[:-1]))[:len(hashes)])))
    sizes = np.diff(bounds)
    share = (again[bounds[1:]] - again[np.minimum(bounds[:-1] + 1, bounds[1:])]) / np.maximum(sizes, 1)
    marks = (np.searchsorted(REPETITION, share, side="right")[:, None] == np.arange(TERMS - TRIGRAMS)) & (sizes > 0)[:, None]
    return np.concatenate((out.reshape(rows, TRIGRAMS), marks), axis=1)


def _unit(x: np.ndarray) -> np.ndarray:
    length = np.linalg.norm(x, axis=1, keepdims=True)
    return np.divide(x, length, out=np.zeros_like(x), where=length > 0)


def _weighted(counts: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    return _combined(np.log1p(counts).astype(np.float32), rarity)


def _combined(x: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    return np.concatenate((_unit(x[:, :TRIGRAMS] * rarity), REPETITION_WEIGHT * (x[:, TRIGRAMS:] > 0)), axis=1, dtype=np.float32)


def fit_quality(docs: DataFrame, labels: DataFrame, most_labelled: int = MOST_LABELLED) -> QualityModel:
    """Learn from the documents that ``labels`` (``doc_id, quality`` of 0 or 1) names.

    Of more than ``most_labelled`` rows, those with the smallest hash of their id are used.
    Null labels are ignored, and ids with contradicting labels count half. An id that many
    rows share gives one example, its first text in binary order. Without any labelled text
    the model knows only the neutral score 0.5.
    """
    chosen = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy("doc_id").agg(
        F.avg("quality").alias("quality")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_labelled)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch.column(1)):
                counts = np.log1p(term_counts(batch.column(1)[a:b])).astype(np.float16)
                yield pa.record_batch([batch.column(0)[a:b], pa.array([x.tobytes() for x in counts], pa.binary())],
                                      ["quality", "terms"])

    labelled = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(
        F.broadcast(chosen), "doc_id").groupBy("doc_id").agg(
        F.first("quality").alias("quality"), F.min("text").alias("text")).select("quality", "text").mapInArrow(run, "quality double, terms binary").toArrow()
    y = labelled.column("quality").to_numpy().astype(np.float32)
    x = np.frombuffer(b"".join(labelled.column("terms").to_pylist()), np.float16).reshape(len(y), TERMS).astype(np.float32)
    if not len(y):
        return QualityModel(np.ones(TRIGRAMS, np.float32), np.zeros((TERMS, 1), np.float32), np.zeros((0, 1), np.float32), y, 0.5)
    rarity = np.log((1 + len(y)) / (1 + (x[:, :TRIGRAMS] > 0).sum(axis=0))).astype(np.float32) + 1
    x = _combined(x, rarity)
    _, directions = np.linalg.eigh(x.T @ x)
    directions = np.ascontiguousarray(directions[:, ::-1][:, :DIMENSIONS])
    return QualityModel(rarity, directions, _unit(x @ directions), y, float(y.mean()))


def vote(model: QualityModel, counts: np.ndarray) -> np.ndarray:
    """The score of each row of term counts; rows without terms get the share of good labels."""
    out = np.full(len(counts), model.prior)
    if not len(model.labels):
        return out
    vectors = _unit(_weighted(counts, model.rarity) @ model.directions)
    k = min(NEIGHBOURS, len(model.labels))
    for at in range(0, len(vectors), _BLOCK):
        close = vectors[at:at + _BLOCK] @ model.vectors.T
        near = np.argpartition(-close, k - 1, axis=1)[:, :k]
        weight = np.maximum(np.take_along_axis(close, near, axis=1), 0).astype(np.float64) ** 8
        total = weight.sum(axis=1)
        np.divide((weight * model.labels[near]).sum(axis=1), total, out=out[at:at + _BLOCK], where=total > 0)
    return np.clip(out, 0, 1)


def score_quality(spark: SparkSession, docs: DataFrame, model: QualityModel) -> DataFrame:
    """The rows of ``docs`` as ``doc`` (a struct of all its columns) with a ``score`` from 0 to 1.

    The score depends on the text alone; null counts as empty.
    """
    shared = spark.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch.column(1)):
                yield pa.record_batch([batch.column(0)[a:b], pa.array(vote(shared.value, term_counts(batch.column(1)[a:b])))],
                                      ["doc", "score"])

    rows = docs.select(F.struct("*").alias("doc"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(run, f"doc {rows.schema['doc'].dataType.simpleString()}, score double")
