"""Importance resampling: draw the documents that resemble a target collection.

Words and pairs of words fall into buckets by their CRC. The two collections' bucket
counts say how much more common a bucket is in the target, and a document's weight is
the mean of that over its features. Random noise on the weights makes the highest scores
a weighted draw without replacement.
"""

from __future__ import annotations

import hashlib
import math
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopmarts.llm.store import keep

# Letters, digits and all bytes of other alphabets stay, with A-Z in lower case; the rest separates words.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
                   for b in range(256))
PIECE_BYTES = 1 << 20


def word_pieces(text: bytes) -> Iterator[list[bytes]]:
    """The words of a UTF-8 text, a bounded number at a time."""
    data = text.translate(WORD_BYTES)
    at = 0
    while at < len(data):
        end = data.find(b" ", at + PIECE_BYTES)
        end = len(data) if end < 0 else end
        yield data[at:end].split()
        at = end


def feature_codes(text: bytes, longest: int) -> Iterator[tuple[int, np.ndarray]]:
    """Word counts and CRCs of all runs of 1 to ``longest`` words joined by a space.

    A run's CRC continues that of the run without its last word.
    """
    before: list[list[int]] = [[] for _ in range(longest)]
    for words in word_pieces(text):
        codes = list(map(crc32, words))
        yield len(words), np.array(codes, np.int64)
        spaced = [b" " + word for word in words]
        runs = codes
        for size in range(1, longest):
            earlier = before[size] + runs
            before[size] = earlier[-1:]
            runs = list(map(crc32, spaced[len(words) - len(earlier) + 1:], earlier))
            yield 0, np.array(runs, np.int64)


def _utf8() -> Column:
    return F.col("text").cast("string").cast("binary").alias("text")


def bucket_counts(texts: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[int] = Counter()
        for batch in batches:
            for text in batch.column(0):
                for _, codes in feature_codes(text.as_py() or b"", longest):
                    counts.update((codes % buckets).tolist())
        yield pa.record_batch([pa.array(list(counts.keys()), pa.int64()), pa.array(list(counts.values()), pa.int64())],
                              ["bucket", "n"])

    total = np.zeros(buckets, np.int64)
    for row in texts.select(_utf8()).mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(
            F.sum("n").alias("n")).collect():
        total[row.bucket] = row.n
    return total


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket, 1000 times the log of how much more common it is in the target, rounded down."""
    s, t, size = corpus.tolist(), target.tolist(), len(corpus)
    all_s, all_t = sum(s) + size, sum(t) + size
    return np.array([math.floor(1000 * math.log((b + 1) * all_s / ((a + 1) * all_t))) for a, b in zip(s, t)], np.int64)


def resample(spark: SparkSession, docs: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20,
             longest: int = 2, buckets: int = 10_000, seed: str = "7") -> DataFrame:
    """Draw ``percent`` % of the documents, those like the target's texts with better chances.

    ``docs`` needs ``doc_id`` and ``text``, ``target`` needs ``text``; other columns are
    ignored. Returns per row of ``docs`` ``doc_id, n_features, weight, score, rank``.
    ``weight`` is in thousandths; ``score`` adds noise that depends on the seed and the id
    alone, so that a draw can be repeated. Documents of at least ``least_words`` words are
    ranked by falling score, ties to the smaller id; ``rank`` is null for those not drawn.

    Null and empty texts have no features and weight 0. Repeated rows are drawn one by one;
    rows without an id share the noise of an empty id and come last among ties. Without target
    texts or documents the counts are 0 and everything else holds; empty documents give an
    empty result.
    """
    gain = gains(bucket_counts(docs, longest, buckets), bucket_counts(target, longest, buckets))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features, weights, scores, long_enough = [], [], [], []
            for name, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                words = n = total = 0
                for more, codes in feature_codes(text.as_py() or b"", longest):
                    words += more
                    n += len(codes)
                    total += int(gain[codes % buckets].sum())
                noise = int(hashlib.sha256(f"{seed}:{'' if name is None else name}".encode()).hexdigest()[:8], 16)
                weight = total // n if n else 0
                features.append(n)
                weights.append(weight)
                scores.append(weight + math.floor(-1000 * math.log(-math.log((noise + 0.5) / 4294967296))))
                long_enough.append(words >= least_words)
            yield pa.record_batch([batch.column(0), pa.array(features, pa.int64()), pa.array(weights, pa.int64()),
                                   pa.array(scores, pa.int64()), pa.array(long_enough, pa.bool_())],
                                  ["doc_id", "n_features", "weight", "score", "ranked"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = docs.select("doc_id", _utf8()).mapInArrow(
        run, f"doc_id {kind}, n_features long, weight long, score long, ranked boolean")
    # Stored in order: a row's place is its part's first place plus its own within the part.
    ordered = keep(spark, keep(spark, scored, "scores").orderBy(
        F.desc("ranked"), F.desc("score"), F.asc_nulls_last("doc_id")).withColumn(
        "place", F.monotonically_increasing_id()), "ordered_scores")
    part = F.shiftright("place", 33)
    parts = ordered.groupBy(part.alias("part")).agg(F.count("*").alias("n"), F.count_if("ranked").alias("ranked_rows"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"))
    drawn = F.floor(parts.agg(F.sum("ranked_rows").alias("n")).select("n").scalar() * percent / 100)
    rank = F.col("start") + F.col("place").bitwiseAND((1 << 33) - 1) + 1
    return ordered.join(F.broadcast(starts), part == F.col("part")).select(
        "doc_id", "n_features", "weight", "score", F.when(F.col("ranked") & (rank <= drawn), rank).alias("rank"))
