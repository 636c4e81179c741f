"""Benchmark decontamination by a prefix-filtered join of word shingles.

Every benchmark item is a set of windows of consecutive words. All shingles of a window
must stand in a document for the window to occur there, so its rarest one, counted over
all documents, is enough to find the candidates. Candidates must fit into the document
by position and length, and are then compared shingle by shingle over the whole window.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopmarts.llm.store import keep

WINDOW_WORDS = 13
SHINGLE_WORDS = 3
# Benchmark shingles are broadcast up to this many (16 bytes each); beyond it both sides are shuffled.
MOST_BROADCAST = 2_000_000

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def word_list(text: Column) -> Column:
    """Runs of ASCII letters, digits and all characters beyond ASCII, with A-Z in lower case."""
    # lower() also changes letters beyond ASCII, so texts that may hold such capitals take the slower way.
    text = F.coalesce(text.cast("string"), F.lit(""))
    lowered = F.when(text.rlike(r"[^\x00-\xBF\xDF-\xFF]"), F.translate(text, _UPPER, _UPPER.lower())).otherwise(F.lower(text))
    return F.array_remove(F.split(lowered, _SEPARATORS), "")


def _shingle_rows(frame: DataFrame, words: int) -> DataFrame:
    """One row per word position with the hash of the ``words`` words from there; null near the end.

    A text without words gives one row with a null position.
    """
    moved = [F.col("words"), *(F.expr(f"slice(words, {k + 1}, greatest(size(words), 1))").alias(f"w{k}")
                               for k in range(1, words))]
    parts = [F.col("at.words"), *(F.col(f"at.w{k}") for k in range(1, words))]
    return frame.withColumn("n_words", F.size("words")).select(
        *[x for x in frame.columns if x != "words"], "n_words",
        F.posexplode_outer(F.arrays_zip(*moved)).alias("pos", "at"),
    ).withColumn("shingle", F.when(F.col("pos") + words <= F.col("n_words"), F.xxhash64(*parts))).drop("at")


def _windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """item_id, size in words, shingle length, and the shingles of each window, each offset in order."""
    items = benchmark.select("item_id", word_list(F.col("text")).alias("words")).where("size(words) > 0").withColumn(
        "size", F.least(F.size("words"), F.lit(window_words))).withColumn("length", F.least("size", F.lit(SHINGLE_WORDS)))
    starts = items.select("item_id", "size", "length", F.posexplode(F.expr(
        "transform(sequence(0, size(words) - size), i -> slice(words, i + 1, size))")).alias("start", "words"))
    hashes = reduce(lambda rest, n: F.when(F.col("length") == n, F.transform(
        F.sequence(F.lit(1), F.col("size") - n + 1),
        lambda i: F.xxhash64(*(F.element_at("words", i + k) for k in range(n))))).otherwise(rest),
        range(1, SHINGLE_WORDS + 1), F.lit(None))
    return starts.select("item_id", "size", "length", hashes.alias("shingles")).distinct()


def contaminated_documents(spark: SparkSession, docs: DataFrame, benchmark: DataFrame,
                           window_words: int = WINDOW_WORDS, percent: int = 5) -> DataFrame:
    """How much of each document stands word for word in the benchmark.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id`` and ``text``;
    other columns are ignored. A window is ``window_words`` consecutive words of an item, or
    the whole item if it is shorter. Returns per row of ``docs``: ``doc_id, n_words``,
    ``n_hit`` (words inside any occurrence of a window), ``n_items`` and ``item_ids`` (sorted
    as strings) of the items found, and ``contaminated`` (some word is hit, and at least
    ``percent`` % of all are). Texts without words and nulls have no hits; items without
    words are never found. Repeated rows are judged one by one.
    """
    windows = keep(spark, _windows(benchmark, window_words), "windows")
    wanted = windows.select("length", F.explode("shingles").alias("shingle")).distinct()
    numbered = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", word_list(F.col("text")).alias("words"))
    counts = {x["length"]: x["count"] for x in wanted.groupBy("length").count().collect()}

    def found(length: int) -> DataFrame:
        """Document positions with a shingle of the benchmark, and the first row of every document."""
        some = wanted.where(F.col("length") == length).select("shingle", F.lit(length).alias("length"))
        if counts.get(length, 0) <= MOST_BROADCAST:
            some = F.broadcast(some)
        return _shingle_rows(numbered, length).join(some, "shingle", "left").where(
            "length IS NOT NULL OR coalesce(pos, 0) = 0").select("row", "doc_id", "n_words", "pos", "shingle", "length")

    # Usually one pass; shingles of one or two words are sought only if an item is that short.
    hits = [keep(spark, found(n), f"hits_{n}") for n in (sorted(counts) or [SHINGLE_WORDS])]
    documents = hits[0].where("coalesce(pos, 0) = 0").select("row", "doc_id", "n_words")
    hits = reduce(DataFrame.union, hits).where("length IS NOT NULL").select("row", "n_words", "pos", "shingle", "length")

    rarity = keep(spark, hits.groupBy("length", "shingle").count(), "rarity")
    ranked = windows.select(
        "*", F.posexplode("shingles").alias("offset", "shingle")).join(rarity, ["length", "shingle"], "left")
    # A window with a shingle that no document has is dropped here: its rarest count is null.
    prefixes = keep(spark, ranked.groupBy("item_id", "size", "length", "shingles").agg(
        F.min(F.struct(F.coalesce("count", F.lit(0)).alias("count"), "offset", "shingle")).alias("rarest"),
    ).where("rarest.count > 0").select("item_id", "size", "length", "shingles", "rarest.offset", "rarest.shingle"), "prefixes")

    reach = window_words - 1
    around = Window.partitionBy("row", "length").orderBy("pos").rangeBetween(-reach, reach)
    near = hits.withColumn("around", F.collect_list(F.struct("pos", "shingle")).over(around))
    occurrences = near.join(prefixes, ["length", "shingle"]).withColumn("start", F.col("pos") - F.col("offset")).where(
        "start >= 0 AND start + size <= n_words").where(F.expr(
            "transform(filter(array_sort(around), x -> x.pos >= start AND x.pos <= start + size - length), x -> x.shingle)"
            " = shingles")).select("row", "start", (F.col("start") + F.col("size")).alias("end"), "item_id")
    occurrences = keep(spark, occurrences, "occurrences")

    earlier = Window.partitionBy("row").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    covered = occurrences.select("row", "start", "end").distinct().withColumn(
        "seen", F.coalesce(F.max("end").over(earlier), F.lit(0))).groupBy("row").agg(
        F.sum(F.greatest(F.lit(0), F.col("end") - F.greatest("start", "seen"))).alias("n_hit"))
    items = occurrences.groupBy("row").agg(F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids"))
    return documents.join(covered.join(items, "row"), "row", "left").select(
        "doc_id", F.col("n_words").cast("long").alias("n_words"), F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
    ).withColumn("n_items", F.size("item_ids").cast("long")).withColumn(
        "contaminated", (F.col("n_hit") > 0) & (100 * F.col("n_hit") >= percent * F.col("n_words")))
