"""Exact deduplication by skew-safe combining.

Copies are combined three times: within each map task, within salted digest groups,
and among the winners of the salts. Each time whole contents are compared; a digest
only decides which rows meet. However many copies one text has, a task receives at
most one row per map task and salt of it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmarts.llm.store import keep

WHITE_SPACE = " \t\n\x0b\x0c\r"


def without_white_space(text: Column) -> Column:
    """The text without ASCII white space; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    for character in WHITE_SPACE:
        text = F.replace(text, F.lit(character), F.lit(""))
    return text


def sha256(content: Column) -> Column:
    return F.unhex(F.sha2(content, 256))


def exact_duplicates(spark: SparkSession, docs: DataFrame, salts: int = 16, digest=sha256) -> DataFrame:
    """Group documents whose texts are equal apart from ASCII white space.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns per row
    ``doc_id, keep_id, group_size, kept, text_sha256``: the row with the most code points
    stays, then the one with the smallest id. Null texts are empty texts, which equal each
    other. Rows that repeat an id and its text get the same answer; a row without an id
    stays only in a group without ids, and then ``keep_id`` is null. An empty table gives
    an empty result.
    """
    rows = docs.select(
        "doc_id", F.length(F.coalesce("text", F.lit(""))).alias("chars"),
        without_white_space(F.col("text")).alias("content"),
    ).withColumn("digest", digest(F.col("content")))
    best = F.min(F.struct((-F.col("chars")).alias("chars"), F.col("doc_id").isNull().alias("no_id"), "doc_id"))
    salted = rows.groupBy(
        "digest", "content", F.pmod(F.spark_partition_id(), F.lit(salts)).alias("salt")
    ).agg(best.alias("best"), F.count("*").alias("copies"))
    groups = salted.groupBy("digest", "content").agg(
        F.min("best").alias("best"), F.sum("copies").alias("group_size"))
    # Contents are needed later only where different ones share a digest.
    groups = keep(spark, groups.select(
        "digest", F.xxhash64("content").alias("second"), F.length("content").alias("length"),
        F.sha2("content", 256).alias("text_sha256"), F.col("best.doc_id").alias("keep_id"), "group_size",
    ), "groups")
    keys = rows.select("doc_id", "digest", F.xxhash64("content").alias("second"), F.length("content").alias("length"))
    return keys.join(groups, ["digest", "second", "length"]).select(
        "doc_id", "keep_id", "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
