"""A training-data pipeline: from raw documents to packed sequences.

Each stage reads what the stage before it wrote and keeps every document that it has no
reason to drop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmarts.llm.contamination import contaminated_documents
from shopmarts.llm.lines import remove_repeated_lines
from shopmarts.llm.near import near_duplicates
from shopmarts.llm.packing import pack, token_pieces
from shopmarts.llm.quality import fit_quality, score_quality
from shopmarts.llm.store import keep
from shopmarts.llm.tokens import tokenizer_path


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects.

    Each row is judged by its own text, so repeated ids and rows don't matter. Rows without
    an id are judged too, but no label belongs to them.
    """
    model = fit_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return score_quality(spark, docs, model).where("score >= 0.3").select("doc.*")


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that stand in an earlier document; a text that nothing is left of goes.

    Null and empty texts stay as they are. A column ``n_chars``, if there is one, follows the
    text's new length.
    """
    count = "removed_lines"
    while count in docs.columns:
        count += "_"
    cut = remove_repeated_lines(spark, docs, count_as=count).where(f"`{count}` = 0 OR text <> ''")
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.when(F.col(count) > 0, F.length("text")).otherwise(F.col("n_chars")).cast(
            docs.schema["n_chars"].dataType))
    return cut.select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates: the one with the smallest id.

    Rows that share an id are one document, which stays or goes as a whole. Rows without
    an id stay.
    """
    dropped = near_duplicates(spark, docs).where("NOT kept").select("doc_id")
    return docs.join(dropped.hint("merge"), "doc_id", "left_anti").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark.

    The text alone decides, so equal texts go together and ids play no part. Null and
    empty texts stay.
    """
    digest = F.sha2(docs["text"].cast("string"), 256)
    found = contaminated_documents(spark, docs.select(digest.alias("doc_id"), "text"),
                                   spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    dropped = found.where("contaminated").select(F.col("doc_id").alias("dropped_digest")).distinct()
    return docs.join(dropped.hint("merge"), digest == F.col("dropped_digest"), "left_anti").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' tokens into sequences of 4096.

    Every row is packed, also rows that share an id; null and empty texts are a lone end mark.
    """
    pieces = keep(spark, token_pieces(docs, tokenizer_path(), end_id=1, capacity=4096), "pieces")
    return pack(spark, pieces, 4096)


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", cut_repeated_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder, each written before the next one reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = keep(spark, stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
