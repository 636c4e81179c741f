"""The operators applied to the tables of a data folder, each with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmarts.llm.contamination import contaminated_documents
from shopmarts.llm.exact import exact_duplicates as find_exact_duplicates
from shopmarts.llm.page_text import extract_text
from shopmarts.llm.language_model import fit_language_model, score_texts
from shopmarts.llm.lines import remove_repeated_lines
from shopmarts.llm.near import near_duplicates as find_near_duplicates
from shopmarts.llm.neighbours import nearest_neighbours
from shopmarts.llm.packing import pack, token_pieces
from shopmarts.llm.pii import KINDS, find_personal_data, listed
from shopmarts.llm.quality import fit_quality, score_quality
from shopmarts.llm.resampling import resample
from shopmarts.llm.store import keep
from shopmarts.llm.token_files import read_token_files, write_token_files
from shopmarts.llm.tokens import tokenizer_path
from shopmarts.llm.whitening import whiten
from shopmarts.session import run_dir


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def exact_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents with equal texts, and the document of each that stays."""
    return find_exact_duplicates(spark, table(spark, source_dir, "documents"))


def token_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all documents as token files and list what the files hold."""
    path = f"{run_dir(spark, 'llm')}/token_files"
    write_token_files(spark, table(spark, source_dir, "documents"), path, tokenizer_path(), end_id=2)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents packed into training sequences of 4096 tokens."""
    pieces = token_pieces(table(spark, source_dir, "documents"), tokenizer_path(), end_id=1, capacity=4096)
    return pack(spark, keep(spark, pieces, "pieces"), 4096)



def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate groups of documents by four-word shingles."""
    return find_near_duplicates(spark, table(spark, source_dir, "documents"), words=4)


def benchmark_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document, the words and items of the benchmark that it holds."""
    found = contaminated_documents(
        spark, table(spark, source_dir, "documents"), table(spark, source_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", "n_items", F.sha2(F.concat_ws(",", "item_ids"), 256).alias(
        "items_sha256"), "contaminated")


def repeated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents without the passages that stand in an earlier one, and how many lines each lost."""
    return remove_repeated_lines(spark, table(spark, source_dir, "documents"), count_as="removed_lines")


def _fold(column: str, folds: int) -> Column:
    """Which of ``folds`` parts a row belongs to, by its id."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % folds


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality scores of all documents; a fifth of the labels is held out from learning."""
    documents = table(spark, source_dir, "documents")
    model = fit_quality(documents, table(spark, source_dir, "labels").where(_fold("doc_id", 5) != 0))
    return score_quality(spark, documents, model).select(
        "doc.doc_id", F.coalesce(_fold("doc.doc_id", 5) == 0, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"))


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The article of every web page."""
    return extract_text(table(spark, source_dir, "pages")).select(
        "page.page_id", "page.url", "text", F.length("text").cast("long").alias("n_chars"))


def personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document, how much personal data the strict patterns find and where all of it stands."""
    found = find_personal_data(spark, table(spark, source_dir, "documents"))
    kinds = F.transform("strict", lambda x: x.kind)
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{name}")
              for k, name in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(listed(F.col("strict")), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))


def language_model_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Log-probabilities of all documents; a tenth of them is held out from learning."""
    documents = table(spark, source_dir, "documents")
    held_out = F.coalesce(_fold("doc_id", 10) == 0, F.lit(False))
    model, counts = fit_language_model(spark, documents.where(~held_out))
    return score_texts(spark, documents, model, counts).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score", "score")


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth one, searched among all."""
    vectors = table(spark, source_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def resampled_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """A quarter of the documents, drawn by how much they resemble the benchmark's texts."""
    return resample(spark, table(spark, source_dir, "documents"), table(spark, source_dir, "benchmark"), percent=25)


def whitened_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first 32 whitened components of all embeddings."""
    return whiten(table(spark, source_dir, "embeddings"), most=32).withColumn("deviation", F.col("deviation").cast("long"))
