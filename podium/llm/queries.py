"""Corpus jobs over a folder of Parquet tables; each takes (spark, folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.llm import (embeddings, filter_audit, hamming, language, mixing, ngram_join, page_text, pieces,
                        prefix_forest, quality, vector_codes)
from podium.session import stage

GOOD_ENOUGH = 0.25


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix by source weight takes."""
    return (mixing.mix_sources(_table(spark, folder, "documents"))
            .select("doc_id", "size", "source_size", "target", "taken", "source"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return ngram_join.ngram_components(_table(spark, folder, "documents"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and near-duplicate group of every embedding."""
    return embeddings.near_duplicate_vectors(_table(spark, folder, "embeddings"))


def rate_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Expected grade of every document, and whether it is good enough to keep."""
    docs = _table(spark, folder, "documents")
    model = quality.train_quality_model(docs, quality.grade_labels(_table(spark, folder, "labels")))
    return (quality.rate_documents(docs, model, ["doc_id"])
            .withColumn("kept", F.col("tail_probability") >= GOOD_ENOUGH))


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a quarter of them is held out of the training."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    docs = _table(spark, folder, "documents").withColumn("held_out", held_out)
    model = language.train_language_model(docs.filter("not held_out"))
    return (language.identify_languages(docs, model, ["doc_id", "held_out"])
            .withColumnRenamed("lang_score", "score"))


def extract_page_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return page_text.extract_text(_table(spark, folder, "pages"), page_text.train_page_model())


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest binary codes of every fiftieth embedding, among all of them."""
    codes = stage(hamming.sign_codes(_table(spark, folder, "embeddings")), "codes")
    return hamming.nearest_codes(codes, codes.filter("vec_id % 50 = 0"))


def encode_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of every document, decoded again as a check."""
    return pieces.encode_documents(_table(spark, folder, "documents"), ["doc_id"])


def compress_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """A code of 16 bytes for every embedding, with its error."""
    return vector_codes.compress_vectors(_table(spark, folder, "embeddings"))


def nearest_by_product(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty rows with the largest inner product for every twentieth embedding, among all of them."""
    return prefix_forest.nearest_by_product(_table(spark, folder, "embeddings"), "vec_id % 20 = 0")


def audit_filters(spark: SparkSession, folder: str) -> DataFrame:
    """What each of five text filters removes at every place in every order, per language."""
    return filter_audit.audit_filters(_table(spark, folder, "documents"), _table(spark, folder, "labels"))
