"""Prepare a document corpus for language-model training, stage by stage.

``run(spark, folder)`` reads ``documents`` and ``labels`` from a folder of
Parquet tables.  Every stage takes all documents that the one before kept, is
written to the shared folder, and is read again by the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.llm import language, mixing, ngram_join, pieces, quality
from podium.llm.queries import GOOD_ENOUGH
from podium.session import stage


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier finds poor or toxic."""
    ratings = quality.grade_labels(spark.read.parquet(f"{folder}/labels.parquet"))
    model = quality.train_quality_model(docs, ratings)
    return (quality.rate_documents(docs, model, docs.columns)
            .filter(F.col("tail_probability") >= GOOD_ENOUGH).select(*docs.columns))


def keep_identified(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are in none of the corpus's languages, or in a mixture."""
    return language.in_known_languages(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of every near-duplicate group."""
    return ngram_join.first_of_each_group(docs)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take each document as often as its source's target asks for."""
    return mixing.mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add the SentencePiece ids that training reads."""
    return pieces.encode_documents(docs, ["doc_id", "lang", "source"])


STAGES = [
    ("quality classifier", keep_good),
    ("language identification", keep_identified),
    ("near-duplicate removal", keep_one_of_each),
    ("source mixing", mix),
    ("piece encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, step in STAGES:
        docs = stage(step(spark, docs, folder), name.replace(" ", "-"))
    return docs
