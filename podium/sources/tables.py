"""Reading the stored and raw tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.schemas import SHEET_ROWS_SCHEMA


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_sheet_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Read decoded sheet rows with the fixed sheet-row schema."""
    df = read_table(spark, folder, "sheet_rows")
    return df.select([df[f.name].cast(f.dataType).alias(f.name)
                      for f in SHEET_ROWS_SCHEMA.fields])


def read_results(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "race_results")


def read_member_export(spark: SparkSession, folder: str) -> DataFrame:
    """The raw member export with every column except ``ID`` as text."""
    df = read_table(spark, folder, "member_export")
    return df.select([df[c] if c == "ID" else df[c].cast("string").alias(c)
                      for c in df.columns])


def read_member_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a member export CSV with a header row: ``ID`` as a number, the rest as text, empty fields as null.

    Cells may hold line breaks, so one file is read by one task.
    """
    df = (spark.read.option("header", True).option("inferSchema", False)
          .option("multiLine", True).option("escape", '"').csv(path))
    return df.select([df[c].try_cast("long").alias(c) if c == "ID" else F.nullif(df[c], F.lit("")).alias(c)
                      for c in df.columns])
