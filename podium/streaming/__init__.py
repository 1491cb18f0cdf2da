"""Structured Streaming loaders for result sheets, member records and calendar pages.

Every loader reads a folder of arriving Parquet files as a stream and
processes micro-batches with ``foreachBatch``.  What a batch gives is landed
in a table partitioned by batch id with partition overwrite, so a batch
replayed after a failure replaces its own rows instead of adding them again.
Stored tables are made from the landed rows: appended to by key, or published
as a new version.  Progress lives in the stream's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def land_batch(batch: DataFrame, batch_id: int, landing_path: str, partition_by: list[str] | None = None) -> None:
    """Write one micro-batch under its own batch-id partition (replays overwrite it)."""
    (batch.withColumn("_batch", F.lit(batch_id).cast("long"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*(partition_by or ["_batch"])).parquet(landing_path))


def read_landed(spark: SparkSession, landing_path: str) -> DataFrame:
    return spark.read.parquet(landing_path).drop("_batch")


def file_stream(spark: SparkSession, source_dir: str, schema, max_files: int | None = 1):
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source_dir)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query to finish all input, re-raising failures."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
