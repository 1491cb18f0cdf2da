"""Approximate summaries that stay cheap at any scale."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketch (HyperLogLog++).
DISTINCT_RSD = 0.01
# Accuracy of the quantile sketch: rank error about 1/accuracy of the rows.
QUANTILE_ACCURACY = 10_000


def approx_distinct_runners(results: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct non-null names per season (mergeable sketches, no shuffle of names)."""
    return (results.where(F.col("race_year").isNotNull())
            .groupBy("race_year")
            .agg(F.approx_count_distinct("name", rsd).alias("n_runners")))


def approx_time_quantiles(results: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median and 90th percentile finish time per (season, band) from quantile sketches."""
    df = results.where(F.col("race_year").isNotNull() & F.col("distance_cat").isNotNull()
                       & F.col("time_s").isNotNull())
    return df.groupBy("race_year", "distance_cat").agg(
        F.count(F.lit(1)).alias("n_results"),
        F.percentile_approx("time_s", 0.5, accuracy).cast("long").alias("median_s"),
        F.percentile_approx("time_s", 0.9, accuracy).cast("long").alias("p90_s"))
