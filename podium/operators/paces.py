"""Finish times at distances that a runner has never raced."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.session import stage

ROUNDS = 2
LARGEST_LOG = 700.0


def predict_new_distances(results: DataFrame) -> DataFrame:
    """Per runner and distance not yet raced: name, distance_km, n_results, predicted_s.

    The logarithm of a pace is the runner's level plus the distance's effect.
    Levels are medians over the runner's own distances; effects, at first 0,
    are medians over all runners with several distances, so they compare each
    runner with themselves.  Both are fitted in turn.  A distance that only
    runners of one distance have raced keeps the effect 0.

    Results without a name, a positive time or a positive finite distance are
    left out.  The result has nearly every runner with every distance, by its
    nature; everything before it has one row per pair that was raced.
    """
    km = F.col("distance_km")
    usable = F.col("name").isNotNull() & (F.col("time_s") > 0) & (km > 0) & (km < math.inf)
    raced = stage(results.where(usable).groupBy("name", "distance_km")
                  .agg(F.median("time_s").alias("time_s"), F.count(F.lit(1)).alias("n"))
                  .select("name", "distance_km", (F.log("time_s") - F.log("distance_km")).alias("pace"), "n"), "paces")
    effects = stage(raced.select("distance_km").distinct().withColumn("effect", F.lit(0.0)), "distance-effects")

    def runners() -> DataFrame:
        return (raced.join(effects, "distance_km").groupBy("name")
                .agg(F.median(F.col("pace") - F.col("effect")).alias("level"), F.sum("n").alias("n_results"),
                     F.collect_list(F.struct("distance_km", "pace")).alias("raced")))

    for _ in range(ROUNDS):
        several = runners().where(F.size("raced") > 1).select("level", F.inline("raced"))
        fitted = several.groupBy("distance_km").agg(F.percentile_approx(F.col("pace") - F.col("level"), 0.5).alias("fitted"))
        effects = stage(effects.join(fitted, "distance_km", "left")
                        .select("distance_km", F.coalesce("fitted", "effect").alias("effect")), "distance-effects")
    offered = effects.select(F.col("distance_km").alias("new_km"), F.col("effect").alias("new_effect"))
    log_time = F.col("level") + F.col("new_effect") + F.log("new_km")
    return (runners().join(offered, ~F.array_contains(F.col("raced.distance_km"), F.col("new_km")))
            .select("name", F.col("new_km").alias("distance_km"), "n_results",
                    F.exp(F.greatest(F.least(log_time, F.lit(LARGEST_LOG)), F.lit(-LARGEST_LOG))).alias("predicted_s")))
