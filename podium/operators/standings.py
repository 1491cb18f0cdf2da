"""Season standings of clubs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from podium.functions.times import clean_time, time_seconds
from podium.session import stage


def club_standings(entries: DataFrame, club_names: DataFrame) -> DataFrame:
    """Clubs of each season by points: race_year, club, rank, points, n_finishers, n_races.

    ``entries`` has a row per runner in a race (path, sheet, race_year, club,
    time); ``club_names`` gives the one name of a club's other spellings, null
    for texts that mean no club.  With n finishers in a race, place p earns
    n + 1 - p points.  Runners without a club take places but earn nothing.

    Runners are counted per race, time and club first, so places come from
    these counts, not from ordering all runners of a large race.
    """
    spelled = club_names.select(F.col("spelling").alias("club"), F.struct(F.col("club").alias("name")).alias("listed"))
    race = ["race_year", "path", "sheet"]
    written = stage(entries.groupBy(*race, "time", "club").agg(F.count(F.lit(1)).alias("n")), "finish-counts")
    counts = (written.withColumn("time_s", time_seconds(clean_time("time"))).where(F.col("time_s").isNotNull())
              .join(spelled, "club", "left")
              .withColumn("club", F.when(F.col("listed").isNotNull(), F.col("listed.name")).otherwise(F.col("club"))))
    field = Window.partitionBy(*race)
    faster = field.orderBy("time_s").rangeBetween(Window.unboundedPreceding, -1)
    points = F.col("n") * (F.sum("n").over(field) - F.coalesce(F.sum("n").over(faster), F.lit(0)))
    per_race = (counts.withColumn("points", points).where(F.col("club").isNotNull())
                .groupBy(*race, "club").agg(F.sum("points").alias("points"), F.sum("n").alias("n_finishers")))
    season = per_race.groupBy("race_year", "club").agg(
        F.sum("points").alias("points"), F.sum("n_finishers").alias("n_finishers"), F.count(F.lit(1)).alias("n_races"))
    rank = F.rank().over(Window.partitionBy("race_year").orderBy(F.desc("points")))
    return season.select("race_year", "club", rank.alias("rank"), "points", "n_finishers", "n_races")
