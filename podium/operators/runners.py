"""Who is who, and who belonged: runner names by licence, membership over time, distances by pace."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from podium.functions.text import normalize_text
from podium.operators.components import connected_components
from podium.operators.members import DEFAULT_MEMBER_CLUB
from podium.operators.records import dates_by_race
from podium.operators.scoring import highest_ratios, preprocess, ratio_pairs
from podium.session import ship_package, stage

SAME_RUNNER = 90
TILE = 512


def _alike(names: list[str], least: int) -> list[tuple[str, str]]:
    """Pairs that connect all names whose ratio, directly or through a chain, is high enough."""
    plain = [preprocess(n) for n in names]
    i, j = np.nonzero(np.triu(highest_ratios(plain, plain) >= least, 1))
    alike = ratio_pairs(plain, plain, i, j) >= least
    root = list(range(len(names)))

    def top(k: int) -> int:
        while root[k] != k:
            root[k] = k = root[root[k]]
        return k
    out = []
    for a, b in zip(i[alike].tolist(), j[alike].tolist()):
        a, b = top(a), top(b)
        if a != b:
            root[b] = a
            out.append((names[a], names[b]))
    return out


def unify_runner_names(results: DataFrame, least: int = SAME_RUNNER) -> DataFrame:
    """Per distinct name: runner_name, n_names, n_results.

    Names that occur with one licence number and have a ratio of ``least`` or
    more are one runner, also through a chain of such names.  runner_name is
    the name with the most results, ties to the smallest.  The names of one
    licence are compared in tiles of bounded size; a task gives only as many
    pairs as connect its names.
    """
    named = results.where(F.col("name").isNotNull())
    counts = stage(named.groupBy("name").agg(F.count(F.lit(1)).alias("n_results")), "runner-names")
    shared = stage(named.where(F.trim("lic_no") != "").select("lic_no", "name").distinct(), "licence-names")
    sizes = shared.groupBy("lic_no").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    tiles = F.ceil(F.col("n") / TILE).cast("int")
    placed = (shared.join(sizes, "lic_no").withColumn("own", F.pmod(F.xxhash64("name"), tiles).cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), tiles - 1)))
              .select("lic_no", F.least("own", "other").alias("one"), F.greatest("own", "other").alias("two"), "name"))
    ship_package(results.sparkSession)

    def compare(block: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(_alike(sorted(block["name"]), least), columns=["a", "b"])

    links = placed.groupBy("lic_no", "one", "two").applyInPandas(compare, "a string, b string")
    group = connected_components(links).withColumnRenamed("node", "name")
    members = stage(counts.join(group, "name", "left").withColumn("component", F.coalesce("component", "name")), "runner-groups")
    runner = members.groupBy("component").agg(
        F.min_by("name", F.struct(-F.col("n_results"), "name")).alias("runner_name"), F.count(F.lit(1)).alias("n_names"))
    return members.join(runner, "component").select("name", "runner_name", "n_names", "n_results")


def with_runner_names(results: DataFrame, runners: DataFrame) -> DataFrame:
    """The results with each runner's one name."""
    return (results.join(runners.select("name", "runner_name"), "name", "left")
            .withColumn("name", F.col("runner_name")).select(*results.columns))


def membership_on_race_day(results: DataFrame, race_dates: DataFrame, created: DataFrame, updates: DataFrame,
                           club: str = DEFAULT_MEMBER_CLUB) -> DataFrame:
    """Whether each member's result was run while the member belonged to the club.

    The register record that held on race day is the last in ``updates``
    written before it, or else one in ``created`` (id, created, club_name), the
    first export, if it is older than the race or undated.
    """
    races = (results.where(F.col("runner_contact_id").isNotNull()).join(dates_by_race(race_dates), "race").where(F.col("race_date").isNotNull())
             .select(F.col("id").alias("result_id"), F.col("runner_contact_id").alias("member_id"), "race_date"))
    start = F.col("race_date").cast("timestamp")
    none = F.lit(None)
    # Races and records of a member in order of time; a race comes before a record of the same moment.
    events = races.select("member_id", start.alias("at"), F.lit(False).alias("record"), none.cast("long").alias("update_id"),
                          "result_id", "race_date", none.cast("string").alias("club"))
    events = events.unionByName(updates.select(
        F.col("ID").alias("member_id"), F.col("recorded_at").alias("at"), F.lit(True).alias("record"), "update_id",
        none.cast("long").alias("result_id"), none.cast("date").alias("race_date"), F.col("Club_Name").alias("club")))
    past = Window.partitionBy("member_id").orderBy("at", "record", "update_id").rowsBetween(Window.unboundedPreceding, 0)
    held = F.last(F.when(F.col("record"), F.struct("club")), ignorenulls=True).over(past)
    found = stage(events.withColumn("held", held).where(~F.col("record")).select("member_id", "result_id", "race_date", "held"),
                  "held-records")
    export = created.select(F.col("id").alias("export_id"), "created", normalize_text("club_name").alias("export_club"))
    old = F.col("export_id").isNotNull() & (F.col("created").isNull() | (F.col("created") < start))
    first = F.min(F.when(old, F.struct(F.col("export_club").isNull().alias("unnamed"), "export_club"))).alias("first")
    open_ids = found.where(F.col("held").isNull()).select("result_id", "member_id", "race_date")
    by_export = (open_ids.join(export, F.col("member_id") == F.col("export_id")).groupBy("result_id").agg(first))
    club_name = F.when(F.col("held").isNotNull(), normalize_text(F.col("held.club"))).otherwise(F.col("first.export_club"))
    source = F.when(F.col("held").isNotNull(), "update").when(F.col("first").isNotNull(), "export").otherwise("none")
    return (found.join(by_export, "result_id", "left")
            .select("result_id", "member_id", "race_date", source.alias("source"), club_name.alias("club_name"))
            .withColumn("is_member", F.coalesce(F.col("club_name").contains(club), F.lit(False))))


def check_race_distances(loaded: DataFrame, stored: DataFrame, tolerance: float = 0.2) -> DataFrame:
    """Races whose distance is missing or does not fit how fast their runners usually run.

    A runner's usual pace is the median over the stored results; a finish time
    divided by it estimates the distance of the race.
    """
    pace = F.col("time_s") / F.col("distance_km")
    usable = (F.col("time_s") > 0) & (F.col("distance_km") > 0) & (F.col("distance_km") < math.inf)
    usual = stored.where(usable & F.col("name").isNotNull()).groupBy("name").agg(F.median(pace).alias("pace"))
    estimate = F.when(F.col("time_s") > 0, F.col("time_s") / F.col("pace"))
    km = F.col("distance_km")
    return (loaded.join(usual, "name", "left").withColumn("estimate", estimate)
            .groupBy("race", "distance_km").agg(F.count(F.lit(1)).alias("n_results"), F.count("estimate").alias("n_estimates"),
                                                F.median("estimate").alias("implied_km"))
            .withColumn("verdict", F.when(F.col("n_estimates") == 0, "unknown").when(km.isNull(), "missing")
                        .when(F.abs(F.col("implied_km") - km) > tolerance * km, "suspect").otherwise("ok")))
