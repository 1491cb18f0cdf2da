"""Runner names by licence and race distances by pace, on small made-up results."""

from podium.operators import runners as RU


def test_race_distance_is_judged_by_usual_pace(spark):
    stored = [("ann", 3000, 10.0), ("ann", 6400, 20.0), ("ann", 3300, 10.0), ("bob", 4000, 10.0), ("bob", 100, 0.0), ("cy", None, 5.0)]
    loaded = [("right", 10.0, "ann", 3200), ("right", 10.0, "bob", 4100), ("wrong", 10.0, "ann", 6600), ("none", None, "bob", 2000),
              ("new", 5.0, "cy", 900), ("new", 5.0, "ann", None)]
    got = RU.check_race_distances(spark.createDataFrame(loaded, "race string, distance_km double, name string, time_s long"),
                                  spark.createDataFrame(stored, "name string, time_s long, distance_km double"))
    got = {r["race"]: (r["n_results"], r["n_estimates"], r["verdict"]) for r in got.collect()}
    assert got == {"right": (2, 2, "ok"), "wrong": (1, 1, "suspect"), "none": (1, 1, "missing"), "new": (2, 0, "unknown")}
