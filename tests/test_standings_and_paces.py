"""Club standings, times at new distances and empty downloads, on small made-up tables."""

import os
import random
import tempfile
from collections import defaultdict
from statistics import median

from podium.operators import paces as PA
from podium.operators import sheets as S
from podium.operators import standings as SD
from podium.schemas import SHEET_ROWS_SCHEMA

NAMES = "spelling string, club string"


def test_standings_equal_brute_force(spark):
    rng = random.Random(4)
    clubs = ["kestrel", "kpac", "valley ac", "no club", None, "hill tc"]
    names = {"kpac": "kestrel", "kestrel": "kestrel", "no club": None}
    rows = [(f"/r/{year}/Mar/a{book}.xlsx", sheet, year, rng.choice(clubs), rng.choice(["45:30", "45:31", "1:02:03", "DNF", None, "50:00"]))
            for year in (2019, 2020) for book in range(3) for sheet in ("5km", "10km") for _ in range(rng.randint(0, 25))]
    seconds = {"45:30": 2730, "45:31": 2731, "1:02:03": 3723, "50:00": 3000}
    races, want = defaultdict(list), defaultdict(lambda: [0, 0, set()])
    for path, sheet, year, club, time in rows:
        if time in seconds:
            races[path, sheet, year].append((names.get(club, club), seconds[time]))
    for race, field in races.items():
        for club, time in field:
            if club is not None:
                one = want[race[2], club]
                one[0] += len(field) - sum(t < time for _, t in field)
                one[1] += 1
                one[2].add(race)
    want = {k: (1 + sum(o[0] > v[0] for (y, _), o in want.items() if y == k[0]), v[0], v[1], len(v[2])) for k, v in want.items()}
    got = SD.club_standings(spark.createDataFrame(rows, "path string, sheet string, race_year int, club string, time string"),
                            spark.createDataFrame(list(names.items()), NAMES)).collect()
    assert {(r[0], r[1]): tuple(r)[2:] for r in got} == want and len(got) == len(want)


def test_entries_keep_every_club(spark):
    header = ["Pos", "Name", "Club", "Club 2", "Time"]
    cells = [header, ["1", "Ann", " Valley  AC", "Kestrel", "40:00"], ["2", "Bob", " ", "KPAC", "41:00"], ["3", "Cy", None, None, "42:00"],
             ["only one cell", None, None, None, None]]
    rows = spark.createDataFrame([("/r/2019/Mar/a.xlsx", "a", "10km", i, c) for i, c in enumerate(cells)], SHEET_ROWS_SCHEMA)
    got = sorted((r["time"], r["club"], r["race_year"]) for r in S.race_entries(rows).collect())
    assert got == [("40:00", "valley ac", 2019), ("41:00", "kpac", 2019), ("42:00", None, 2019)]


def test_new_distances_are_predicted_from_own_pace(spark):
    rng = random.Random(9)
    slower = {5.0: 1.0, 10.0: 1.05, 21.1: 1.12, 42.2: 1.25}
    rows, hidden = [], {}
    for i in range(400):
        level = rng.uniform(240, 480)
        for km, factor in slower.items():
            time = round(level * km * factor * rng.uniform(0.98, 1.02))
            if rng.random() < 0.5 or km == 5.0:
                rows.append((f"r{i}", km, time))
            else:
                hidden[f"r{i}", km] = time
    odd = [(None, 5.0, 900), ("late", 5.0, None), ("zero", 5.0, 0), ("far", float("inf"), 900), ("nan", float("nan"), 900), ("none", None, 900)]
    schema = "name string, distance_km double, time_s long"
    got = PA.predict_new_distances(spark.createDataFrame(rows + odd, schema)).collect()
    found = {(r["name"], r["distance_km"]): r["predicted_s"] for r in got}
    assert found.keys() == hidden.keys() and len(got) == len(found)
    assert median(abs(found[k] / t - 1) for k, t in hidden.items()) < 0.02
    assert {r["name"]: r["n_results"] for r in got} == {n: sum(row[0] == n for row in rows) for n, _ in hidden}
    assert not PA.predict_new_distances(spark.createDataFrame([], schema)).collect()
