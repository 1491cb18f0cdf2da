"""Streams end the same whatever the order and batching, and after a stop."""

import datetime as dt
import random

import pytest
from podium.session import scratch_path
from podium.streaming import loaders, run_to_end

UPDATES = ("update_id long, recorded_at timestamp, ID long, FirstName string, Surname string, Identification_Code string, "
           "Club_Name string")


def write_files(spark, rows, schema, folder, files, first=0):
    for i in range(files):
        part = spark.createDataFrame(rows[i::files], schema)
        part.coalesce(1).write.mode("append").parquet(f"{folder}/part={first + i}")


def test_member_updates_in_any_order_and_after_a_stop(spark):
    rng = random.Random(4)
    # Register records made up for the test: corrections, leavers, people who come back, equal times.
    rows = [(i, dt.datetime(2020, 1, 1 + rng.randrange(9)), rng.randrange(12), rng.choice(["Ann ", None, "BEN"]), f"s{i}", None,
             rng.choice(["Kestrel  Park AC", "Other AC", None, "KESTREL PARK"])) for i in range(60)]
    want = {}
    for person in {r[2] for r in rows}:
        own = [r for r in rows if r[2] == person]
        newest = max(own, key=lambda r: (r[1], r[0]))
        if "kestrel" in (newest[6] or "").lower():
            want[person] = newest[4], newest[1], len(own), "corrected" if person < 6 else "new"
    register = spark.createDataFrame([(i,) for i in range(6)], "ID long")
    for files in (1, 3):
        rng.shuffle(rows)
        run = scratch_path(spark, "updates-test")
        for half in (rows[:20], rows[20:]):  # the second run goes on from the first one's checkpoint
            write_files(spark, half, UPDATES, f"{run}/source", files, first=len(half))
            schema = spark.createDataFrame([], UPDATES).schema
            run_to_end(loaders.stream_member_updates(spark, f"{run}/source/*", schema, f"{run}/changes", f"{run}/checkpoint", None if files == 1 else 2))
            got = loaders.publish_members(spark, f"{run}/changes", register, f"{run}/members")
        assert {r["id"]: (r["surname"], r["recorded_at"], r["n_records"], r["change"]) for r in got.collect()} == want
