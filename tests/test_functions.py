"""Literal cases for the native cleaning expressions."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from podium.functions import members as FM
from podium.functions import text as TX


def one(spark, expr, value, dtype="string"):
    df = spark.createDataFrame([(value,)], f"v {dtype}")
    return df.select(expr(F.col("v")).alias("r")).first()["r"]


def test_normalize_text_is_idempotent_and_unicode(spark):
    raw = "  Kestrel  PARK\t AC  "
    once = one(spark, TX.normalize_text, raw)
    assert once == "kestrel park ac"
    assert one(spark, TX.normalize_text, once) == once
    assert one(spark, TX.normalize_text, "ÉLAN") == "élan"
    assert one(spark, TX.normalize_text, "   ") == ""


@pytest.mark.parametrize("raw,lic", [("8023.0", "8023"), ("wp8023", "8023"), ("temp", ""),
                                     ("kzn86265", "86265"), ("8023", "8023"), (None, None)])
def test_clean_licence(spark, raw, lic):
    assert one(spark, TX.clean_licence, raw) == lic


@pytest.mark.parametrize("raw,nat", [("rsa (citizen)", "south african"), ("0", "south african"),
                                     ("1985/12/12", None), ("lesotho", "lesotho"),
                                     ("germany", "german"), ("10", None), (None, None)])
def test_normalize_nationality(spark, raw, nat):
    assert one(spark, FM.normalize_nationality, raw) == nat


def test_member_casts(spark):
    assert one(spark, FM.parse_created, "20200101120000") == dt.datetime(2020, 1, 1, 12, 0, 0)
    assert one(spark, FM.parse_created, "0") is None
    assert one(spark, FM.parse_created, "20201341120000") is None
    assert one(spark, FM.parse_birthdate, "1985/12/12") == dt.date(1985, 12, 12)
    assert one(spark, FM.parse_birthdate, "1985-12-12") == dt.date(1985, 12, 12)
    assert one(spark, FM.parse_birthdate, "12/12/1985") is None
    assert one(spark, FM.parse_flag, "yes") is True
    assert one(spark, FM.parse_flag, "0") is False
    assert one(spark, FM.parse_flag, "maybe") is None


def test_filetime(spark):
    assert one(spark, FM.filetime_to_timestamp, 132223104000000000, "long") == \
        dt.datetime(2020, 1, 1)
    assert one(spark, FM.filetime_to_timestamp, 0, "long") is None


def test_names(spark):
    df = spark.createDataFrame([("a", "", ""), (" Joe ", None, "NaN"), ("x", "none", "y")],
                               "f string, s string, l string")
    got = [r[0] for r in df.select(TX.clean_full_name("f", "s", "l")).collect()]
    assert got == ["a ", "Joe ", "x y"]
    full = [r[0] for r in df.select(TX.full_name("f", "s", "l")).collect()]
    assert full == ["a  ", " Joe   NaN", "x none y"]
