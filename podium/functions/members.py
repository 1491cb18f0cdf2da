"""Member export fields: nationality spellings, dates, creation times, flags."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from podium.functions.text import _col

# Nationality corrections: the first substring found decides the value.
NATIONALITY_RULES = [
    ("germa", "german"),
    ("malaw", "malawian"),
    ("rsa", "south african"),
    ("south africa", "south african"),
    ("zimba", "zimbabwean"),
    ("america", "united states"),
]
# An exact value that also means south african.
NATIONALITY_ZERO = ("0", "south african")

TRUE_WORDS = ["true", "1", "yes"]
FALSE_WORDS = ["false", "0", "no"]


def normalize_nationality(c) -> Column:
    c = _col(c)
    expr = F.when(c.isNull(), F.lit(None).cast("string"))
    for needle, value in NATIONALITY_RULES:
        expr = expr.when(F.contains(c, F.lit(needle)), F.lit(value))
    expr = expr.when(c == NATIONALITY_ZERO[0], F.lit(NATIONALITY_ZERO[1])).otherwise(c)
    return F.when(~expr.rlike("[0-9]"), expr)


def parse_birthdate(c) -> Column:
    c = _col(c)
    # a date written with slashes or dashes; anything else is null
    slashed = F.when(c.rlike(r"^[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}$"), F.regexp_replace(c, "/", "-"))
    dashed = F.when(c.rlike(r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"), c)
    return F.coalesce(slashed, dashed).try_cast("date")


def parse_created(c) -> Column:
    """``yyyyMMddHHmmss`` exactly (14 digits, a valid date-time), else null."""
    c = _col(c)
    return F.when(c.rlike(r"^[0-9]{14}$"),
                  F.try_to_timestamp(c, F.lit("yyyyMMddHHmmss")).cast("timestamp_ntz"))


def parse_flag(c) -> Column:
    c = _col(c)
    return (F.when(c.isin(*TRUE_WORDS), F.lit(True))
            .when(c.isin(*FALSE_WORDS), F.lit(False)))


# Windows file times count 100-nanosecond ticks from this instant.
FILETIME_EPOCH = _dt.datetime(1601, 1, 1)


def filetime_to_timestamp(ticks) -> Column:
    """Windows file-time ticks to a timestamp without time zone; 0 is null."""
    t = _col(ticks).cast("long")
    # exact integer division: a double would lose the last microsecond
    micros = F.floor(t.cast("decimal(20,0)") / F.lit(10)).cast("long")
    return F.when(t.isNotNull() & (t != 0), F.timestamp_add(
        "MICROSECOND", micros, F.lit(FILETIME_EPOCH).cast("timestamp_ntz")))
