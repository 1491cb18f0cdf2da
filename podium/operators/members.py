"""Member register: header cleaning, ambiguity removal, typing, names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from podium.functions.members import (normalize_nationality, parse_birthdate,
                                      parse_created, parse_flag)
from podium.functions.text import clean_full_name, full_name, normalize_text
from podium.schemas import MEMBER_COLUMNS, MEMBER_TEXT_COLUMNS

# Header renames after lower-casing (the export misspells one header).
HEADER_RENAMES = {"langauge": "language"}
UNNAMED_PREFIX = "unnamed"
NAME_TRIPLE = ["firstname", "secondname", "surname"]
ID_CODE = "identification_code"
DEFAULT_MEMBER_CLUB = "kestrel park"


def clean_header(name: str) -> str | None:
    """Clean name of one export header, or None for unnamed index columns."""
    low = name.lower()
    if low.startswith(UNNAMED_PREFIX):
        return None
    return HEADER_RENAMES.get(low, low)


def column_name_report(spark: SparkSession, export: DataFrame) -> DataFrame:
    """One row per export column: position, original, clean name, kept."""
    rows = [(i, c, clean_header(c), clean_header(c) is not None)
            for i, c in enumerate(export.columns)]
    schema = T.StructType([T.StructField("position", T.IntegerType()),
                           T.StructField("original", T.StringType()),
                           T.StructField("clean", T.StringType()),
                           T.StructField("kept", T.BooleanType())])
    return spark.createDataFrame(rows, schema)


def clean_column_names(export: DataFrame) -> DataFrame:
    """Rename headers to their clean names and drop unnamed columns."""
    return export.select(*[F.col(f"`{c}`").alias(clean_header(c))
                           for c in export.columns if clean_header(c) is not None])


def normalize_member_text(members: DataFrame) -> DataFrame:
    """normalize_text on every text column; other columns unchanged."""
    types = dict(members.dtypes)
    return members.select(*[normalize_text(c).alias(c) if types[c] == "string" else F.col(c)
                            for c in members.columns])


def keep_club(members: DataFrame, club: str = DEFAULT_MEMBER_CLUB) -> DataFrame:
    """Rows whose club name contains ``club`` (null is false)."""
    return members.where(F.coalesce(F.contains("club_name", F.lit(club)), F.lit(False)))


def _ambiguous_keys(members: DataFrame, key: list[str]) -> DataFrame:
    return (members.groupBy(*key).agg(F.count(F.lit(1)).alias("_n"))
            .where(F.col("_n") > 1).drop("_n"))


def _anti_null_safe(df: DataFrame, keys: DataFrame, key: list[str]) -> DataFrame:
    k = keys.select(*[F.col(c).alias(f"_k_{c}") for c in key])
    cond = None
    for c in key:
        e = df[c].eqNullSafe(k[f"_k_{c}"])
        cond = e if cond is None else (cond & e)
    return df.join(k, cond, "left_anti")


def drop_ambiguous_members(members: DataFrame, nulls_equal: bool = True) -> DataFrame:
    """Remove every row whose name triple or identification code is shared.

    Not a keep-one deduplication: all rows of a shared key go.  Keys are
    counted with grouped aggregates (combined map-side), and only the shared
    keys are joined back, so a key held by many rows, such as a missing
    code, does not gather its rows into one task.
    """
    out = members
    for key in (NAME_TRIPLE, [ID_CODE]):
        src = members if nulls_equal else members.dropna(subset=key)
        out = _anti_null_safe(out, _ambiguous_keys(src, key), key)
    return out


def member_outcomes(export: DataFrame, club: str = DEFAULT_MEMBER_CLUB) -> DataFrame:
    """(id, outcome) of every export record: ``loaded``, or the first reason why it is refused.

    The reasons are ``other club``, ``shared name`` and ``shared code``; the
    last two look at all records of the club, and nulls count as equal.
    """
    out = prepared_members(export)
    in_club = keep_club(out, club)
    reason = F.when(~F.coalesce(F.contains("club_name", F.lit(club)), F.lit(False)), "other club")
    for key, text in ((NAME_TRIPLE, "shared name"), ([ID_CODE], "shared code")):
        shared = _ambiguous_keys(in_club, key).select(*[F.col(c).alias(f"_{text}_{c}") for c in key],
                                                      F.lit(True).alias(text))
        same = F.lit(True)
        for c in key:
            same = same & F.col(c).eqNullSafe(F.col(f"_{text}_{c}"))
        out = out.join(shared, same, "left")
        reason = reason.when(F.col(text), text)
    return out.select("id", reason.otherwise("loaded").alias("outcome"))


def cast_member_types(members: DataFrame) -> DataFrame:
    """Dates, creation time and yes/no flags as real types; the rest stays text."""
    return (members
            .withColumn("birthdate", parse_birthdate("birthdate"))
            .withColumn("created", parse_created("created"))
            .withColumn("medical_aid", parse_flag("medical_aid"))
            .withColumn("disclaimer", parse_flag("disclaimer")))


def prepared_members(export: DataFrame) -> DataFrame:
    """Export rows with clean headers and normalised text, all rows kept."""
    return normalize_member_text(clean_column_names(export))


def build_members(export: DataFrame, club: str = DEFAULT_MEMBER_CLUB,
                  nulls_equal: bool = True) -> DataFrame:
    """Raw export to clean member rows of one club (stored member columns)."""
    m = keep_club(prepared_members(export), club)
    m = drop_ambiguous_members(m, nulls_equal)
    m = m.withColumn("nationality", normalize_nationality("nationality"))
    m = cast_member_types(m)
    return m.select(*[F.col(c) for c in MEMBER_COLUMNS])


def member_full_name(members: DataFrame) -> DataFrame:
    """Members with their display name (parts joined, null parts empty)."""
    return members.withColumn("full_name", full_name(*NAME_TRIPLE))


def member_match_names(members: DataFrame) -> DataFrame:
    """Members with their matching-ready name."""
    return members.withColumn("match_name", clean_full_name(*NAME_TRIPLE))


def nationality_table(export: DataFrame) -> DataFrame:
    """Distinct normalised nationality texts and their canonical value."""
    nat = prepared_members(export).select(F.col("nationality").alias("nationality_text"))
    return (nat.where(F.col("nationality_text").isNotNull()).distinct()
            .select("nationality_text",
                    normalize_nationality("nationality_text").alias("nationality")))


__all__ = ["MEMBER_TEXT_COLUMNS", "build_members", "clean_column_names",
           "column_name_report", "drop_ambiguous_members", "cast_member_types",
           "nationality_table", "member_full_name", "member_match_names",
           "prepared_members", "keep_club"]
