"""Result rows: typing, cleaning, required fields, keys and dense ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from podium.functions.distance import bucket_distance
from podium.functions.text import clean_licence, normalize_text, recode_sex
from podium.functions.times import clean_time, time_seconds
from podium.operators.distances import with_distances
from podium.operators.sheets import ROW_KEY, year_of_path
from podium.schemas import RESULT_COLUMNS, RESULT_KEY, RESULTS_SCHEMA
from podium.session import stage

TEXT_FIELDS = ["race", "pos", "name", "sex", "age", "cat", "lic_no"]

# Rows per numbering block: ids are assigned per block of a sheet, so even a
# sheet holding a large share of all rows is numbered by many tasks.
NUMBER_BLOCK_ROWS = 100_000


def int_of_text(c):
    """Integer value of a text such as '12' or '12.0', else null."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.rlike(r"^[0-9]+(\.0*)?$"),
                  (F.regexp_extract(c, r"^([0-9]+)", 1)).try_cast("int"))


def decimal_of_text(c):
    """The number in a text such as '41' or '41.0' as decimal(5,2), else null."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.rlike(r"^[0-9]+(\.[0-9]+)?$"), (c).try_cast("decimal(5,2)"))


def with_time_seconds(rows: DataFrame, time_col: str = "time") -> DataFrame:
    """Add ``time_s`` from a raw finish-time text column."""
    return rows.withColumn("time_s", time_seconds(clean_time(time_col)))


def missing_names(rows: DataFrame) -> DataFrame:
    """Rows to reject because they have no runner name."""
    return rows.where(F.col("name").isNull()).select(
        *ROW_KEY, F.lit("missing name").alias("reason"))


def validate_required(rows: DataFrame, strict: bool = False) -> DataFrame:
    """Report of rows without a name; in strict mode any such row is an error, raised here."""
    report = missing_names(rows)
    if strict and (first := report.first()) is not None:
        raise ValueError(f"row without a name: {first['path']} {first['sheet']} {first['row_idx']}")
    return report


def require_names(rows: DataFrame, strict: bool = False) -> DataFrame:
    """Rows that have a name; with ``strict`` a row without one fails the job."""
    if strict:
        return rows.withColumn("name", F.when(F.col("name").isNull(), F.raise_error(
            F.lit("row without a name"))).otherwise(F.col("name")))
    return rows.where(F.col("name").isNotNull())


def enrich_results(conformed: DataFrame, rules: DataFrame, strict: bool = False) -> DataFrame:
    """Conformed club rows to typed result rows (still keyed by sheet row).

    Times are repaired before any case folding; then names are required,
    text is normalised, sex codes spelt out, licences cut to their number and
    distances derived and banded.
    """
    df = with_time_seconds(conformed)
    df = require_names(df, strict)
    df = df.select(*ROW_KEY, "time_s",
                   *[normalize_text(c).alias(c) for c in TEXT_FIELDS])
    df = df.withColumn("sex", recode_sex("sex")).withColumn("lic_no", clean_licence("lic_no"))
    # the rows feed both the race-walk positions and the main plan: store them
    # instead of conforming every sheet twice
    df = stage(df, "conformed-results")
    df = with_distances(df, rules)
    return df.select(
        *ROW_KEY,
        F.lit(None).cast("long").alias("runner_contact_id"),
        int_of_text("pos").alias("pos"), "name", "race", "time_s", "sex",
        decimal_of_text("age").alias("age"), "cat", "lic_no",
        F.col("distance_km").cast("double").alias("distance_km"),
        year_of_path("path").alias("race_year"),
        bucket_distance(F.col("distance_km").cast("double")).alias("distance_cat"))


def first_per_key(df: DataFrame, key=RESULT_KEY, order=ROW_KEY) -> DataFrame:
    """One row per key (nulls equal), the first in ``order``.

    A grouped ``min_by`` combines map-side, so a key shared by a large share
    of the rows is reduced before the shuffle.
    """
    others = [c for c in df.columns if c not in key]
    packed = F.struct(*[F.col(c) for c in others])
    ordering = F.struct(*[F.col(c) for c in order])
    return (df.groupBy(*key).agg(F.min_by(packed, ordering).alias("_r"))
            .select(*key, "_r.*"))


def absent_keys(df: DataFrame, target: DataFrame, key=RESULT_KEY) -> DataFrame:
    """Rows of ``df`` whose key (nulls equal) is not in ``target``."""
    t = target.select(*[F.col(k).alias(f"_t_{k}") for k in key]).distinct()
    cond = None
    for k in key:
        c = df[k].eqNullSafe(t[f"_t_{k}"])
        cond = c if cond is None else (cond & c)
    return df.join(t, cond, "left_anti")


def number_rows(df: DataFrame, order=ROW_KEY, start=0, id_col: str = "id",
                group=("path", "sheet"), pos_col: str = "row_idx",
                block_rows: int = NUMBER_BLOCK_ROWS) -> DataFrame:
    """Dense ids ``start .. start+n-1`` in ``order``, without a global sort.

    Rows are counted per (sheet, block of row positions); a running sum over
    that small count table gives each block's first id, and a row's id adds
    its rank within its block.  Only the count table is ordered as a whole.
    """
    group = list(group)
    block = F.floor(F.col(pos_col) / block_rows).cast("long")
    keyed = df.withColumn("_blk", block)
    counts = keyed.groupBy(*group, "_blk").agg(F.count(F.lit(1)).alias("_n"))
    # the count table has one row per block, far fewer than rows
    running = Window.orderBy(*group, "_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*group, "_blk", F.coalesce(F.sum("_n").over(running),
                                                       F.lit(0)).alias("_off"))
    within = Window.partitionBy(*group, "_blk").orderBy(*order)
    start_col = start if hasattr(start, "alias") else F.lit(start)
    return (keyed.join(offsets, [*group, "_blk"])
            .withColumn(id_col, (start_col + F.col("_off") - 1
                                 + F.row_number().over(within)).cast("long"))
            .drop("_blk", "_off"))


def add_row_id(conformed: DataFrame) -> DataFrame:
    """Zero-based dense id of each conformed row in (path, sheet, row_idx) order."""
    return number_rows(conformed.select(*ROW_KEY)).select(*ROW_KEY, "id")


def next_id(target: DataFrame) -> int:
    """First unused id of a stored table (a one-value aggregate)."""
    m = target.agg(F.max("id")).first()[0]
    return 0 if m is None else int(m) + 1


def new_result_rows(enriched: DataFrame, target: DataFrame) -> DataFrame:
    """Rows to append, with their place in the sheets: first row per key, keys absent from the target, new ids."""
    fresh = absent_keys(first_per_key(enriched), target)
    return number_rows(fresh, start=next_id(target)).select(*ROW_KEY, *RESULT_COLUMNS)


def new_results(enriched: DataFrame, target: DataFrame) -> DataFrame:
    """Rows to append to the stored results."""
    return new_result_rows(enriched, target).select(*RESULT_COLUMNS)


def dedupe_results_by_key(results: DataFrame) -> DataFrame:
    """One row per (name, race, time_s), nulls equal: smallest id and row count."""
    return results.groupBy(*RESULT_KEY).agg(F.min("id").alias("id"),
                                            F.count(F.lit(1)).alias("n_rows"))


def conform_legacy_results(legacy: DataFrame) -> DataFrame:
    """Old-layout snapshot to the stored schema: new columns empty, retired dropped."""
    cols = []
    for f in RESULTS_SCHEMA.fields:
        if f.name in legacy.columns and f.name not in ("runner_contact_id",):
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return legacy.select(*cols)


def union_years(current: DataFrame, legacy: DataFrame) -> DataFrame:
    """Current rows plus conformed legacy rows, by column name, nothing removed."""
    return current.select(*RESULT_COLUMNS).unionByName(conform_legacy_results(legacy),
                                                       allowMissingColumns=True)
