"""Conforming decoded result sheets into one table of club result rows.

Every sheet of every workbook arrives as rows of the sheet-row table
``(path, book, sheet, row_idx, cells)``; each sheet has its own layout.
The layout decisions (header row, headerless positional layout, club marker,
empty time columns, which cell holds which field) are made once per sheet by
aggregations that combine map-side, so a very large sheet never lands in a
single task.  The per-sheet table (one row per sheet) is then joined back to
the rows once; adaptive execution broadcasts it when it is small at run time
and splits skewed sheets otherwise.  All sheets run in one plan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.functions.text import normalize_text

# Header cells that mark a result list start with one of these words (any case).
CLUB_MARKERS = ["club", "teamname"]

# Rows searched for a header, zero-based and inclusive.
HEADER_SCAN_LAST_ROW = 20

# Headerless sheets of the fixed positional layout: their first rows carry both
# markers, and their cells 0-13 are these fields in this order.
POSITIONAL_MARKERS = ["Harbour Lights", "21km"]
POSITIONAL_SAMPLE_ROWS = 20
POSITIONAL_NAMES = ["Race", "Event", "Pos", "FirstName", "LastName", "Race No",
                    "Finish Status", "Time", "Age", "Category", "Category Pos",
                    "Gender", "Gender Pos", "Club"]

# Canonical result fields and their header aliases, in the order tried.
FIELD_ALIASES = {
    "time": ["TIME", "FINISH", "GUN FINISH", "NETTIME", "RACETIME", "ELAPSED_TIME",
             "FINISH TIME"],
    "pos": ["POS", "POSITION"],
    "lastname": ["LASTNAME", "SURNAME", "NAME 2", "LAST NAME"],
    "name": ["NAME", "PARTICIPANT"],
    "sex": ["SEX", "GENDER"],
    "lic_no": ["LIC NO", "LICENSE", "RACE NO", "RACE NUMBER", "RACENO", "RACENUMBER",
               "LICENSENR"],
    "cat": ["CAT", "CATEGORY"],
    "age": ["AGE"],
}

# Positional-layout cell index of each canonical field.
POSITIONAL_FIELDS = {"time": 7, "pos": 2, "sex": 11, "age": 8, "cat": 9, "lic_no": 5}
POSITIONAL_FIRST, POSITIONAL_LAST, POSITIONAL_CLUB, POSITIONAL_TIME = 3, 4, 13, 7

# Name-column combinations, applied in order; each one that a sheet fully has
# overwrites NAME, so later ones win and may build on an earlier NAME.
NAME_COMBINATIONS = [
    ["NAME", "SURNAME"],
    ["FIRSTNAME", "LASTNAME"],
    ["NAME", "NAME 2", "NAME 3"],
    ["FIRST NAME", "SURNAME", "SURNAME 2", "SURNAME 3"],
    ["FIRST NAME", "LAST NAME"],
]

# Header keywords of result fields, matched as substrings ignoring case.
RESULT_KEYWORDS = ["TIME", "FINISH", "FINISH TIME", "POS", "NAME", "AGE", "PARTICIPANT",
                   "SEX", "GENDER", "LIC NO", "LIC", "CAT", "LICENSE", "LICENSENR",
                   "RACE NO", "RACE NUMBER", "RACENO", "RACENUMBER", "ELAPSED_TIME"]

# Words of time columns (ignoring case).
TIME_WORDS = ["time", "finish"]

DEFAULT_CLUB_PATTERN = "kestrel|kpac"

SHEET_KEY = ["path", "sheet"]
ROW_KEY = ["path", "sheet", "row_idx"]


# --------------------------------------------------------------------------
# Cell predicates
# --------------------------------------------------------------------------

def _starts_with_marker(x: Column) -> Column:
    low = F.lower(x)
    cond = None
    for m in CLUB_MARKERS:
        c = F.startswith(low, F.lit(m))
        cond = c if cond is None else (cond | c)
    return F.coalesce(cond, F.lit(False))


def has_club_marker(cells) -> Column:
    """A cell of the row starts with a club marker word, any case, untrimmed."""
    return F.exists(F.col(cells) if isinstance(cells, str) else cells, _starts_with_marker)


def _has_cell_containing(cells: Column, text: str) -> Column:
    return F.exists(cells, lambda x: F.coalesce(F.contains(x, F.lit(text)), F.lit(False)))


def non_null_count(cells) -> Column:
    c = F.col(cells) if isinstance(cells, str) else cells
    return F.size(F.filter(c, lambda x: x.isNotNull()))


def year_of_path(path) -> Column:
    """Integer of the year folder in ``<root>/<year>/<Mon>/<file>``."""
    p = F.col(path) if isinstance(path, str) else path
    return (F.element_at(F.split(p, "/"), -3)).try_cast("int")


# --------------------------------------------------------------------------
# Per-sheet layout
# --------------------------------------------------------------------------

def sheet_summary(rows: DataFrame) -> DataFrame:
    """One row per sheet: header row and cells, club marker, positional test.

    A single aggregation over all rows; it combines map-side, so the shuffle
    carries one partial row per sheet and task, not the rows themselves.
    """
    cells = F.col("cells")
    is_header = (F.col("row_idx") <= HEADER_SCAN_LAST_ROW) & has_club_marker(cells)
    header_idx = F.when(is_header, F.col("row_idx"))
    both_markers = F.lit(True)
    for m in POSITIONAL_MARKERS:
        both_markers = both_markers & _has_cell_containing(cells, m)
    sampled = F.when(F.col("row_idx") < POSITIONAL_SAMPLE_ROWS, both_markers)
    return rows.groupBy(*SHEET_KEY).agg(
        F.min("book").alias("book"),
        F.min(header_idx).alias("header_row"),
        F.min_by(F.when(is_header, cells), header_idx).alias("header"),
        F.bool_or(has_club_marker(cells)).alias("has_marker"),
        F.coalesce(F.bool_and(sampled), F.lit(True)).alias("positional_markers"),
    )


def column_last_filled(rows: DataFrame) -> DataFrame:
    """Per sheet, a map from cell position to the last row with a non-null cell."""
    filled = (rows.select(*SHEET_KEY, "row_idx", F.posexplode("cells").alias("i", "v"))
              .where(F.col("v").isNotNull())
              .groupBy(*SHEET_KEY, "i").agg(F.max("row_idx").alias("last_row")))
    return filled.groupBy(*SHEET_KEY).agg(
        F.map_from_entries(F.collect_list(F.struct("i", "last_row"))).alias("last_filled"))


def _index_of(upper_header: Column, name: str) -> Column:
    """Zero-based position of the first header equal to ``name``, else -1."""
    return (F.array_position(upper_header, F.lit(name)) - 1).cast("int")


def sheet_layout(rows: DataFrame, with_time_check: bool = True) -> DataFrame:
    """Per-sheet layout: kind, field positions, club and time columns, status.

    ``kind`` is 'header' (a header row within rows 0-20), 'positional' (the
    fixed 14-column layout), or null.  ``status`` is 'ok' or the reason the
    sheet is skipped: 'no header row', 'no club marker', 'empty time column'.
    """
    s = sheet_summary(rows)
    if with_time_check:
        s = s.join(column_last_filled(rows), SHEET_KEY, "left")
    else:
        s = s.withColumn("last_filled", F.lit(None).cast("map<int,int>"))
    hdr = F.col("header")
    upper = F.transform(hdr, lambda h: F.upper(h))
    positions = F.sequence(F.lit(0), F.size(hdr) - 1)
    is_header = F.col("header_row").isNotNull()
    is_positional = ~is_header & F.col("positional_markers")
    kind = F.when(is_header, F.lit("header")).when(is_positional, F.lit("positional"))

    def header_positions(pred):
        return F.when(F.size(hdr) > 0, F.filter(positions, lambda i: pred(F.get(hdr, i)))) \
            .otherwise(F.array().cast("array<int>"))

    def has_any_word(x, words):
        low = F.lower(x)
        c = None
        for w in words:
            t = F.contains(low, F.lit(w))
            c = t if c is None else (c | t)
        return F.coalesce(c, F.lit(False))

    time_cols = F.when(is_header, header_positions(lambda h: has_any_word(h, TIME_WORDS))) \
        .otherwise(F.array(F.lit(POSITIONAL_TIME)))
    club_cols = F.when(is_header, header_positions(_starts_with_marker)) \
        .otherwise(F.array(F.lit(POSITIONAL_CLUB)))
    out = s.select(*SHEET_KEY, "book", "header_row", "header", "has_marker",
                   kind.alias("kind"), time_cols.alias("time_cols"),
                   club_cols.alias("club_cols"), "last_filled")
    hr = F.coalesce(F.col("header_row"), F.lit(-1))
    filled = F.forall(F.col("time_cols"), lambda i: F.coalesce(
        F.element_at(F.col("last_filled"), i), F.lit(-1)) > hr)
    selected = F.col("has_marker") | (F.col("kind") == "positional")
    status = (F.when(F.col("kind").isNull(), F.lit("no header row"))
              .when(~selected, F.lit("no club marker")))
    if with_time_check:
        status = status.when(~filled, F.lit("empty time column"))
    out = out.withColumn("status", status.otherwise(F.lit("ok")))
    # Field positions: for each canonical field, the positions of its names.
    up = F.transform(F.col("header"), lambda h: F.upper(h))
    is_pos = F.col("kind") == "positional"
    cols = []
    for field, names in FIELD_ALIASES.items():
        hdr_ix = F.array(*[_index_of(up, n) for n in names])
        pos_ix = F.array(*([F.lit(POSITIONAL_FIELDS.get(field, -1))]
                           + [F.lit(-1)] * (len(names) - 1)))
        cols.append(F.when(is_pos, pos_ix).otherwise(hdr_ix).alias(f"ix_{field}"))
    name_cols = sorted({n for combo in NAME_COMBINATIONS for n in combo} | {"PARTICIPANT"})
    name_ix = F.struct(*[_index_of(up, n).alias(n) for n in name_cols])
    return out.select("*", *cols, name_ix.alias("name_ix"))


def _cell(i: Column) -> Column:
    return F.get(F.col("cells"), i)


def _field(field: str) -> Column:
    n = len(FIELD_ALIASES[field])
    ix = F.col(f"ix_{field}")
    return F.coalesce(*[_cell(F.get(ix, F.lit(k))) for k in range(n)])


def _assembled_name() -> Column:
    """NAME built from the sheet's name columns (header sheets)."""
    ix = F.col("name_ix")

    def cell(n):
        return _cell(ix[n])

    def present(names):
        c = F.lit(True)
        for n in names:
            c = c & (ix[n] >= 0)
        return c

    def joined(parts):
        return F.concat_ws(" ", *[F.coalesce(p, F.lit("")) for p in parts])

    name = cell("NAME")
    applied = F.lit(False)
    for combo in NAME_COMBINATIONS:
        parts = [name if n == "NAME" else cell(n) for n in combo]
        ok = present(combo)
        name = F.when(ok, joined(parts)).otherwise(name)
        applied = applied | ok
    return F.when(applied, name).otherwise(F.coalesce(cell("NAME"), cell("PARTICIPANT")))


def _row_name() -> Column:
    positional = F.concat_ws(" ", F.coalesce(_cell(F.lit(POSITIONAL_FIRST)), F.lit("")),
                             F.coalesce(_cell(F.lit(POSITIONAL_LAST)), F.lit("")))
    return F.when(F.col("kind") == "positional", positional).otherwise(_assembled_name())


def _club_match(pattern: str) -> Column:
    """First club-column cell of the row that mentions the club, else null."""
    pat = f"(?i)({pattern})"
    cands = F.transform(F.col("club_cols"), lambda i: _cell(i))
    return F.get(F.filter(cands, lambda x: F.coalesce(x.rlike(pat), F.lit(False))), 0)


def _is_data_row() -> Column:
    return (F.col("kind") == "positional") | (F.col("row_idx") > F.col("header_row"))


def rows_with_layout(rows: DataFrame, layout: DataFrame) -> DataFrame:
    """Attach each sheet's layout to its rows (the one join of the row table)."""
    return rows.join(layout.drop("book"), SHEET_KEY, "inner")


# --------------------------------------------------------------------------
# Operators, each one plan over all sheets
# --------------------------------------------------------------------------

def detect_header_row(rows: DataFrame) -> DataFrame:
    """Header row of each sheet: earliest of rows 0-20 with a club-marker cell."""
    return sheet_summary(rows).select(*SHEET_KEY, "header_row")


def apply_positional_header(rows: DataFrame) -> DataFrame:
    """Rows of headerless positional-layout sheets with a field-name -> cell map."""
    layout = sheet_layout(rows, with_time_check=False).where(F.col("kind") == "positional")
    names = F.array(*[F.lit(n) for n in POSITIONAL_NAMES])
    entries = F.transform(F.sequence(F.lit(0), F.lit(len(POSITIONAL_NAMES) - 1)),
                          lambda i: F.struct(F.get(names, i).alias("k"),
                                             _cell(i).alias("v")))
    record = F.map_from_entries(F.filter(entries, lambda e: e["v"].isNotNull()))
    return (rows_with_layout(rows, layout.select(*SHEET_KEY, "kind"))
            .select(*ROW_KEY, record.alias("record")))


def drop_sparse_rows(rows: DataFrame, min_cells: int = 2) -> DataFrame:
    """Rows with at least ``min_cells`` non-null cells (empty text counts)."""
    n = non_null_count("cells")
    return rows.select(*ROW_KEY, n.cast("int").alias("n_cells")).where(F.col("n_cells") >= min_cells)


def select_result_sheets(rows: DataFrame) -> DataFrame:
    """Sheets carrying the club marker anywhere, or of the positional layout."""
    layout = sheet_layout(rows, with_time_check=False)
    return layout.where(F.col("has_marker") | (F.col("kind") == "positional")) \
        .select(*SHEET_KEY)


def drop_empty_time_sheets(rows: DataFrame) -> DataFrame:
    """Sheets (with a header or positional) whose every time column has a value."""
    layout = sheet_layout(rows)
    hr = F.coalesce(F.col("header_row"), F.lit(-1))
    filled = F.forall(F.col("time_cols"), lambda i: F.coalesce(
        F.element_at(F.col("last_filled"), i), F.lit(-1)) > hr)
    return (layout.where(F.col("kind").isNotNull() & filled)
            .select(*SHEET_KEY, F.size("time_cols").cast("int").alias("n_time_columns")))


def select_columns_by_pattern(rows: DataFrame, keywords=None) -> DataFrame:
    """Header cells whose text contains a result-field keyword (any case)."""
    keywords = keywords or RESULT_KEYWORDS
    summary = sheet_summary(rows).where(F.col("header_row").isNotNull())
    cols = summary.select(*SHEET_KEY, F.posexplode("header").alias("column_idx", "header"))
    up = F.upper(F.col("header"))
    cond = F.lit(False)
    for k in keywords:
        cond = cond | F.coalesce(F.contains(up, F.lit(k.upper())), F.lit(False))
    return cols.where(cond).select(*SHEET_KEY, F.col("column_idx").cast("int"), "header")


def filter_club(rows: DataFrame, pattern: str = DEFAULT_CLUB_PATTERN) -> DataFrame:
    """Data rows whose club cell mentions the club (first matching cell kept)."""
    layout = sheet_layout(rows, with_time_check=False).where(F.col("kind") == "header")
    joined = rows_with_layout(rows, layout)
    return (joined.where(_is_data_row())
            .select(*ROW_KEY, _club_match(pattern).alias("club"))
            .where(F.col("club").isNotNull()))


def assemble_name(rows: DataFrame) -> DataFrame:
    """One runner name per data row from the sheet's name columns."""
    layout = sheet_layout(rows, with_time_check=False).where(F.col("kind") == "header")
    joined = rows_with_layout(rows, layout)
    return (joined.where(_is_data_row() & (non_null_count("cells") >= 2))
            .select(*ROW_KEY, _assembled_name().alias("name")))


def canonicalize_columns(rows: DataFrame) -> DataFrame:
    """Canonical result fields of each data row through the alias list."""
    layout = sheet_layout(rows, with_time_check=False).where(F.col("kind") == "header")
    joined = rows_with_layout(rows, layout)
    fields = ["time", "pos", "lastname", "name", "sex", "lic_no", "cat", "age"]
    return (joined.where(_is_data_row() & (non_null_count("cells") >= 2))
            .select(*ROW_KEY, *[_field(f).alias(f) for f in fields]))


def tag_race(rows: DataFrame) -> DataFrame:
    """Race label (book '_' sheet) and season year of every sheet."""
    return (rows.groupBy(*SHEET_KEY).agg(F.min("book").alias("book"))
            .select(*SHEET_KEY, F.concat_ws("_", "book", "sheet").alias("race"),
                    year_of_path("path").alias("race_year")))


def sheet_report(rows: DataFrame) -> DataFrame:
    """Every sheet with its layout kind and 'ok' or the reason it is skipped."""
    return sheet_layout(rows).select(*SHEET_KEY, "kind", "header_row", "status")


def _runner_rows(rows: DataFrame, layout: DataFrame | None = None) -> DataFrame:
    """Data rows of the kept sheets with at least two non-null cells, and their layout."""
    kept = (sheet_layout(rows) if layout is None else layout).where(F.col("status") == "ok")
    return rows_with_layout(rows, kept).where(_is_data_row() & (non_null_count("cells") >= 2))


def race_entries(rows: DataFrame) -> DataFrame:
    """Everyone in the kept sheets, whatever their club: path, sheet, race_year, club, time.

    ``club`` is the first filled club cell of the row in normal spelling, or null.
    """
    clubs = F.transform(F.col("club_cols"), lambda i: normalize_text(_cell(i)))
    return _runner_rows(rows).select(*SHEET_KEY, year_of_path("path").alias("race_year"),
                                     F.get(F.filter(clubs, lambda c: c != ""), F.lit(0)).alias("club"), _field("time").alias("time"))


CONFORMED_COLUMNS = ["path", "sheet", "row_idx", "race", "pos", "name", "time", "sex",
                     "age", "cat", "lic_no"]


def conform_result_sheets(rows: DataFrame, club_pattern: str = DEFAULT_CLUB_PATTERN,
                          layout: DataFrame | None = None) -> DataFrame:
    """All sheets, whatever their layout, as raw club result rows.

    Kept sheets have a header row or the positional layout, carry the club
    marker and have no empty time column.  Kept rows are data rows with at
    least two non-null cells whose club cell mentions the club.  Values are
    the cell texts unchanged.
    """
    out = _runner_rows(rows, layout).where(_club_match(club_pattern).isNotNull())
    return out.select(
        *ROW_KEY,
        F.concat_ws("_", "book", "sheet").alias("race"),
        _field("pos").alias("pos"), _row_name().alias("name"), _field("time").alias("time"),
        _field("sex").alias("sex"), _field("age").alias("age"), _field("cat").alias("cat"),
        _field("lic_no").alias("lic_no"))
