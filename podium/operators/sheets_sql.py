"""Reference SQL (DuckDB) for the per-sheet jobs."""

_IS_HEADER = ("len(list_filter(cells, lambda c: starts_with(lower(c), 'club') "
              "OR starts_with(lower(c), 'teamname'))) > 0")
_N_CELLS = "len(list_filter(cells, lambda c: c IS NOT NULL))"

DETECT_HEADER_ROW_SQL = f"""
SELECT path, sheet,
       CAST(min(CASE WHEN row_idx <= 20 AND {_IS_HEADER} THEN row_idx END) AS INTEGER)
         AS header_row
FROM sheet_rows GROUP BY path, sheet
"""

DROP_SPARSE_ROWS_SQL = f"""
SELECT path, sheet, row_idx, CAST({_N_CELLS} AS INTEGER) AS n_cells
FROM sheet_rows WHERE {_N_CELLS} >= 2
"""

TAG_RACE_SQL = """
SELECT path, sheet, min(book) || '_' || sheet AS race,
       TRY_CAST(string_split(path, '/')[-3] AS INTEGER) AS race_year
FROM sheet_rows GROUP BY path, sheet
"""

NORMALIZE_TEXT_SQL = """
SELECT path, sheet, row_idx,
  list_transform(cells, lambda c: trim(regexp_replace(lower(c), '[\\s\\x0B\\x{85}\\p{Z}]+', ' ', 'g')))
    AS cells
FROM sheet_rows
"""

SHEETS_SQL = {
    "detect_header_row": DETECT_HEADER_ROW_SQL,
    "drop_sparse_rows": DROP_SPARSE_ROWS_SQL,
    "tag_race": TAG_RACE_SQL,
    "normalize_text": NORMALIZE_TEXT_SQL,
}
