"""Reference SQL (DuckDB) for the result-file and calendar jobs."""

_FILE = "string_split(path, '/')[-1]"
_BOOK = f"regexp_replace({_FILE}, '\\.[^.]*$', '')"

SCAN_RESULT_FILES_SQL = f"""
SELECT path, TRY_CAST(string_split(path, '/')[-3] AS INTEGER) AS year,
       string_split(path, '/')[-2] AS month,
       CAST(CASE WHEN list_position(['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep',
                                     'Oct','Nov','Dec'], string_split(path, '/')[-2]) > 0
            THEN list_position(['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep',
                                'Oct','Nov','Dec'], string_split(path, '/')[-2]) END AS INTEGER)
         AS month_num,
       {_FILE} AS file_name, {_BOOK} AS book,
       CASE WHEN contains({_FILE}, '.') THEN string_split({_FILE}, '.')[-1] END AS extension,
       length
FROM result_files
"""

DUPLICATE_BOOK_NAMES_SQL = f"""
SELECT book, CAST(count(*) AS INTEGER) AS n_paths, list_sort(list(path)) AS paths
FROM (SELECT DISTINCT {_BOOK} AS book, path FROM result_files)
GROUP BY book HAVING count(*) >= 2
"""

LIST_UNREADABLE_FILES_SQL = f"""
SELECT path, CASE WHEN ends_with({_FILE}, '.xls') THEN 'legacy_format'
                  WHEN length = 0 THEN 'empty' ELSE 'corrupt' END AS reason
FROM result_files WHERE path NOT IN (SELECT path FROM sheet_rows)
"""

FILETIME_TO_TIMESTAMP_SQL = """
SELECT path, CASE WHEN modified_filetime IS NULL OR modified_filetime = 0 THEN NULL
                  ELSE TIMESTAMP '1601-01-01 00:00:00' + to_microseconds(modified_filetime // 10)
             END AS modified
FROM result_files
"""

_HREF = """<a\\s[^>]*?href\\s*=\\s*(?:"([^"]*)"|'([^']*)')"""

HARVEST_RESULT_LINKS_SQL = f"""
WITH l AS (
  SELECT CAST(regexp_extract(url, '[?&]year=([0-9]+)', 1) AS INTEGER) AS year,
         CAST(regexp_extract(url, '[?&]month=([0-9]+)', 1) AS INTEGER) AS month,
         unnest(list_concat(regexp_extract_all(html, '{_HREF.replace("'", "''")}', 1),
                            regexp_extract_all(html, '{_HREF.replace("'", "''")}', 2))) AS link
  FROM calendar_pages)
SELECT DISTINCT year, month, link, string_split(link, '/')[-1] AS file_name FROM l
WHERE link <> '' AND (ends_with(link, '.xlsx') OR ends_with(link, '.xls') OR ends_with(link, '.csv'))
  AND (year < 2020 OR (year = 2020 AND month <= 6))
"""

PENDING_DOWNLOADS_SQL = f"""
WITH l AS ({HARVEST_RESULT_LINKS_SQL}), bad AS ({LIST_UNREADABLE_FILES_SQL}),
p AS (SELECT l.*, '/data/results/' || year || '/' || ['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec'][month]
             || '/' || file_name AS path FROM l)
SELECT p.*, CASE WHEN f.path IS NULL THEN 'missing' WHEN f.length = 0 THEN 'empty' ELSE 'corrupt' END AS status
FROM p LEFT JOIN result_files f ON f.path = p.path LEFT JOIN bad ON bad.path = p.path
WHERE f.path IS NULL OR f.length = 0 OR bad.reason = 'corrupt'
"""

FILES_SQL = {
    "pending_downloads": PENDING_DOWNLOADS_SQL,
    "scan_result_files": SCAN_RESULT_FILES_SQL,
    "duplicate_book_names": DUPLICATE_BOOK_NAMES_SQL,
    "list_unreadable_files": LIST_UNREADABLE_FILES_SQL,
    "filetime_to_timestamp": FILETIME_TO_TIMESTAMP_SQL,
    "harvest_result_links": HARVEST_RESULT_LINKS_SQL,
}
