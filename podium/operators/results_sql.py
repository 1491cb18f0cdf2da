"""Reference SQL (DuckDB) for the stored-results jobs."""

# H:MM:SS of a seconds column, hours unpadded.
_HMS = ("CASE WHEN time_s IS NULL THEN NULL ELSE printf('%d:%02d:%02d', time_s // 3600, "
        "(time_s % 3600) // 60, time_s % 60) END")

FORMAT_DURATION_SQL = f"SELECT id, time_s, {_HMS} AS time FROM race_results"

BUCKET_DISTANCE_SQL = """
SELECT id, distance_km,
  CASE WHEN distance_km >= 1 AND distance_km <= 5 THEN '(0.999, 5.0]'
       WHEN distance_km > 5 AND distance_km <= 10 THEN '(5.0, 10.0]'
       WHEN distance_km > 10 AND distance_km <= 21 THEN '(10.0, 21.0]'
       WHEN distance_km > 21 AND distance_km <= 42 THEN '(21.0, 42.0]'
       WHEN distance_km > 42 AND distance_km <= 50 THEN '(42.0, 50.0]'
       WHEN distance_km > 50 AND distance_km <= 100 THEN '(50.0, 100.0]' END AS distance_cat
FROM race_results
"""

DEDUPE_RESULTS_BY_KEY_SQL = """
SELECT name, race, time_s, min(id) AS id, count(*) AS n_rows
FROM race_results GROUP BY name, race, time_s
"""

DISTINCT_NAMES_SQL = """
SELECT name, count(*) AS n_rows FROM race_results WHERE name IS NOT NULL GROUP BY name
"""


def _top(sex_filter: str) -> str:
    return f"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY time_s ASC NULLS LAST, id) AS INTEGER) AS rank,
         id, pos, name, race, time_s, {_HMS} AS time, sex
  FROM race_results WHERE race ILIKE '%metro%' {sex_filter}
) WHERE rank <= 10
"""


TOP_FINISHERS_SQL = _top("AND sex = 'female'")
TOP_FINISHERS_OPEN_SQL = _top("")

TOP_FINISHERS_PER_RACE_SQL = """
SELECT race, sex, CAST(rank AS INTEGER) AS rank, id, name, time_s FROM (
  SELECT race, sex, id, name, time_s,
         row_number() OVER (PARTITION BY race, sex ORDER BY time_s, id) AS rank
  FROM race_results
  WHERE race IS NOT NULL AND sex IS NOT NULL AND time_s IS NOT NULL
) WHERE rank <= 3
"""

_FIRST_NAME = "(SELECT name FROM race_results WHERE name IS NOT NULL ORDER BY id LIMIT 1)"

FILTER_RUNNER_SQL = f"""
SELECT id, name, race, time_s FROM race_results
WHERE contains(lower(name), lower(string_split({_FIRST_NAME}, ' ')[-1]))
"""

MATCHED_RUNNER_SUMMARY_SQL = f"""
WITH q AS (SELECT string_split({_FIRST_NAME}, ' ')[1] AS w),
names AS (SELECT DISTINCT name FROM race_results, q WHERE contains(lower(name), lower(q.w))),
agg AS (SELECT count(*) AS n, list_sort(list(name)) AS names FROM names)
SELECT q.w AS q, CAST(n AS INTEGER) AS n_names, names,
  CASE WHEN n = 1 THEN 'Results for ' || names[1]
       ELSE 'Runners ' || array_to_string(names[1:n - 1], ', ') || ', and ' || names[n]
            || ' have been included in the prediction. If this is incorrect, '
            || 'try using a full name search.' END AS title
FROM agg, q WHERE n > 0
"""

# Trigram set of a text, as a DuckDB list expression over column {x}.
_TRIGRAMS = ("list_distinct(flatten(list_transform(regexp_extract_all(lower({x}), "
             "'[\\p{{L}}\\p{{Nd}}]+'), lambda w: list_transform(range(1, length(w) + 2), "
             "lambda i: substr('  ' || w || ' ', i, 3)))))")

SEARCH_RESULTS_SQL = f"""
WITH q AS (SELECT {_TRIGRAMS.format(x=_FIRST_NAME)} AS qg),
r AS (SELECT id, pos, name, race, time_s, sex, {_TRIGRAMS.format(x='name')} AS g
      FROM race_results WHERE name IS NOT NULL),
s AS (SELECT r.*, len(list_intersect(g, qg)) AS inter,
             len(g) + len(qg) - len(list_intersect(g, qg)) AS uni FROM r, q)
SELECT id, pos, name, race, time_s, sex, CAST(inter AS DOUBLE) / uni AS similarity
FROM s WHERE uni > 0 AND 10 * inter >= 3 * uni
"""

RUNNER_DISTANCE_HISTORY_SQL = """
SELECT name, distance_cat,
  CAST(count(time_s) AS INTEGER) AS n_races,
  coalesce(list(time_s / 60.0 ORDER BY race_year NULLS FIRST, id)
           FILTER (WHERE time_s IS NOT NULL), []) AS minutes,
  list(distance_km ORDER BY race_year NULLS FIRST, id) AS distances
FROM race_results WHERE name IS NOT NULL AND distance_cat IS NOT NULL
GROUP BY name, distance_cat
"""

CONFORM_LEGACY_RESULTS_SQL = """
SELECT id, CAST(NULL AS BIGINT) AS runner_contact_id, pos, name, race, time_s,
       CAST(NULL AS VARCHAR) AS sex, age, cat, lic_no, distance_km, race_year,
       CAST(NULL AS VARCHAR) AS distance_cat
FROM legacy_results
"""

UNION_YEARS_SQL = """
SELECT id, name, race, time_s, sex, distance_km, race_year, distance_cat FROM race_results
UNION ALL
SELECT id, name, race, time_s, CAST(NULL AS VARCHAR), distance_km, race_year,
       CAST(NULL AS VARCHAR) FROM legacy_results
"""

# Character TF-IDF of distinct names (used by two statements).
_TFIDF = """
names AS (SELECT DISTINCT name FROM race_results WHERE name IS NOT NULL),
n AS (SELECT count(*) AS n FROM names),
terms AS (SELECT name, unnest(string_split(lower(name), '')) AS term FROM names),
tf AS (SELECT name, term, count(*) AS tf FROM terms GROUP BY name, term),
df AS (SELECT term, count(*) AS df FROM tf GROUP BY term),
raw AS (SELECT tf.name, tf.term, tf.tf * (ln((1.0 + n.n) / (1.0 + df.df)) + 1) AS raw
        FROM tf JOIN df USING (term), n),
norm AS (SELECT name, sqrt(sum(raw * raw)) AS norm FROM raw GROUP BY name),
w AS (SELECT raw.name, raw.term, raw.raw / norm.norm AS weight FROM raw JOIN norm USING (name))
"""

CHAR_TFIDF_SQL = f"WITH {_TFIDF} SELECT name, term, weight FROM w WHERE weight <> 0"

SIMILAR_NAME_PAIRS_SQL = f"""
WITH {_TFIDF},
p AS (SELECT a.name AS name, b.name AS similar_name, round(sum(a.weight * b.weight), 6) AS cosine
      FROM w a JOIN w b ON a.term = b.term AND a.name <> b.name GROUP BY a.name, b.name)
SELECT name, similar_name, cosine FROM p WHERE cosine > 0.8 AND cosine < 0.99999
"""

RESULTS_SQL = {
    "format_duration": FORMAT_DURATION_SQL,
    "bucket_distance": BUCKET_DISTANCE_SQL,
    "dedupe_results_by_key": DEDUPE_RESULTS_BY_KEY_SQL,
    "distinct_names": DISTINCT_NAMES_SQL,
    "top_finishers": TOP_FINISHERS_SQL,
    "top_finishers_open": TOP_FINISHERS_OPEN_SQL,
    "top_finishers_per_race": TOP_FINISHERS_PER_RACE_SQL,
    "filter_runner": FILTER_RUNNER_SQL,
    "matched_runner_summary": MATCHED_RUNNER_SUMMARY_SQL,
    "search_results": SEARCH_RESULTS_SQL,
    "runner_distance_history": RUNNER_DISTANCE_HISTORY_SQL,
    "conform_legacy_results": CONFORM_LEGACY_RESULTS_SQL,
    "union_years": UNION_YEARS_SQL,
    "char_tfidf": CHAR_TFIDF_SQL,
    "similar_name_pairs": SIMILAR_NAME_PAIRS_SQL,
}
