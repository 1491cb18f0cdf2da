"""Reference SQL (DuckDB) for course records and spelling conflicts of result keys."""

RECORD_PROGRESSION_SQL = """
WITH timed AS (
  SELECT r.*, d.race_date
  FROM race_results r JOIN (SELECT race, min(race_date) AS race_date FROM race_dates GROUP BY race) d USING (race)
  WHERE time_s IS NOT NULL AND sex IS NOT NULL AND distance_km IS NOT NULL AND NOT isnan(distance_km)
    AND d.race_date IS NOT NULL),
setters AS (
  SELECT * FROM timed a WHERE NOT EXISTS (
    SELECT 1 FROM timed b WHERE b.sex = a.sex AND b.distance_km = a.distance_km
      AND ((b.race_date = a.race_date AND b.time_s < a.time_s)
           OR (b.race_date < a.race_date AND b.time_s <= a.time_s)))),
days AS (SELECT DISTINCT sex, distance_km, race_date, time_s FROM setters)
SELECT id, sex, distance_km, race_date, name, race, time_s,
       (SELECT min(p.time_s) FROM days p WHERE p.sex = s.sex AND p.distance_km = s.distance_km
          AND p.race_date < s.race_date) AS previous_s,
       CAST(race_date - (SELECT max(p.race_date) FROM days p WHERE p.sex = s.sex
          AND p.distance_km = s.distance_km AND p.race_date < s.race_date) AS INTEGER) AS days_stood
FROM setters s
"""

_NORMAL = "trim(regexp_replace(lower({0}), '[\\s\\x{{0B}}\\x{{85}}\\p{{Z}}]+', ' ', 'g'))"

RESULT_KEY_CONFLICTS_SQL = f"""
WITH keys AS (
  SELECT name, race, time_s, {_NORMAL.format("name")} AS name_key, {_NORMAL.format("race")} AS race_key,
         count(*) AS n_rows
  FROM (SELECT name, race, time_s FROM race_results UNION ALL SELECT name, race, time_s FROM manual_results)
  GROUP BY ALL)
SELECT name, race, time_s, name_key, race_key,
       count(*) OVER (PARTITION BY name_key, race_key, time_s) AS n_keys, n_rows
FROM keys QUALIFY n_keys > 1
"""

RECORDS_SQL = {
    "record_progression": RECORD_PROGRESSION_SQL,
    "result_key_conflicts": RESULT_KEY_CONFLICTS_SQL,
}
