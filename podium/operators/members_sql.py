"""Reference SQL (DuckDB) for the member-register jobs."""

# normalize_text: lower-case, every white-space run (Unicode spaces included)
# to one space, trimmed.
_NORM = "trim(regexp_replace(lower({x}), '[\\s\\x0B\\x{{85}}\\p{{Z}}]+', ' ', 'g'))"


def _n(x: str) -> str:
    return _NORM.format(x=x)


FULL_NAME_SQL = """
SELECT ID AS id, coalesce(FirstName, '') || ' ' || coalesce(SecondName, '') || ' '
       || coalesce(Surname, '') AS full_name
FROM member_export
"""


def _part(x: str) -> str:
    t = f"regexp_replace({x}, '^[\\s\\x0B\\x{{85}}\\p{{Z}}]+|[\\s\\x0B\\x{{85}}\\p{{Z}}]+$', '', 'g')"
    return f"(CASE WHEN {x} IS NULL OR {t} IN ('NaN', 'none') THEN '' ELSE {t} END)"


CLEAN_FULL_NAME_SQL = f"""
SELECT ID AS id,
       replace({_part('FirstName')} || ' ' || {_part('SecondName')} || ' ' || {_part('Surname')},
               '  ', ' ') AS name
FROM member_export
"""

NORMALIZE_NATIONALITY_SQL = f"""
WITH v AS (SELECT DISTINCT {_n('Nationality')} AS t FROM member_export),
m AS (SELECT t, CASE WHEN contains(t, 'germa') THEN 'german'
                     WHEN contains(t, 'malaw') THEN 'malawian'
                     WHEN contains(t, 'rsa') THEN 'south african'
                     WHEN contains(t, 'south africa') THEN 'south african'
                     WHEN contains(t, 'zimba') THEN 'zimbabwean'
                     WHEN contains(t, 'america') THEN 'united states'
                     WHEN t = '0' THEN 'south african' ELSE t END AS nat
      FROM v WHERE t IS NOT NULL)
SELECT t AS nationality_text,
       CASE WHEN regexp_matches(nat, '[0-9]') THEN NULL ELSE nat END AS nationality FROM m
"""

DROP_AMBIGUOUS_MEMBERS_SQL = f"""
WITH m AS (SELECT ID AS id, {_n('FirstName')} AS firstname, {_n('SecondName')} AS secondname,
                  {_n('Surname')} AS surname, {_n('Identification_Code')} AS identification_code,
                  {_n('Club_Name')} AS club_name FROM member_export),
k AS (SELECT * FROM m WHERE coalesce(contains(club_name, 'kestrel park'), false)),
c AS (SELECT *, count(*) OVER (PARTITION BY firstname, secondname, surname) AS c1,
             count(*) OVER (PARTITION BY identification_code) AS c2 FROM k)
SELECT id, firstname, secondname, surname, identification_code FROM c WHERE c1 = 1 AND c2 = 1
"""

CAST_MEMBER_TYPES_SQL = f"""
WITH m AS (SELECT ID AS id, {_n('BirthDate')} AS b, {_n('Created')} AS c,
                  {_n('Medical_Aid')} AS ma, {_n('Disclaimer')} AS di FROM member_export)
SELECT id,
  CASE WHEN regexp_matches(b, '^[0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}}$') THEN TRY_CAST(replace(b, '/', '-') AS DATE)
       WHEN regexp_matches(b, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') THEN TRY_CAST(b AS DATE) END AS birthdate,
  CASE WHEN regexp_matches(c, '^[0-9]{{14}}$') THEN try_strptime(c, '%Y%m%d%H%M%S') END AS created,
  CASE WHEN ma IN ('true', '1', 'yes') THEN true WHEN ma IN ('false', '0', 'no') THEN false END
    AS medical_aid,
  CASE WHEN di IN ('true', '1', 'yes') THEN true WHEN di IN ('false', '0', 'no') THEN false END
    AS disclaimer
FROM m
"""

_EXPORT_CREATED = _NORM.format(x='"Created"')

MEMBERSHIP_ON_RACE_DAY_SQL = f"""
WITH r AS (
  SELECT r.id AS result_id, r.runner_contact_id AS member_id, d.race_date
  FROM race_results r JOIN race_dates d ON d.race = r.race WHERE r.runner_contact_id IS NOT NULL),
u AS (
  SELECT result_id, {_NORM.format(x="Club_Name")} AS club_name FROM (
    SELECT r.result_id, m.Club_Name, row_number() OVER (PARTITION BY r.result_id ORDER BY m.recorded_at DESC, m.update_id DESC) AS n
    FROM r JOIN member_updates m ON m.ID = r.member_id AND m.recorded_at < r.race_date) WHERE n = 1),
e AS (
  SELECT r.result_id, min({_NORM.format(x="m.Club_Name")}) AS club_name
  FROM r JOIN (SELECT *, {_EXPORT_CREATED} AS c FROM member_export) m ON m.ID = r.member_id
  WHERE coalesce(CASE WHEN regexp_matches(c, '^[0-9]{{14}}$') THEN try_strptime(c, '%Y%m%d%H%M%S') END < r.race_date, true)
  GROUP BY r.result_id),
b AS (
  SELECT r.*, CASE WHEN u.result_id IS NOT NULL THEN 'update' WHEN e.result_id IS NOT NULL THEN 'export' ELSE 'none' END AS source,
         CASE WHEN u.result_id IS NOT NULL THEN u.club_name ELSE e.club_name END AS club_name
  FROM r LEFT JOIN u ON u.result_id = r.result_id LEFT JOIN e ON e.result_id = r.result_id)
SELECT result_id, member_id, race_date, source, club_name, coalesce(contains(club_name, 'kestrel park'), false) AS is_member FROM b
"""

MEMBERS_SQL = {
    "membership_on_race_day": MEMBERSHIP_ON_RACE_DAY_SQL,
    "full_name": FULL_NAME_SQL,
    "clean_full_name": CLEAN_FULL_NAME_SQL,
    "normalize_nationality": NORMALIZE_NATIONALITY_SQL,
    "drop_ambiguous_members": DROP_AMBIGUOUS_MEMBERS_SQL,
    "cast_member_types": CAST_MEMBER_TYPES_SQL,
}
