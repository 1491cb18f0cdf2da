"""Runnable jobs over a folder of the stored and raw tables.

Each function takes ``(spark, folder)``; the folder holds one Parquet file
per table (``sheet_rows``, ``result_files``, ``race_results``,
``legacy_results``, ``member_export``, ``calendar_pages``,
``distance_overrides``).  Each returns a lazy DataFrame over whole tables.
Where a job needs an example parameter (a name query), it derives one from
the data with a one-row lookup.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.functions import distance as D
from podium.functions import text as TX
from podium.functions import times as TM
from podium.operators import distances as DI
from podium.operators import forecast as FC
from podium.operators import linkage as LK
from podium.operators import members as M
from podium.operators import paces as PA
from podium.operators import records as RC
from podium.operators import results as R
from podium.operators import runners as RU
from podium.operators import search as SR
from podium.operators import sheets as S
from podium.operators import standings as SD
from podium.operators import stats as ST
from podium.operators import tfidf as TF
from podium.plans import loading as L
from podium.sources import calendar as CAL
from podium.sources import files as FI
from podium.session import stage, table_path
from podium.sources.sinks import publish_table
from podium.sources.tables import read_member_export, read_sheet_rows, read_table

CURRENT_YEAR, CURRENT_MONTH = 2020, 6
LOG = logging.getLogger(__name__)


def _rows(spark, folder):
    return read_sheet_rows(spark, folder)


def _results(spark, folder):
    return read_table(spark, folder, "race_results")


def _rules(spark, folder):
    return read_table(spark, folder, "distance_overrides")


def _conformed(spark, folder):
    return S.conform_result_sheets(_rows(spark, folder))


def _normalized_conformed(spark, folder):
    c = _conformed(spark, folder)
    return c.select(*S.ROW_KEY, *[TX.normalize_text(x).alias(x) for x in R.TEXT_FIELDS])


def _members(spark, folder):
    return M.build_members(read_member_export(spark, folder))


def _first_name_of_smallest_id(results: DataFrame) -> str:
    row = results.where(F.col("name").isNotNull()).orderBy("id").select("name").first()
    return row[0] if row else ""


# ---- cleaning expressions over distinct values --------------------------------

def clean_time(spark: SparkSession, folder: str) -> DataFrame:
    raw = _conformed(spark, folder).select(F.col("time").alias("raw")).where(
        F.col("raw").isNotNull()).distinct()
    return raw.select("raw", TM.clean_time("raw").alias("clean"))


def parse_duration(spark, folder):
    clean = clean_time(spark, folder).select("clean").where(F.col("clean").isNotNull()).distinct()
    return clean.select("clean", TM.time_seconds("clean").alias("time_s"),
                        TM.seconds_to_minutes(TM.time_seconds("clean")).alias("minutes"))


def normalize_text(spark, folder):
    return _rows(spark, folder).select(*S.ROW_KEY, TX.normalize_cells("cells").alias("cells"))


def recode_sex(spark, folder):
    raw = _conformed(spark, folder).select(F.col("sex").alias("raw")).where(
        F.col("raw").isNotNull()).distinct()
    return raw.select("raw", TX.recode_sex(TX.normalize_text("raw")).alias("sex"))


def clean_licence(spark, folder):
    txt = _normalized_conformed(spark, folder).select(F.col("lic_no").alias("lic_text")).where(
        F.col("lic_text").isNotNull()).distinct()
    return txt.select("lic_text", TX.clean_licence("lic_text").alias("lic_no"))


def _races(spark, folder):
    return (S.tag_race(_rows(spark, folder))
            .select(TX.normalize_text("race").alias("race")).distinct())


def distance_token(spark, folder):
    return _races(spark, folder).select("race", D.distance_token("race").alias("token"))


def repair_distance(spark, folder):
    default_km = DI.default_distance(_rules(spark, folder))
    return DI.token_distances(_races(spark, folder), default_km).select("race", "distance_km")


def assign_by_position(spark, folder):
    return DI.assign_by_position(_normalized_conformed(spark, folder), _rules(spark, folder))


def apply_overrides(spark, folder):
    return DI.apply_overrides(_normalized_conformed(spark, folder), _rules(spark, folder))


def bucket_distance(spark, folder):
    return _results(spark, folder).select(
        "id", "distance_km", D.bucket_distance("distance_km").alias("distance_cat"))


def validate_required(spark, folder):
    return R.validate_required(_conformed(spark, folder))


def dedupe_results_by_key(spark, folder):
    return R.dedupe_results_by_key(_results(spark, folder))


def add_row_id(spark, folder):
    return R.add_row_id(_conformed(spark, folder))


def format_duration(spark, folder):
    return _results(spark, folder).select("id", "time_s",
                                          TM.format_seconds("time_s").alias("time"))


# ---- forecasts ----------------------------------------------------------------

def runner_distance_history(spark, folder):
    return FC.runner_distance_history(_results(spark, folder))


def forecast_next_time(spark, folder):
    results = _results(spark, folder)
    q = _first_name_of_smallest_id(results).split(" ")[0]
    return FC.forecast_next_time(results, q)


def forecast_all_runners(spark, folder):
    """Forecasts of every runner and band, published as the table ``forecasts``."""
    return publish_table(FC.forecast_all_runners(_results(spark, folder)), table_path(spark, "forecasts"))


def forecast_member_horizon(spark, folder):
    """Each member's next three finish times per band, published as the table ``member_forecasts``."""
    return publish_table(FC.forecast_member_horizon(linked_runner_history(spark, folder)), table_path(spark, "member_forecasts"))


def forecast_report(spark, folder):
    return FC.forecast_report(FC.forecast_all_runners(_results(spark, folder)))


def forecast_backtest(spark, folder):
    """Forecasts of every last race; their accuracy is added to the table ``forecast_accuracy``."""
    backtest = stage(FC.forecast_backtest(_results(spark, folder)), "backtest")
    L.store_accuracy(FC.backtest_accuracy(backtest), table_path(spark, "forecast_accuracy"))
    return backtest


def forecast_accuracy_by_band(spark, folder):
    """Accuracy of this run's forecasts, added to those of earlier runs in ``forecast_accuracy``."""
    accuracy = stage(FC.backtest_accuracy(FC.forecast_backtest(_results(spark, folder))), "accuracy")
    L.store_accuracy(accuracy, table_path(spark, "forecast_accuracy"))
    return accuracy


def predict_runner(spark, folder):
    results = _results(spark, folder)
    return FC.predict_runner(results, _first_name_of_smallest_id(results))


# ---- records and repeated keys ----------------------------------------------------

def unify_runner_names(spark, folder):
    """One name for every runner; the table ``unified_results`` has the results under these names."""
    results = _results(spark, folder)
    runners = stage(RU.unify_runner_names(results), "unified-names")
    publish_table(RU.with_runner_names(results, runners), table_path(spark, "unified_results"), ["race_year"])
    return runners


def membership_on_race_day(spark, folder):
    export = M.cast_member_types(M.prepared_members(read_member_export(spark, folder)))
    return RU.membership_on_race_day(_results(spark, folder), read_table(spark, folder, "race_dates"),
                                     export.select("id", "created", "club_name"), read_table(spark, folder, "member_updates"))


def check_race_distances(spark, folder):
    return RU.check_race_distances(build_results(spark, folder), _results(spark, folder))


def predict_new_distance(spark, folder):
    return PA.predict_new_distances(_results(spark, folder))


def club_standings(spark, folder):
    """Season standings of all clubs over the result sheets."""
    return SD.club_standings(S.race_entries(_rows(spark, folder)), read_table(spark, folder, "club_names"))


def record_progression(spark, folder):
    return RC.record_progression(_results(spark, folder), read_table(spark, folder, "race_dates"))


def result_key_conflicts(spark, folder):
    return RC.result_key_conflicts(_results(spark, folder), read_table(spark, folder, "manual_results"))


# ---- ranking, search, summaries -------------------------------------------------

def top_finishers_per_race(spark, folder):
    return SR.top_finishers_per_race(_results(spark, folder), 3)


def top_finishers(spark, folder):
    return SR.top_finishers(_results(spark, folder), "metro", "female", 10)


def top_finishers_open(spark, folder):
    return SR.top_finishers(_results(spark, folder), "metro", None, 10)


def approx_time_quantiles(spark, folder):
    return ST.approx_time_quantiles(_results(spark, folder))


def approx_distinct_runners(spark, folder):
    return ST.approx_distinct_runners(_results(spark, folder))


def search_results(spark, folder):
    results = _results(spark, folder)
    q = " ".join(reversed(_first_name_of_smallest_id(results).split(" "))).upper()
    return SR.search_results(results, q)


def search_members(spark, folder):
    members = M.member_full_name(_members(spark, folder))
    row = members.orderBy("id").select("full_name").first()
    return SR.search_members(members, (row[0] if row else "").upper())


def filter_runner(spark, folder):
    results = _results(spark, folder)
    q = _first_name_of_smallest_id(results).split(" ")[-1]
    return SR.filter_runner(results, q).select("id", "name", "race", "time_s")


def distinct_names(spark, folder):
    return SR.distinct_names(_results(spark, folder))


def matched_runner_summary(spark, folder):
    results = _results(spark, folder)
    return SR.matched_runner_summary(results, _first_name_of_smallest_id(results).split(" ")[0])


def trigram_name_join(spark, folder):
    members = M.member_full_name(_members(spark, folder))
    pairs = SR.trigram_name_join(members, "id", "full_name", _results(spark, folder), "name")
    return pairs.select(F.col("l_key").alias("member_id"), F.col("r_text").alias("name"),
                        "similarity")


# ---- linkage ----------------------------------------------------------------------

def _member_names(spark, folder):
    return M.member_match_names(_members(spark, folder)).select(F.col("match_name").alias("name"))


def fuzzy_best_match(spark, folder):
    return LK.fuzzy_best_match(_results(spark, folder), _member_names(spark, folder))


def sample_matches(spark, folder):
    return LK.sample_matches(_results(spark, folder), _member_names(spark, folder))


def blocked_fuzzy_match(spark, folder):
    """The exact search: leaving pairs out by shared trigrams was slower and lost best matches."""
    return LK.fuzzy_best_match(_results(spark, folder), _member_names(spark, folder))


def _linked(spark, folder):
    return LK.link_to_members(_results(spark, folder), M.member_match_names(_members(spark, folder)))


def link_results_to_members(spark, folder):
    """Results linked to a member by name; the table ``linked_results`` has all results with their keys filled."""
    linked = stage(_linked(spark, folder), "linked-results")
    publish_table(LK.with_member_keys(_results(spark, folder), linked), table_path(spark, "linked_results"), ["race_year"])
    return linked.select("id", F.col("member_id").alias("runner_contact_id"), "score")


def linked_runner_history(spark, folder):
    """Every member's results in the order they were run, by member key or else by name."""
    return LK.member_history(_results(spark, folder), M.member_match_names(_members(spark, folder)),
                             read_table(spark, folder, "race_dates"))


def char_tfidf(spark, folder):
    return TF.char_tfidf(_results(spark, folder).where(F.col("name").isNotNull())
                         .select("name"))


def similar_name_pairs(spark, folder):
    return TF.similar_name_pairs(_results(spark, folder).where(F.col("name").isNotNull())
                                 .select("name"))


def approx_similar_name_pairs(spark, folder):
    return TF.approx_similar_name_pairs(_results(spark, folder).where(F.col("name").isNotNull())
                                        .select("name"))


def name_clusters(spark, folder):
    return TF.name_clusters(TF.linking_name_pairs(_results(spark, folder).where(F.col("name").isNotNull())
                                                  .select("name")))


# ---- members ----------------------------------------------------------------------

def clean_column_names(spark, folder):
    return M.column_name_report(spark, read_member_export(spark, folder))


def drop_ambiguous_members(spark, folder):
    m = M.keep_club(M.prepared_members(read_member_export(spark, folder)))
    return M.drop_ambiguous_members(m).select("id", "firstname", "secondname", "surname",
                                              "identification_code")


def normalize_nationality(spark, folder):
    return M.nationality_table(read_member_export(spark, folder))


def cast_member_types(spark, folder):
    m = M.cast_member_types(M.prepared_members(read_member_export(spark, folder)))
    return m.select("id", "birthdate", "created", "medical_aid", "disclaimer")


def full_name(spark, folder):
    e = read_member_export(spark, folder)
    return e.select(F.col("ID").alias("id"),
                    TX.full_name("FirstName", "SecondName", "Surname").alias("full_name"))


def clean_full_name(spark, folder):
    e = read_member_export(spark, folder)
    return e.select(F.col("ID").alias("id"),
                    TX.clean_full_name("FirstName", "SecondName", "Surname").alias("name"))


def build_members(spark, folder):
    return L.build_members(read_member_export(spark, folder))


def member_results(spark, folder):
    m = _members(spark, folder).select(F.col("id").alias("member_id"), "firstname", "surname")
    r = _results(spark, folder).select(F.col("id").alias("result_id"),
                                       "runner_contact_id", "race", "time_s")
    return (m.join(r, m["member_id"] == r["runner_contact_id"], "left")
            .select("member_id", "firstname", "surname", "result_id", "race", "time_s"))


# ---- results tables -------------------------------------------------------------------

def conform_legacy_results(spark, folder):
    return R.conform_legacy_results(read_table(spark, folder, "legacy_results"))


def union_years(spark, folder):
    u = R.union_years(_results(spark, folder), read_table(spark, folder, "legacy_results"))
    return u.select("id", "name", "race", "time_s", "sex", "distance_km", "race_year",
                    "distance_cat")


def build_results(spark, folder):
    return L.build_results(_rows(spark, folder), _rules(spark, folder), _results(spark, folder))


def replace_results(spark, folder):
    """Replace the table ``ingested_results``; the number of rejected rows goes to the log."""
    table, rejected = L.replace_results(_rows(spark, folder), table_path(spark, "ingested_results"))
    LOG.info("%d rows rejected for a missing name", rejected)
    return table


# ---- sheets -----------------------------------------------------------------------------

def detect_header_row(spark, folder):
    return S.detect_header_row(_rows(spark, folder))


def apply_positional_header(spark, folder):
    return S.apply_positional_header(_rows(spark, folder))


def drop_sparse_rows(spark, folder):
    return S.drop_sparse_rows(_rows(spark, folder))


def select_result_sheets(spark, folder):
    return S.select_result_sheets(_rows(spark, folder))


def drop_empty_time_sheets(spark, folder):
    return S.drop_empty_time_sheets(_rows(spark, folder))


def select_columns_by_pattern(spark, folder):
    return S.select_columns_by_pattern(_rows(spark, folder))


def filter_club(spark, folder):
    return S.filter_club(_rows(spark, folder))


def assemble_name(spark, folder):
    return S.assemble_name(_rows(spark, folder))


def canonicalize_columns(spark, folder):
    return S.canonicalize_columns(_rows(spark, folder))


def tag_race(spark, folder):
    return S.tag_race(_rows(spark, folder))


def conform_result_sheets(spark, folder):
    return _conformed(spark, folder)


# ---- files and pages -------------------------------------------------------------------

def _files(spark, folder):
    return read_table(spark, folder, "result_files")


def scan_result_files(spark, folder):
    return FI.scan_result_files(_files(spark, folder))


def duplicate_book_names(spark, folder):
    return FI.duplicate_book_names(_files(spark, folder))


def list_unreadable_files(spark, folder):
    return FI.list_unreadable_files(_files(spark, folder), _rows(spark, folder))


def filetime_to_timestamp(spark, folder):
    return FI.file_timestamps(_files(spark, folder))


def harvest_result_links(spark, folder):
    """Result-file links of the calendar, published by month as the table ``download_list``."""
    links = CAL.harvest_result_links(read_table(spark, folder, "calendar_pages"), CURRENT_YEAR, CURRENT_MONTH)
    return publish_table(links, table_path(spark, "download_list"), ["year", "month"])


def pending_downloads(spark, folder):
    """Result files on the calendar that are missing, empty or corrupt in the download folder."""
    links = CAL.harvest_result_links(read_table(spark, folder, "calendar_pages"), CURRENT_YEAR, CURRENT_MONTH)
    return FI.pending_downloads(links, _files(spark, folder), list_unreadable_files(spark, folder))
