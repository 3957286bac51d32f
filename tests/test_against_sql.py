"""Each job against its expected result written as SQL, evaluated by DuckDB over the same input tables."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows, duck_for, scale_folder
from racelake.plans import analysis, checks, cleaning, gold, landing, raw_profile, streams

PAIRS = {
    "clean_results": (cleaning.clean_results, cleaning.CLEAN_RESULTS_SQL),
    "clean_results_preview": (cleaning.clean_results_preview, cleaning.CLEAN_RESULTS_PREVIEW_SQL),
    "distance_text_parse": (cleaning.distance_text_parse, cleaning.DISTANCE_TEXT_PARSE_SQL),
    "date_text_parse": (cleaning.date_text_parse, cleaning.DATE_TEXT_PARSE_SQL),
    "performance_parse": (cleaning.performance_parse, cleaning.PERFORMANCE_PARSE_SQL),
    "speed_recompute": (cleaning.speed_recompute, cleaning.SPEED_RECOMPUTE_SQL),
    "event_unit_breakdown": (cleaning.event_unit_breakdown, cleaning.EVENT_UNIT_BREAKDOWN_SQL),
    "validity_breakdown": (cleaning.validity_breakdown, cleaning.VALIDITY_BREAKDOWN_SQL),
    "plausibility_breakdown": (cleaning.plausibility_breakdown, cleaning.PLAUSIBILITY_BREAKDOWN_SQL),
    "quality_funnel": (cleaning.quality_funnel, cleaning.QUALITY_FUNNEL_SQL),
    "finishes_by_year_type": (cleaning.finishes_by_year_type, cleaning.FINISHES_BY_YEAR_TYPE_SQL),
    "profile_shape": (raw_profile.profile_shape, raw_profile.PROFILE_SHAPE_SQL),
    "describe_numeric": (raw_profile.describe_numeric, raw_profile.DESCRIBE_NUMERIC_SQL),
    "null_profile": (raw_profile.null_profile, raw_profile.NULL_PROFILE_SQL),
    "count_distinct_event_names": (raw_profile.count_distinct_event_names, raw_profile.COUNT_DISTINCT_EVENT_NAMES_SQL),
    "age_summary": (raw_profile.age_summary, raw_profile.AGE_SUMMARY_SQL),
    "age_distribution": (raw_profile.age_distribution, raw_profile.AGE_DISTRIBUTION_SQL),
    "results_per_year": (raw_profile.results_per_year, raw_profile.RESULTS_PER_YEAR_SQL),
    "top_events": (raw_profile.top_events, raw_profile.TOP_EVENTS_SQL),
    "top_countries": (raw_profile.top_countries, raw_profile.TOP_COUNTRIES_SQL),
    "dim_athlete": (gold.dim_athlete, gold.DIM_ATHLETE_SQL),
    "dim_event": (gold.dim_event, gold.DIM_EVENT_SQL),
    "dim_date": (gold.dim_date, gold.DIM_DATE_SQL),
    "dim_country": (gold.dim_country, gold.DIM_COUNTRY_SQL),
    "fct_results": (gold.fct_results, gold.FCT_RESULTS_SQL),
    "gold_refresh": (gold.gold_refresh, gold.GOLD_REFRESH_SQL),
    "exact_duplicate_results": (checks.exact_duplicate_results, checks.EXACT_DUPLICATE_RESULTS_SQL),
    "event_finisher_check": (checks.event_finisher_check, checks.EVENT_FINISHER_CHECK_SQL),
    "country_lookup_conflicts": (checks.country_lookup_conflicts, checks.COUNTRY_LOOKUP_CONFLICTS_SQL),
    "ingest_audit_by_file": (checks.ingest_audit_by_file, checks.INGEST_AUDIT_BY_FILE_SQL),
    "split_event_arrivals": (checks.split_event_arrivals, checks.SPLIT_EVENT_ARRIVALS_SQL),
    "year_date_disagreements": (checks.year_date_disagreements, checks.YEAR_DATE_DISAGREEMENTS_SQL),
    "athlete_attribute_changes": (checks.athlete_attribute_changes, checks.ATHLETE_ATTRIBUTE_CHANGES_SQL),
    "event_attribute_changes": (checks.event_attribute_changes, checks.EVENT_ATTRIBUTE_CHANGES_SQL),
    "unmatched_country_codes": (checks.unmatched_country_codes, checks.UNMATCHED_COUNTRY_CODES_SQL),
    "event_leaderboard": (analysis.event_leaderboard, analysis.EVENT_LEADERBOARD_SQL),
    "athlete_career_summary": (analysis.athlete_career_summary, analysis.ATHLETE_CAREER_SUMMARY_SQL),
    "results_by_continent_year": (analysis.results_by_continent_year, analysis.RESULTS_BY_CONTINENT_YEAR_SQL),
    "athlete_personal_bests": (analysis.athlete_personal_bests, analysis.ATHLETE_PERSONAL_BESTS_SQL),
    "event_edition_summary": (analysis.event_edition_summary, analysis.EVENT_EDITION_SUMMARY_SQL),
    "participation_by_country_year": (analysis.participation_by_country_year,
                                      analysis.PARTICIPATION_BY_COUNTRY_YEAR_SQL),
    "course_records": (analysis.course_records, analysis.COURSE_RECORDS_SQL),
    "speed_by_age_category": (analysis.speed_by_age_category, analysis.SPEED_BY_AGE_CATEGORY_SQL),
    "athlete_yearly_progress": (analysis.athlete_yearly_progress, analysis.ATHLETE_YEARLY_PROGRESS_SQL),
    "landing_file_inventory": (landing.landing_file_inventory, landing.LANDING_FILE_INVENTORY_SQL),
    "snake_case_headers": (landing.snake_case_headers, landing.SNAKE_CASE_HEADERS_SQL),
    "landing_schema_drift": (landing.landing_schema_drift, landing.LANDING_SCHEMA_DRIFT_SQL),
    "duplicate_landed_files": (landing.duplicate_landed_files, landing.DUPLICATE_LANDED_FILES_SQL),
    "clean_results_stream": (streams.clean_results_stream, streams.CLEAN_RESULTS_STREAM_SQL),
    "running_results_per_year": (streams.running_results_per_year, streams.RUNNING_RESULTS_PER_YEAR_SQL),
    "running_quality_funnel": (streams.running_quality_funnel, streams.RUNNING_QUALITY_FUNNEL_SQL),
    "dim_athlete_upsert_stream": (streams.dim_athlete_upsert_stream, streams.DIM_ATHLETE_UPSERT_STREAM_SQL),
    "countries_feed_stream": (streams.countries_feed_stream, streams.COUNTRIES_FEED_STREAM_SQL),
}

FOLDERS = ["sf0.001", "sf0.01", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request):
    return scale_folder(request.param)


@pytest.fixture(scope="module")
def con(folder):
    return duck_for(folder)


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_job_matches_sql(spark, folder, con, name):
    job, sql = PAIRS[name]
    assert_same_rows(job(spark, folder), con, sql)
