"""Jobs that check raw results, cleaned results and the lookup for quality problems."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from racelake.operators import cleaning as c
from racelake.operators import quality as q
from racelake.plans.cleaning import CLEAN_RESULTS_SQL, _START_DATE_SQL
from racelake.session import fresh_folder
from racelake.sources.schemas import LINEAGE_COLUMNS, RAW_RESULT_COLUMNS
from racelake.sources.tables import read_country_codes, read_raw_results, read_stored, refresh_table

# --- expected results as DuckDB SQL ------------------------------------------------------------

_ALL_RAW = ", ".join(RAW_RESULT_COLUMNS + LINEAGE_COLUMNS)

EXACT_DUPLICATE_RESULTS_SQL = f"""
SELECT {_ALL_RAW}, count(*)::BIGINT AS copies FROM race_results GROUP BY ALL HAVING count(*) >= 2
"""

EVENT_FINISHER_CHECK_SQL = """
SELECT event_name, event_dates, count(*)::BIGINT AS records, count(DISTINCT athlete_id)::BIGINT AS athletes,
  min(event_number_of_finishers) AS reported_min, max(event_number_of_finishers) AS reported_max,
  CASE WHEN min(event_number_of_finishers) IS NULL AND max(event_number_of_finishers) IS NULL THEN NULL
       ELSE coalesce(min(event_number_of_finishers) = max(event_number_of_finishers)
                     AND max(event_number_of_finishers) = count(*), false) END AS matches
FROM race_results GROUP BY event_name, event_dates
"""

COUNTRY_LOOKUP_CONFLICTS_SQL = """
SELECT country_code, count(*)::BIGINT AS rows, count(DISTINCT country_name)::BIGINT AS names,
  count(DISTINCT continent)::BIGINT AS continents,
  count(DISTINCT (country_name, continent)) = 1 AS same_rows
FROM country_codes WHERE country_code IS NOT NULL GROUP BY country_code HAVING count(*) >= 2
"""

INGEST_AUDIT_BY_FILE_SQL = """
SELECT source_file, min(landed_at) AS landed_at, count(*)::BIGINT AS records,
  count(DISTINCT (event_name, event_dates))::BIGINT AS races,
  min(year_of_event) AS min_year, max(year_of_event) AS max_year
FROM race_results GROUP BY source_file
"""

SPLIT_EVENT_ARRIVALS_SQL = """
WITH r AS (SELECT *, min(landed_at) OVER (PARTITION BY event_name, event_dates) AS first_landed FROM race_results)
SELECT event_name, event_dates, count(DISTINCT source_file)::BIGINT AS files, min(landed_at) AS first_landed,
  max(landed_at) AS last_landed, count(*)::BIGINT AS records,
  count(*) FILTER (WHERE landed_at > first_landed)::BIGINT AS late_records
FROM r GROUP BY event_name, event_dates HAVING count(DISTINCT source_file) >= 2
"""

YEAR_DATE_DISAGREEMENTS_SQL = f"""
WITH r AS (SELECT event_name, event_dates, year_of_event, year({_START_DATE_SQL})::INTEGER AS start_year FROM race_results)
SELECT event_name, event_dates, year_of_event, start_year, count(*)::BIGINT AS results
FROM r WHERE year_of_event IS NOT NULL AND start_year IS NOT NULL AND year_of_event <> start_year
GROUP BY ALL
"""

ATHLETE_ATTRIBUTE_CHANGES_SQL = f"""
SELECT athlete_id, count(DISTINCT athlete_gender)::BIGINT AS genders,
  count(DISTINCT athlete_country)::BIGINT AS countries,
  count(DISTINCT athlete_year_of_birth)::BIGINT AS birth_years, count(*)::BIGINT AS results
FROM ({CLEAN_RESULTS_SQL}) WHERE athlete_id IS NOT NULL GROUP BY athlete_id
HAVING count(DISTINCT athlete_gender) > 1 OR count(DISTINCT athlete_country) > 1
    OR count(DISTINCT athlete_year_of_birth) > 1
"""

EVENT_ATTRIBUTE_CHANGES_SQL = f"""
SELECT event_name, count(DISTINCT (event_distance_value, event_distance_unit, event_type))::BIGINT AS variants,
  count(DISTINCT event_start_date)::BIGINT AS editions, count(*)::BIGINT AS results
FROM ({CLEAN_RESULTS_SQL}) WHERE event_name IS NOT NULL GROUP BY event_name
HAVING count(DISTINCT (event_distance_value, event_distance_unit, event_type)) > 1
"""

UNMATCHED_COUNTRY_CODES_SQL = f"""
SELECT athlete_country AS country_code, count(*)::BIGINT AS results, count(DISTINCT athlete_id)::BIGINT AS athletes
FROM ({CLEAN_RESULTS_SQL}) s
WHERE NOT EXISTS (SELECT 1 FROM country_codes c WHERE c.country_code = s.athlete_country)
GROUP BY athlete_country
"""


# --- jobs ------------------------------------------------------------------------------

def exact_duplicate_results(spark: SparkSession, folder: str) -> DataFrame:
    """Raw records that occur more than once, with their number of copies."""
    path = os.path.join(fresh_folder(spark, "duplicates"), "repeated")
    return q.exact_duplicate_records(read_raw_results(spark, folder), lambda df: read_stored(spark, refresh_table(df, path)))


def event_finisher_check(spark: SparkSession, folder: str) -> DataFrame:
    """Reported finishers of each race against its raw records."""
    return q.event_finisher_check(read_raw_results(spark, folder))


def country_lookup_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Lookup codes on more than one row, which would multiply country dimension rows."""
    return q.lookup_conflicts(read_country_codes(spark, folder))


def ingest_audit_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """What each landed file delivered to the raw table, and when."""
    return q.ingest_audit_by_file(read_raw_results(spark, folder))


def split_event_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Races whose results arrived in more than one landed file."""
    return q.split_event_arrivals(read_raw_results(spark, folder))


def year_date_disagreements(spark: SparkSession, folder: str) -> DataFrame:
    """Races whose year column disagrees with the year of their parsed start date."""
    return q.year_date_disagreements(read_raw_results(spark, folder))


def athlete_attribute_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Athletes whose cleaned results disagree on gender, country or birth year."""
    return q.athlete_attribute_changes(c.clean_results(read_raw_results(spark, folder)))


def event_attribute_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Event names whose cleaned results carry more than one distance, unit or race type."""
    return q.event_attribute_changes(c.clean_results(read_raw_results(spark, folder)))


def unmatched_country_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned country codes without an exact lookup match, with their results and athletes."""
    clean = c.clean_results(read_raw_results(spark, folder))
    return q.unmatched_country_codes(clean, read_country_codes(spark, folder))
