"""Jobs that follow athletes, races and records through the years, and the raw results without repeats."""

from __future__ import annotations

import os
from collections.abc import Callable
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from racelake.operators import cleaning as c
from racelake.operators import history as h
from racelake.operators.model import ATHLETE_ATTRIBUTES
from racelake.plans.cleaning import CLEAN_RESULTS_SQL
from racelake.session import fresh_folder
from racelake.sources.landing import parse_records
from racelake.sources.schemas import RAW_RESULT_COLUMNS
from racelake.sources.tables import read_landing_lines, read_raw_results, read_stored, refresh_table

# --- expected results as DuckDB SQL ------------------------------------------------------------

_ATTRIBUTES = ", ".join(ATHLETE_ATTRIBUTES)
_GREATEST_FIRST = ", ".join(f"{a} DESC NULLS LAST" for a in ATHLETE_ATTRIBUTES)
_CHANGED = " OR ".join(f"{a} IS DISTINCT FROM lag({a}) OVER w" for a in ATHLETE_ATTRIBUTES)

DIM_ATHLETE_HISTORY_SQL = f"""
WITH days AS (
  SELECT athlete_id, event_start_date, {_ATTRIBUTES}
  FROM ({CLEAN_RESULTS_SQL}) WHERE athlete_id IS NOT NULL AND event_start_date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY athlete_id, event_start_date ORDER BY {_GREATEST_FIRST}) = 1
), starts AS (
  SELECT *, row_number() OVER w = 1 OR {_CHANGED} AS starts FROM days WINDOW w AS (PARTITION BY athlete_id ORDER BY event_start_date)
)
SELECT athlete_id, row_number() OVER w::INTEGER AS version, {_ATTRIBUTES}, event_start_date AS valid_from,
  (lead(event_start_date) OVER w - INTERVAL 1 DAY)::DATE AS valid_to, lead(event_start_date) OVER w IS NULL AS is_current
FROM starts WHERE starts WINDOW w AS (PARTITION BY athlete_id ORDER BY event_start_date)
"""

_LIST = ", ".join(h.RECORD_LIST)

RECORD_PROGRESSION_SQL = f"""
WITH marks AS (
  SELECT *, CASE WHEN event_type = 'distance' THEN performance_seconds::DOUBLE ELSE -performance_km END AS mark
  FROM ({CLEAN_RESULTS_SQL}) WHERE event_start_date IS NOT NULL
), days AS (
  SELECT * FROM marks
  QUALIFY row_number() OVER (PARTITION BY {_LIST}, event_start_date ORDER BY mark, athlete_id NULLS LAST, event_name NULLS LAST) = 1
), records AS (
  SELECT * FROM days
  QUALIFY coalesce(mark < min(mark) OVER (PARTITION BY {_LIST} ORDER BY event_start_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true)
)
SELECT {_LIST}, event_start_date AS record_date, performance_seconds, performance_km, athlete_id, event_name,
  date_diff('day', event_start_date, lead(event_start_date) OVER (PARTITION BY {_LIST} ORDER BY event_start_date))::INTEGER AS days_stood
FROM records
"""

RECURRING_RACES_SQL = rf"""
WITH named AS (
  SELECT *, array_to_string(list_filter(regexp_split_to_array(lower(event_name), '[\s\x0B\x1C-\x1F\x85\pZ]+'),
    lambda w: w <> '' AND NOT regexp_full_match(w, '(17|18|19|20)[0-9][0-9]')), ' ') AS race
  FROM ({CLEAN_RESULTS_SQL})
), runners AS (
  SELECT race, athlete_id, count(DISTINCT year_of_event) AS years FROM named WHERE athlete_id IS NOT NULL GROUP BY ALL
), repeat AS (SELECT race, count(*) FILTER (WHERE years > 1) AS returning_athletes FROM runners GROUP BY race)
SELECT n.race, count(DISTINCT event_name)::BIGINT AS names, count(DISTINCT year_of_event)::BIGINT AS editions, min(year_of_event) AS first_year,
  max(year_of_event) AS last_year, count(*)::BIGINT AS finishes, count(DISTINCT athlete_id)::BIGINT AS athletes,
  coalesce(any_value(r.returning_athletes), 0)::BIGINT AS returning_athletes
FROM named n LEFT JOIN repeat r ON n.race IS NOT DISTINCT FROM r.race GROUP BY n.race
"""

ATHLETE_COHORT_RETENTION_SQL = f"""
WITH active AS (
  SELECT DISTINCT athlete_id, year_of_event FROM ({CLEAN_RESULTS_SQL}) WHERE athlete_id IS NOT NULL AND year_of_event IS NOT NULL
), cohorts AS (SELECT athlete_id, min(year_of_event) AS cohort_year FROM active GROUP BY athlete_id),
sizes AS (SELECT cohort_year, count(*)::BIGINT AS cohort_size FROM cohorts GROUP BY cohort_year)
SELECT cohort_year, (year_of_event - cohort_year)::INTEGER AS years_since, count(*)::BIGINT AS athletes, cohort_size, 100.0 * count(*) / cohort_size AS retention_pct
FROM active JOIN cohorts USING (athlete_id) JOIN sizes USING (cohort_year) GROUP BY cohort_year, year_of_event, cohort_size
"""


# --- jobs: each replaces its table below ``target``, or writes to a new folder without one ----------

def _clean(spark: SparkSession, folder: str) -> DataFrame:
    return c.clean_results(read_raw_results(spark, folder))


def _store(spark: SparkSession, df: DataFrame, target: str | None, layer: str, name: str) -> DataFrame:
    return read_stored(spark, refresh_table(df, os.path.join(target or fresh_folder(spark, name), layer, name)))


def _keep(spark: SparkSession, purpose: str) -> Callable[[DataFrame], DataFrame]:
    """A function that stores each table it is given in the job's own folder and reads it again."""
    run, step = fresh_folder(spark, purpose), count()
    return lambda df: read_stored(spark, refresh_table(df, os.path.join(run, str(next(step)))))


def dim_athlete_history(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Every version of the athletes' attributes with its period, stored as a dimension."""
    return _store(spark, h.athlete_history(_clean(spark, folder)), target, "gold", "dim_athlete_history")


def deduplicated_results(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Earlier raw results and newly landed ones in one stored table that holds each record once."""
    columns = [*RAW_RESULT_COLUMNS, "source_file", "landed_at"]
    landed = parse_records(read_landing_lines(spark, folder))
    records = read_raw_results(spark, folder).select(columns).unionByName(landed.select(columns))
    return _store(spark, h.deduplicated(records, _keep(spark, "repeated-records")), target, "bronze", "distinct_results")


def course_speed_rating(spark: SparkSession, folder: str) -> DataFrame:
    """How fast each course runs once the strength of its field is taken out."""
    return h.course_speeds(_clean(spark, folder), _keep(spark, "course-speeds"))


def record_progression(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of each race format and gender, and how long it stood."""
    return h.record_progression(_clean(spark, folder))


def recurring_races(spark: SparkSession, folder: str) -> DataFrame:
    """Recurring races under one name, with editions, span, finishes and returning athletes."""
    return h.recurring_races(_clean(spark, folder))


def athlete_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Athletes by the year they started and the years in which they raced again."""
    return h.cohort_retention(_clean(spark, folder))
