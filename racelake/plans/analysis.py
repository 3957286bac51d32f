"""Analysis jobs over cleaned results and the stored star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from racelake.operators import analysis as a
from racelake.operators import cleaning as c
from racelake.operators import model as m
from racelake.plans.cleaning import CLEAN_RESULTS_SQL
from racelake.plans.gold import DIM_ATHLETE_SQL, DIM_COUNTRY_SQL, DIM_DATE_SQL, FCT_RESULTS_SQL, _stored_clean
from racelake.session import fresh_folder
from racelake.sources.tables import read_country_codes, read_raw_results, read_stored, refresh_table

# --- expected results as DuckDB SQL ------------------------------------------------------------

EVENT_LEADERBOARD_SQL = f"""
SELECT event_name, event_start_date, event_type, athlete_id, performance_seconds, performance_km,
  rank() OVER (PARTITION BY event_name, event_start_date, event_type
               ORDER BY CASE WHEN event_type = 'distance' THEN performance_seconds::DOUBLE
                             WHEN event_type = 'length' THEN -performance_km END ASC NULLS FIRST)::INTEGER AS place,
  count(*) OVER (PARTITION BY event_name, event_start_date, event_type)::BIGINT AS finishers
FROM ({CLEAN_RESULTS_SQL})
"""

ATHLETE_CAREER_SUMMARY_SQL = f"""
SELECT athlete_id, count(*)::BIGINT AS results, count(DISTINCT (event_name, event_start_date))::BIGINT AS races,
  min(year_of_event) AS first_year, max(year_of_event) AS last_year,
  count(*) FILTER (WHERE event_type = 'distance')::BIGINT AS distance_results,
  count(*) FILTER (WHERE event_type = 'length')::BIGINT AS length_results,
  avg(recomputed_speed_kmh) AS mean_speed_kmh, max(recomputed_speed_kmh) AS best_speed_kmh
FROM ({CLEAN_RESULTS_SQL}) GROUP BY athlete_id
"""

RESULTS_BY_CONTINENT_YEAR_SQL = f"""
WITH fact AS ({FCT_RESULTS_SQL}), dates AS ({DIM_DATE_SQL}), athletes AS ({DIM_ATHLETE_SQL}),
countries AS ({DIM_COUNTRY_SQL})
SELECT c.continent, d.year, count(*)::BIGINT AS results, count(DISTINCT f.athlete_id)::BIGINT AS athletes
FROM fact f LEFT JOIN dates d ON f.date_id = d.date_id
LEFT JOIN athletes a ON f.athlete_id = a.athlete_id
LEFT JOIN countries c ON a.athlete_country = c.country_code
GROUP BY c.continent, d.year
"""

ATHLETE_PERSONAL_BESTS_SQL = f"""
WITH c AS ({CLEAN_RESULTS_SQL}), ranked AS (
  SELECT *, count(*) OVER w AS results,
    row_number() OVER (w ORDER BY CASE WHEN event_type = 'distance' THEN -performance_seconds::DOUBLE
                                       ELSE performance_km END DESC NULLS LAST, year_of_event ASC NULLS LAST) AS rn
  FROM c WINDOW w AS (PARTITION BY athlete_id, event_type, event_distance_value, event_distance_unit)
)
SELECT athlete_id, event_type, event_distance_value, event_distance_unit, results::BIGINT AS results,
  performance_seconds AS best_seconds, performance_km AS best_km, year_of_event AS best_year
FROM ranked WHERE rn = 1
"""

EVENT_EDITION_SUMMARY_SQL = f"""
SELECT event_name, event_start_date, event_type, count(*)::BIGINT AS finishers,
  count(DISTINCT athlete_id)::BIGINT AS athletes, count(DISTINCT nullif(athlete_country, 'unknown'))::BIGINT AS countries,
  min(performance_seconds) AS winning_seconds, max(performance_km) AS winning_km,
  avg(recomputed_speed_kmh) AS mean_speed_kmh
FROM ({CLEAN_RESULTS_SQL}) GROUP BY ALL
"""

PARTICIPATION_BY_COUNTRY_YEAR_SQL = f"""
SELECT athlete_country, year_of_event, count(*)::BIGINT AS results, count(DISTINCT athlete_id)::BIGINT AS athletes,
  CASE WHEN count(athlete_gender) > 0
       THEN 100.0 * count(*) FILTER (WHERE athlete_gender = 'F') / count(athlete_gender) END AS women_pct
FROM ({CLEAN_RESULTS_SQL}) GROUP BY ALL
"""

COURSE_RECORDS_SQL = f"""
WITH c AS ({CLEAN_RESULTS_SQL}), ranked AS (
  SELECT *, count(*) OVER w AS finishes,
    row_number() OVER (w ORDER BY CASE WHEN event_type = 'distance' THEN -performance_seconds::DOUBLE
                                       ELSE performance_km END DESC NULLS LAST,
                                  event_start_date IS NOT NULL DESC, event_start_date ASC, athlete_id ASC NULLS LAST) AS rn
  FROM c WINDOW w AS (PARTITION BY event_name, event_type, event_distance_value, event_distance_unit)
)
SELECT event_name, event_type, event_distance_value, event_distance_unit, finishes::BIGINT AS finishes,
  performance_seconds AS record_seconds, performance_km AS record_km, athlete_id AS record_athlete_id,
  event_start_date AS record_date
FROM ranked WHERE rn = 1
"""

SPEED_BY_AGE_CATEGORY_SQL = f"""
SELECT athlete_gender, athlete_age_category, event_type, count(*)::BIGINT AS results,
  count(DISTINCT athlete_id)::BIGINT AS athletes, avg(recomputed_speed_kmh) AS mean_speed_kmh,
  min(recomputed_speed_kmh) AS min_speed_kmh, max(recomputed_speed_kmh) AS max_speed_kmh
FROM ({CLEAN_RESULTS_SQL}) GROUP BY ALL
"""

ATHLETE_YEARLY_PROGRESS_SQL = f"""
WITH y AS (
  SELECT athlete_id, year_of_event, count(*)::BIGINT AS results, max(recomputed_speed_kmh) AS best_speed_kmh
  FROM ({CLEAN_RESULTS_SQL}) WHERE athlete_id IS NOT NULL AND year_of_event IS NOT NULL GROUP BY ALL
)
SELECT athlete_id, year_of_event, results, best_speed_kmh,
  lag(year_of_event) OVER w AS previous_year, lag(best_speed_kmh) OVER w AS previous_best_speed_kmh,
  best_speed_kmh - lag(best_speed_kmh) OVER w AS change_kmh
FROM y WINDOW w AS (PARTITION BY athlete_id ORDER BY year_of_event)
"""


# --- jobs ------------------------------------------------------------------------------

def event_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Every cleaned result placed within its race."""
    results = c.clean_results(read_raw_results(spark, folder)).select(*a.RACE, "athlete_id", "performance_seconds", "performance_km")
    return a.event_leaderboard(read_stored(spark, refresh_table(results, fresh_folder(spark, "leaderboard"))))


def athlete_career_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per athlete: results, races, years active and speeds."""
    return a.athlete_career_summary(c.clean_results(read_raw_results(spark, folder)))


def results_by_continent_year(spark: SparkSession, folder: str) -> DataFrame:
    """Results and distinct athletes per continent and year, by each athlete's latest country."""
    clean = _stored_clean(spark, folder, fresh_folder(spark, "continent-year"))
    return a.results_by_continent_year(clean, m.dim_athlete(clean), m.dim_country(clean, read_country_codes(spark, folder)))


def approx_speed_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Exact results and approximate 10th, 50th and 90th percentile of recomputed speed per race
    type."""
    return a.approx_percentiles(c.clean_results(read_raw_results(spark, folder)), "event_type",
                                "recomputed_speed_kmh")


def athlete_personal_bests(spark: SparkSession, folder: str) -> DataFrame:
    """Each athlete's best performance per race format and the first year they reached it."""
    return a.personal_bests(c.clean_results(read_raw_results(spark, folder)))


def event_edition_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per race edition: finishers, athletes, countries, winning performance and mean speed."""
    return a.edition_summary(c.clean_results(read_raw_results(spark, folder)))


def participation_by_country_year(spark: SparkSession, folder: str) -> DataFrame:
    """Per athlete country and year: results, athletes and the share of results by women."""
    return a.participation_by_country_year(c.clean_results(read_raw_results(spark, folder)))


def course_records(spark: SparkSession, folder: str) -> DataFrame:
    """Per event and race format: finishes and the best performance ever, its holder and date."""
    return a.course_records(c.clean_results(read_raw_results(spark, folder)))


def speed_by_age_category(spark: SparkSession, folder: str) -> DataFrame:
    """Per gender, age category and race type: results, athletes and recomputed speeds."""
    return a.speed_by_age_category(c.clean_results(read_raw_results(spark, folder)))


def athlete_yearly_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Each athlete's best speed per year and its change since their previous active year."""
    return a.athlete_yearly_progress(c.clean_results(read_raw_results(spark, folder)))
