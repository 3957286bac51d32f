"""Jobs that build and store the star schema: four dimensions and the results fact.

``refresh_star_schema`` replaces the tables in a target folder, and so do the jobs below when they are
given one. Otherwise each run has its own folder below the session's shared checkpoint folder, so a
DataFrame returned by one run is never overwritten by another. Every dimension and the fact of one refresh come from one
stored snapshot of the cleaned results.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from racelake.operators import cleaning as c
from racelake.operators import model as m
from racelake.plans.cleaning import CLEAN_RESULTS_SQL
from racelake.session import fresh_folder, remove_own_folder
from racelake.sources.tables import read_country_codes, read_raw_results, read_stored, refresh_table

GOLD_TABLES = ("dim_athlete", "dim_event", "dim_date", "dim_country", "fct_results")

# --- expected results as DuckDB SQL ------------------------------------------------------------

_NULLS_LAST_DESC = "DESC NULLS LAST"


def _latest_sql(key: str, attributes: list[str]) -> str:
    order = ", ".join(f"{a} {_NULLS_LAST_DESC}" for a in ["event_start_date", *attributes])
    return (f"SELECT {key}, {', '.join(attributes)}, "
            f"row_number() OVER (PARTITION BY {key} ORDER BY {order}) AS _rn "
            f"FROM clean WHERE event_start_date IS NOT NULL")


DIM_ATHLETE_SQL = f"""
WITH clean AS ({CLEAN_RESULTS_SQL}),
latest AS ({_latest_sql('athlete_id', m.ATHLETE_ATTRIBUTES)})
SELECT k.athlete_id, {', '.join('l.' + a for a in m.ATHLETE_ATTRIBUTES)}
FROM (SELECT DISTINCT athlete_id FROM clean) k
LEFT JOIN latest l ON k.athlete_id IS NOT DISTINCT FROM l.athlete_id AND l._rn = 1
"""

_EVENT_IDS_SQL = """SELECT event_name, dense_rank() OVER (ORDER BY event_name ASC NULLS FIRST)::BIGINT AS event_id
FROM (SELECT DISTINCT event_name FROM clean)"""

DIM_EVENT_SQL = f"""
WITH clean AS ({CLEAN_RESULTS_SQL}),
ids AS ({_EVENT_IDS_SQL}),
latest AS ({_latest_sql('event_name', m.EVENT_ATTRIBUTES)})
SELECT i.event_id, i.event_name, {', '.join('l.' + a for a in m.EVENT_ATTRIBUTES)}
FROM ids i LEFT JOIN latest l ON i.event_name = l.event_name AND l._rn = 1
WHERE i.event_name IS NOT NULL
"""

_DIM_DATE_BODY = """SELECT dense_rank() OVER (ORDER BY d)::BIGINT AS date_id, d AS full_date,
  year(d)::INTEGER AS year, month(d)::INTEGER AS month, day(d)::INTEGER AS day, dayname(d) AS weekday,
  quarter(d)::INTEGER AS quarter
FROM (SELECT DISTINCT event_start_date AS d FROM clean WHERE event_start_date IS NOT NULL)"""

DIM_DATE_SQL = f"""
WITH clean AS ({CLEAN_RESULTS_SQL})
{_DIM_DATE_BODY}
"""

DIM_COUNTRY_SQL = f"""
WITH clean AS ({CLEAN_RESULTS_SQL})
SELECT d.country_code, coalesce(c.country_name, d.country_code) AS country_name,
  coalesce(c.continent, 'Unknown') AS continent
FROM (SELECT DISTINCT athlete_country AS country_code FROM clean WHERE athlete_country IS NOT NULL) d
LEFT JOIN country_codes c ON d.country_code = c.country_code
"""

_FACT_ORDER = ", ".join(f"{k} ASC NULLS FIRST" for k in
                        ["athlete_id", "event_id", "date_id", *m.FACT_MEASURES])

FCT_RESULTS_SQL = f"""
WITH clean AS ({CLEAN_RESULTS_SQL}),
ids AS ({_EVENT_IDS_SQL}),
dates AS ({_DIM_DATE_BODY}),
keyed AS (
  SELECT s.athlete_id, i.event_id, d.date_id, {', '.join('s.' + x for x in m.FACT_MEASURES)}
  FROM clean s LEFT JOIN ids i ON s.event_name = i.event_name
  LEFT JOIN dates d ON s.event_start_date = d.full_date
)
SELECT row_number() OVER (ORDER BY {_FACT_ORDER})::BIGINT AS result_id, event_id, athlete_id, date_id,
  {', '.join(m.FACT_MEASURES)}
FROM keyed
"""

GOLD_REFRESH_SQL = FCT_RESULTS_SQL


# --- storage ---------------------------------------------------------------------------


def snapshot_clean_results(spark: SparkSession, raw: DataFrame, target: str) -> DataFrame:
    """Clean ``raw`` once and store it, so every model of one refresh reads the same rows."""
    refresh_table(c.clean_results(raw), target)
    return read_stored(spark, target)


def refresh_star_schema(spark: SparkSession, clean: DataFrame, countries: DataFrame, target: str) -> dict[str, str]:
    """Write the four dimensions, then the fact from the stored event and date dimensions.

    ``clean`` should be a stored snapshot. The event, date and country dimensions are built from its
    distinct races and countries, which are found in one pass. Each table replaces its previous version;
    ids are ranks and may change between refreshes. What is staged goes to a new scratch folder that is
    removed once the tables are written. Returns the path of every table.
    """
    paths = {name: os.path.join(target, name) for name in GOLD_TABLES}
    staging = fresh_folder(spark, "gold-staging")
    observed = read_stored(spark, refresh_table(m.races_and_countries(clean), os.path.join(staging, "races-and-countries")))
    races, codes = observed.filter("is_race"), observed.filter("NOT is_race")
    dimensions = {"dim_athlete": m.dim_athlete(clean), "dim_event": m.dim_event(races, staging),
                  "dim_date": m.dim_date(races, staging), "dim_country": m.dim_country(codes, countries)}
    for name, dimension in dimensions.items():
        _store_dimension(dimension, paths[name])
    events = read_stored(spark, paths["dim_event"])
    dates = read_stored(spark, paths["dim_date"])
    refresh_table(m.fct_results(clean, events, dates, staging), paths["fct_results"])
    remove_own_folder(spark, staging)
    return paths


def _store_dimension(dimension: DataFrame, path: str) -> None:
    """Replaces a stored dimension, in the order of its key, which is its first column."""
    refresh_table(m.order_by_key(dimension, dimension.columns[:1]), path)


def _stored_clean(spark: SparkSession, folder: str, run: str) -> DataFrame:
    return snapshot_clean_results(spark, read_raw_results(spark, folder), os.path.join(run, "silver", "results"))


def _dimension_job(spark: SparkSession, name: str, target: str | None, build) -> DataFrame:
    """``build(staging)`` stored as the dimension ``name`` below ``target``."""
    staging = fresh_folder(spark, f"{name}-staging")
    path = os.path.join(target or fresh_folder(spark, name), "gold", name)
    _store_dimension(build(staging), path)
    remove_own_folder(spark, staging)
    return read_stored(spark, path)


# --- jobs ------------------------------------------------------------------------------
# Each job replaces its tables below ``target``. Without a target it writes to a new folder.

def dim_athlete(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Athlete dimension: attributes of each athlete's latest dated cleaned result."""
    return _dimension_job(spark, "dim_athlete", target, lambda _: m.dim_athlete(c.clean_results(read_raw_results(spark, folder))))


def dim_event(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Event dimension: rank-based ids and each name's latest distance attributes."""
    return _dimension_job(spark, "dim_event", target, lambda staging: m.dim_event(c.clean_results(read_raw_results(spark, folder)), staging))


def dim_date(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Date dimension over observed start dates."""
    return _dimension_job(spark, "dim_date", target, lambda staging: m.dim_date(c.clean_results(read_raw_results(spark, folder)), staging))


def dim_country(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Country dimension: observed codes enriched from the lookup, with fallbacks."""
    return _dimension_job(spark, "dim_country", target, lambda _: m.dim_country(
        c.clean_results(read_raw_results(spark, folder)), read_country_codes(spark, folder)))


def fct_results(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Results fact: gapless ordered ids, event, athlete and date keys, four measures."""
    run = target or fresh_folder(spark, "fct-results")
    clean = _stored_clean(spark, folder, run)
    events = _dimension_job(spark, "dim_event", run, lambda staging: m.dim_event(clean, staging))
    dates = _dimension_job(spark, "dim_date", run, lambda staging: m.dim_date(clean, staging))
    staging, path = fresh_folder(spark, "fct-results-staging"), os.path.join(run, "gold", "fct_results")
    refresh_table(m.fct_results(clean, events, dates, staging), path)
    remove_own_folder(spark, staging)
    return read_stored(spark, path)


def gold_refresh(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Rebuild all four dimensions and the fact from one cleaned snapshot; returns the fact."""
    run = target or fresh_folder(spark, "gold-refresh")
    clean = _stored_clean(spark, folder, run)
    paths = refresh_star_schema(spark, clean, read_country_codes(spark, folder), os.path.join(run, "gold"))
    return read_stored(spark, paths["fct_results"])
