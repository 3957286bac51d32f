"""Jobs that clean raw results and document the cleaning.

Each job takes a session and the folder holding the input tables and returns a lazy
DataFrame. The ``*_SQL`` constants state the same results in DuckDB SQL over the input tables;
the test suite compares the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from racelake.operators import cleaning as c
from racelake.operators import profiling as prof
from racelake.functions import parsing as p
from racelake.sources.tables import read_raw_results

# --- expected results as DuckDB SQL ------------------------------------------------------------

# Raw rows with every parsed value and both rule outcomes.
ANNOTATED_RESULTS_SQL = r"""
WITH parsed AS (
  SELECT *,
    TRY_CAST(regexp_extract(event_distance_length, '^([0-9.]+)', 1) AS DOUBLE) AS event_distance_value,
    lower(regexp_extract(event_distance_length, '([a-zA-Z]+)$', 1)) AS event_distance_unit,
    string_split(athlete_performance, ':') AS _parts
  FROM race_results
), typed AS (
  SELECT *,
    CASE WHEN event_distance_unit IN ('km', 'mi') THEN 'distance'
         WHEN event_distance_unit = 'h' THEN 'length' ELSE 'invalid' END AS event_type,
    CASE WHEN regexp_full_match(_parts[1], '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(_parts[1]) AS INTEGER) END AS _h,
    CASE WHEN regexp_full_match(_parts[2], '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(_parts[2]) AS INTEGER) END AS _m,
    CASE WHEN regexp_full_match(split_part(_parts[3], ' ', 1), '\s*[+-]?[0-9]+\s*')
         THEN TRY_CAST(trim(split_part(_parts[3], ' ', 1)) AS INTEGER) END AS _s
  FROM parsed
), measured AS (
  SELECT *,
    CASE WHEN event_type = 'distance' AND (_h::BIGINT * 3600 + _m::BIGINT * 60 + _s) BETWEEN -2147483648 AND 2147483647
         THEN (_h::BIGINT * 3600 + _m::BIGINT * 60 + _s)::INTEGER END AS performance_seconds,
    CASE WHEN event_type = 'length'
         THEN TRY_CAST(regexp_extract(athlete_performance, '([0-9.]+)', 1) AS DOUBLE) END AS performance_km,
    (event_type = 'distance' AND regexp_matches(athlete_performance, '\bh\b'))
      OR (event_type = 'length' AND regexp_matches(athlete_performance, '\bkm\b')) AS is_valid
  FROM typed
), speeds AS (
  SELECT *,
    CASE event_distance_unit WHEN 'km' THEN event_distance_value
         WHEN 'mi' THEN event_distance_value * 1.60934::DOUBLE
         WHEN 'h' THEN performance_km END AS distance_km,
    CASE event_type WHEN 'distance' THEN performance_seconds / 3600.0::DOUBLE
         WHEN 'length' THEN event_distance_value END AS time_h
  FROM measured
), flagged AS (
  SELECT *, CASE WHEN time_h > 0 THEN distance_km / time_h END AS recomputed_speed_kmh
  FROM speeds
)
SELECT *, recomputed_speed_kmh > 0 AND recomputed_speed_kmh <= 21.0 AS is_plausible FROM flagged
"""


def _round_sql(expr: str, places: int) -> str:
    # Half up on the shortest decimal form, as Spark rounds doubles.
    return (f"coalesce(round(TRY_CAST({expr}::VARCHAR AS DECIMAL(38, 18)), {places})::DOUBLE, "
            f"round({expr}, {places}))")


_START_DATE_SQL = r"""CASE WHEN regexp_full_match(split_part(event_dates, '-', 1), '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}')
         THEN TRY_STRPTIME(split_part(event_dates, '-', 1), '%d.%m.%Y')::DATE END"""

_BIRTH_YEAR_SQL = ("CASE WHEN isnan(athlete_year_of_birth) THEN NULL "
                   "ELSE TRY_CAST(trunc(athlete_year_of_birth) AS INTEGER) END")

# Cleaned results: valid and plausible rows, typed, filled and rounded.
CLEAN_RESULTS_SQL = f"""
WITH annotated AS ({ANNOTATED_RESULTS_SQL}),
kept AS (
  SELECT *, {_START_DATE_SQL} AS _start, {_BIRTH_YEAR_SQL} AS _birth
  FROM annotated WHERE is_valid AND is_plausible
)
SELECT athlete_id, event_name, _start AS event_start_date, year_of_event,
  {_round_sql('event_distance_value', 3)} AS event_distance_value,
  event_distance_unit, event_type, event_number_of_finishers, athlete_gender,
  coalesce(athlete_country, 'unknown') AS athlete_country,
  coalesce(athlete_age_category, 'unknown') AS athlete_age_category,
  coalesce(athlete_club, 'unknown') AS athlete_club,
  _birth AS athlete_year_of_birth,
  (year_of_event - _birth)::INTEGER AS age_at_event,
  performance_seconds,
  {_round_sql('performance_km', 3)} AS performance_km,
  {_round_sql('recomputed_speed_kmh', 2)} AS recomputed_speed_kmh,
  athlete_average_speed
FROM kept
"""

CLEAN_RESULTS_PREVIEW_SQL = f"""
SELECT * FROM ({CLEAN_RESULTS_SQL}) ORDER BY {', '.join(f'{i} NULLS FIRST' for i in range(1, 19))} LIMIT 20
"""

DISTANCE_TEXT_PARSE_SQL = f"""
SELECT event_distance_length, event_distance_value, event_distance_unit, event_type, count(*) AS results
FROM ({ANNOTATED_RESULTS_SQL}) GROUP BY ALL
"""

DATE_TEXT_PARSE_SQL = f"""
SELECT event_dates, {_START_DATE_SQL} AS event_start_date, count(*) AS results
FROM race_results GROUP BY event_dates
"""

PERFORMANCE_PARSE_SQL = f"""
SELECT event_type, athlete_performance, performance_seconds, performance_km, is_valid
FROM ({ANNOTATED_RESULTS_SQL})
"""

SPEED_RECOMPUTE_SQL = f"""
SELECT event_distance_length, athlete_performance, distance_km, time_h, recomputed_speed_kmh, is_plausible,
  athlete_average_speed,
  CASE WHEN regexp_full_match(athlete_average_speed, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
       THEN TRY_CAST(athlete_average_speed AS DOUBLE) END AS reported_speed_kmh
FROM ({ANNOTATED_RESULTS_SQL}) WHERE is_valid
"""

EVENT_UNIT_BREAKDOWN_SQL = f"""
SELECT event_type, event_distance_unit, count(*) AS results FROM ({ANNOTATED_RESULTS_SQL}) GROUP BY ALL
"""

VALIDITY_BREAKDOWN_SQL = f"""
SELECT is_valid, count(*) AS results FROM ({ANNOTATED_RESULTS_SQL}) GROUP BY ALL
"""

PLAUSIBILITY_BREAKDOWN_SQL = f"""
SELECT is_plausible, count(*) AS results FROM ({ANNOTATED_RESULTS_SQL}) WHERE is_valid GROUP BY ALL
"""

QUALITY_FUNNEL_SQL = f"""
WITH counts AS (
  SELECT count(*)::BIGINT AS input_rows,
    count(*) FILTER (WHERE is_valid IS NOT TRUE)::BIGINT AS dropped_invalid,
    count(*) FILTER (WHERE is_valid AND is_plausible IS NOT TRUE)::BIGINT AS dropped_speed
  FROM ({ANNOTATED_RESULTS_SQL})
)
SELECT input_rows, dropped_invalid, dropped_speed,
  input_rows - dropped_invalid - dropped_speed AS kept,
  dropped_invalid + dropped_speed AS total_dropped,
  CASE WHEN input_rows > 0 THEN 100.0 * dropped_invalid / input_rows END AS dropped_invalid_pct,
  CASE WHEN input_rows > 0 THEN 100.0 * dropped_speed / input_rows END AS dropped_speed_pct,
  CASE WHEN input_rows > 0 THEN 100.0 * (input_rows - dropped_invalid - dropped_speed) / input_rows END AS kept_pct,
  CASE WHEN input_rows > 0 THEN 100.0 * (dropped_invalid + dropped_speed) / input_rows END AS total_dropped_pct
FROM counts
"""

FINISHES_BY_YEAR_TYPE_SQL = f"""
SELECT year_of_event, event_type, count(*) AS finishes, avg(recomputed_speed_kmh) AS mean_speed_kmh
FROM ({CLEAN_RESULTS_SQL}) GROUP BY ALL
"""


# --- jobs ------------------------------------------------------------------------------

def clean_results(spark: SparkSession, folder: str) -> DataFrame:
    """Typed cleaned results: the table every model is built from."""
    return c.clean_results(read_raw_results(spark, folder))


def clean_results_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Twenty cleaned rows in ascending order of all columns, for a repeatable visual check."""
    return prof.preview(clean_results(spark, folder), 20)


def distance_text_parse(spark: SparkSession, folder: str) -> DataFrame:
    """How each distinct distance text parses into value, unit and race type, with its rows."""
    raw = read_raw_results(spark, folder).select("event_distance_length")
    counted = prof.rows_per_group(raw, "event_distance_length")
    return c.parse_event_columns(counted).select(
        "event_distance_length", "event_distance_value", "event_distance_unit", "event_type", "results")


def date_text_parse(spark: SparkSession, folder: str) -> DataFrame:
    """How each distinct event-date text yields the start date, with its rows.

    Counting first and parsing the distinct texts afterwards keeps the parser off the hot path.
    """
    counted = prof.rows_per_group(read_raw_results(spark, folder), "event_dates")
    return counted.select("event_dates", p.parse_event_start_date(F.col("event_dates")).alias("event_start_date"),
                          "results")


def performance_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Each raw performance parsed into seconds or kilometres, with its validity flag."""
    annotated = c.annotate_quality(read_raw_results(spark, folder))
    return annotated.select("event_type", "athlete_performance", "performance_seconds", "performance_km", "is_valid")


def speed_recompute(spark: SparkSession, folder: str) -> DataFrame:
    """Recomputed speed of each valid result, its plausibility and the reported speed."""
    valid = c.annotate_quality(read_raw_results(spark, folder)).filter(F.col("is_valid"))
    return valid.select("event_distance_length", "athlete_performance", "distance_km", "time_h",
                        "recomputed_speed_kmh", "is_plausible", "athlete_average_speed",
                        p.parse_decimal(F.col("athlete_average_speed")).alias("reported_speed_kmh"))


def event_unit_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    return prof.event_unit_breakdown(read_raw_results(spark, folder))


def validity_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    return prof.validity_breakdown(read_raw_results(spark, folder))


def plausibility_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    return prof.plausibility_breakdown(read_raw_results(spark, folder))


def quality_funnel(spark: SparkSession, folder: str) -> DataFrame:
    return prof.quality_funnel(read_raw_results(spark, folder))


def finishes_by_year_type(spark: SparkSession, folder: str) -> DataFrame:
    """Valid finishes and their mean recomputed speed per year of event and race type."""
    clean = clean_results(spark, folder)
    return (clean.groupBy("year_of_event", "event_type")
            .agg(F.count(F.lit(1)).alias("finishes"), F.avg("recomputed_speed_kmh").alias("mean_speed_kmh")))


def silver_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """How the cleaning treats the raw results, as one long (section, item, metric, value) table.

    Sections: how each distinct distance text parses; a sample of parsed performances; the
    type/unit breakdown; validity and plausibility outcomes; recomputed against reported speed
    for a sample of valid rows; the funnel; and a sample of cleaned rows. Samples are the first
    rows in a fixed order, so the report is repeatable. The breakdown, both outcomes and the
    funnel are all sums over one small aggregate of the parsed rows by (type, unit, validity,
    plausibility), so they share one parsing pass.
    """
    raw = read_raw_results(spark, folder)
    annotated = c.annotate_quality(raw)
    rows = prof.report_rows
    outcomes = annotated.groupBy("event_type", "event_distance_unit", "is_valid", "is_plausible") \
        .agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").cast("bigint").alias("results")
    units = outcomes.groupBy("event_type", "event_distance_unit").agg(total)
    validity = outcomes.groupBy("is_valid").agg(total)
    plausibility = outcomes.filter(F.col("is_valid")).groupBy("is_plausible").agg(total)
    valid = F.coalesce(F.col("is_valid"), F.lit(False))
    plausible = F.coalesce(F.col("is_plausible"), F.lit(False))
    funnel = prof.funnel_from_counts(outcomes.agg(
        F.sum("n").alias("input_rows"),
        F.coalesce(F.sum(F.when(~valid, F.col("n"))), F.lit(0)).alias("dropped_invalid"),
        F.coalesce(F.sum(F.when(valid & ~plausible, F.col("n"))), F.lit(0)).alias("dropped_speed"),
    ))
    distances = distance_text_parse(spark, folder)
    performances = prof.preview(annotated.select("event_type", "athlete_performance", "performance_seconds",
                                                 "performance_km", "is_valid"), 10)
    speeds = prof.preview(annotated.filter(F.col("is_valid")).select(
        "athlete_performance", "recomputed_speed_kmh", "athlete_average_speed", "is_plausible"), 10)
    sample = prof.preview(c.clean_results(raw), 10).withColumn("_row", F.monotonically_increasing_id())
    clean_columns = [x for x in sample.columns if x != "_row"]
    parts = [
        rows(distances, "distance_parse", "event_distance_length",
             ["event_distance_value", "event_distance_unit", "event_type", "results"]),
        rows(performances, "performance_parse", "athlete_performance",
             ["event_type", "performance_seconds", "performance_km", "is_valid"]),
        rows(units, "unit_breakdown", F.concat_ws("/", "event_type", F.coalesce("event_distance_unit", F.lit("NULL"))),
             ["results"]),
        rows(validity, "validity", "is_valid", ["results"]),
        rows(plausibility, "plausibility", "is_plausible", ["results"]),
        rows(speeds, "speed_check", "athlete_performance",
             ["recomputed_speed_kmh", "athlete_average_speed", "is_plausible"]),
        rows(funnel.withColumn("item", F.lit("all rows")), "funnel", "item", prof.FUNNEL_COLUMNS),
        rows(sample, "clean_sample", "_row", clean_columns),
    ]
    return prof.stack_reports(parts)
