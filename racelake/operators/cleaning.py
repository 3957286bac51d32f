"""Cleaning of raw results into the typed results table, and of the country lookup.

Everything here is a narrow transformation: a chain of projections and filters that Spark
fuses into one whole-stage-codegen stage with no shuffle. The same functions serve batch
DataFrames and streams, since each row is judged alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from racelake.functions import parsing as p
from racelake.functions.text import snake_case_names
from racelake.operators.columns import evaluate_once
from racelake.sources.schemas import CLEAN_RESULT_COLUMNS, COUNTRY_COLUMNS

# Attributes whose NULL becomes 'unknown' in the cleaned table; gender is left as it is.
FILLED_COLUMNS = ("athlete_club", "athlete_country", "athlete_age_category")
FILL_VALUE = "unknown"

# Decimal places kept for the rounded measures (half up on the shortest decimal form).
ROUNDING = {"recomputed_speed_kmh": 2, "performance_km": 3, "event_distance_value": 3}


def rename_columns_to_snake_case(df: DataFrame) -> DataFrame:
    """Rename every column to snake case ('Event distance/length' -> 'event_distance_length')."""
    return df.toDF(*snake_case_names(df.columns))


def parse_event_columns(df: DataFrame, source: str = "event_distance_length") -> DataFrame:
    """Add the race's distance value, unit and type parsed from the distance text."""
    df = evaluate_once(df.withColumn("event_distance_unit", p.race_unit(F.col(source))), ["event_distance_unit"])
    return df.withColumns({"event_distance_value": p.race_value(F.col(source)), "event_type": p.race_kind(F.col("event_distance_unit"))})


def parse_performance_columns(df: DataFrame, source: str = "athlete_performance") -> DataFrame:
    """Add seconds for set-distance races and kilometres for set-time races (else NULL)."""
    result = p.race_result(F.col(source), F.col("event_type"))
    return df.withColumns({"performance_seconds": result["seconds"], "performance_km": result["km"]})


def validity_flag(df: DataFrame, source: str = "athlete_performance") -> DataFrame:
    """Add ``is_valid``: the performance's unit fits the race type (three-valued)."""
    return df.withColumn("is_valid", p.race_result(F.col(source), F.col("event_type"))["fits"])


def derive_speed_columns(df: DataFrame) -> DataFrame:
    """Add kilometres covered, hours taken and the recomputed average speed (unrounded)."""
    speed = p.race_speed(*map(F.col, ("event_distance_unit", "event_distance_value", "performance_seconds", "performance_km")))
    return df.withColumns({"distance_km": speed["km"], "time_h": speed["hours"], "recomputed_speed_kmh": speed["kmh"]})


def plausibility_flag(df: DataFrame, cap: float = p.MAX_PLAUSIBLE_SPEED_KMH) -> DataFrame:
    """Add ``is_plausible``: 0 < recomputed speed <= cap (three-valued)."""
    return df.withColumn("is_plausible", p.is_plausible_speed(F.col("recomputed_speed_kmh"), cap))


# Columns parsed from the feed's text that the rules and the cleaned table read.
PARSED_COLUMNS = ["event_distance_value", "event_distance_unit", "event_type", "performance_seconds",
                  "performance_km", "distance_km", "time_h", "recomputed_speed_kmh", "is_valid", "is_plausible"]


def annotate_quality(raw: DataFrame, cap: float = p.MAX_PLAUSIBLE_SPEED_KMH) -> DataFrame:
    """Raw rows with every parsed column and both rule outcomes, nothing dropped.

    Profiling and the quality funnel read this; ``clean_results`` keeps the rows where both
    flags are true.
    """
    df = parse_performance_columns(parse_event_columns(raw))
    df = plausibility_flag(derive_speed_columns(validity_flag(df)), cap)
    return evaluate_once(df, PARSED_COLUMNS)


def fill_unknown(df: DataFrame, columns=FILLED_COLUMNS, value: str = FILL_VALUE) -> DataFrame:
    """Replace NULL in the given text columns with ``value``."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(value)) for c in columns})


def round_measures(df: DataFrame, scales: dict[str, int] = ROUNDING) -> DataFrame:
    """Round each measure half up to its number of decimal places."""
    return df.withColumns({c: F.round(F.col(c), n) for c, n in scales.items()})


def derive_athlete_columns(df: DataFrame) -> DataFrame:
    """Add the start date, the integer birth year and the age at the event."""
    df = df.withColumns({
        "event_start_date": p.parse_event_start_date(F.col("event_dates")),
        "athlete_year_of_birth": p.cast_birth_year(F.col("athlete_year_of_birth")),
    })
    return df.withColumn("age_at_event",
                         p.age_at_event(F.col("year_of_event"), F.col("athlete_year_of_birth")))


def clean_results(raw: DataFrame, cap: float = p.MAX_PLAUSIBLE_SPEED_KMH) -> DataFrame:
    """Typed, cleaned results: rows whose performance fits the race and whose recomputed speed
    is plausible, with 18 columns. Repeats stay; no keys are assigned here.

    The raw reported speed passes through as text; the working columns for distance and time
    are dropped. Works on batch DataFrames and on streams alike.
    """
    df = annotate_quality(rename_columns_to_snake_case(raw), cap)
    df = df.filter(F.col("is_valid") & F.col("is_plausible"))
    df = round_measures(fill_unknown(derive_athlete_columns(df)))
    return df.select(*CLEAN_RESULT_COLUMNS)


def clean_countries(raw: DataFrame) -> DataFrame:
    """The country lookup under snake-case names, every row kept exactly as delivered."""
    return rename_columns_to_snake_case(raw).select(*COUNTRY_COLUMNS)


def filter_plausible_age(raw: DataFrame, low: float = 10, high: float = 100) -> DataFrame:
    """Raw rows with a double ``age`` (event year minus birth year) within [low, high]."""
    age = p.raw_age(F.col("year_of_event"), F.col("athlete_year_of_birth"))
    return raw.withColumn("age", age).filter(F.col("age").between(low, high))
