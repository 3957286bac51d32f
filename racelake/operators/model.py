"""The star schema over cleaned results: athlete, event, date and country dimensions and the
results fact.

Latest-value attributes are one aggregate per key: ``max`` over a struct that leads with the
date, so the latest dated row wins and ties go to the greatest attribute tuple (NULL lowest).
The aggregate combines map-side, so an athlete or race with a huge number of rows never
lands whole in one task, and the result does not depend on partitioning or arrival order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from racelake.functions.parsing import calendar_attributes
from racelake.operators.keys import ordered_ids

ATHLETE_ATTRIBUTES = ["athlete_gender", "athlete_country", "athlete_age_category", "athlete_club",
                      "athlete_year_of_birth"]
EVENT_ATTRIBUTES = ["event_distance_value", "event_distance_unit", "event_type",
                    "event_number_of_finishers"]
FACT_MEASURES = ["performance_seconds", "performance_km", "recomputed_speed_kmh", "age_at_event"]
FACT_COLUMNS = ["result_id", "event_id", "athlete_id", "date_id"] + FACT_MEASURES


def latest_by_key(df: DataFrame, keys: list[str], date: str, attributes: list[str]) -> DataFrame:
    """Attributes of each key's row with the greatest non-NULL ``date``.

    Rows with a NULL date are ignored; a key with none gets NULL attributes. Ties on the date
    go to the greatest attribute tuple, compared left to right with NULL lowest. A NULL on
    the chosen row stays NULL.
    """
    latest = F.max(F.when(F.col(date).isNotNull(), F.struct(date, *attributes))).alias("_latest")
    return df.groupBy(*keys).agg(latest).select(*keys, *[F.col(f"_latest.{a}").alias(a) for a in attributes])


def races_and_countries(results: DataFrame) -> DataFrame:
    """The distinct races of ``results`` and their distinct athlete countries, told apart by ``is_race``.

    Both come from one pass. Repeats do not change the event, date and country dimensions, so these
    can be built from the few rows returned here as well as from all results.
    """
    race, country = ["event_name", "event_start_date", *EVENT_ATTRIBUTES], ["athlete_country"]
    return results.groupingSets([race, country], *race, *country).agg(
        (F.grouping("athlete_country") == 1).alias("is_race"))


def dim_athlete(results: DataFrame) -> DataFrame:
    """One row per athlete id (NULL is a group) with the attributes of the latest dated result."""
    return latest_by_key(results, ["athlete_id"], "event_start_date", ATHLETE_ATTRIBUTES)


def dim_event(results: DataFrame, staging: str | None = None) -> DataFrame:
    """One row per non-NULL event name, with its rank-based id and latest distance attributes.

    Ids rank all distinct names, NULL first, so they start at 2 when some name is NULL. The
    aggregate already has one row per name, so numbering it in name order is the dense rank.
    """
    per_name = latest_by_key(results, ["event_name"], "event_start_date", EVENT_ATTRIBUTES)
    numbered = ordered_ids(per_name, [F.asc_nulls_first("event_name")], "event_id", "event-ids", staging)
    return numbered.filter(F.col("event_name").isNotNull()).select("event_id", "event_name", *EVENT_ATTRIBUTES)


def dim_date(results: DataFrame, staging: str | None = None) -> DataFrame:
    """One row per observed non-NULL start date with a dense id and calendar attributes."""
    dates = (results.select(F.col("event_start_date").alias("full_date"))
             .filter(F.col("full_date").isNotNull()).distinct())
    numbered = ordered_ids(dates, [F.asc("full_date")], "date_id", "date-ids", staging)
    return numbered.select("date_id", "full_date",
                           *[c.alias(n) for n, c in calendar_attributes(F.col("full_date")).items()])


def dim_country(results: DataFrame, countries: DataFrame) -> DataFrame:
    """Observed country codes enriched from the lookup by exact code.

    A code without a match keeps itself as name and 'Unknown' as continent; a code on two
    lookup rows gives two rows; unused lookup rows give none. The lookup is joined as is:
    the planner broadcasts it while its size stays under the broadcast threshold and falls
    back to a shuffle join when it does not.
    """
    codes = (results.select(F.col("athlete_country").alias("country_code"))
             .filter(F.col("country_code").isNotNull()).distinct())
    lookup = countries.select("country_code", "country_name", "continent")
    joined = codes.join(lookup, "country_code", "left")
    return joined.select("country_code",
                         F.coalesce("country_name", "country_code").alias("country_name"),
                         F.coalesce("continent", F.lit("Unknown")).alias("continent"))


def fact_order() -> list[Column]:
    keys = ["athlete_id", "event_id", "date_id"] + FACT_MEASURES
    return [F.asc_nulls_first(k) for k in keys]


def attach_keys(results: DataFrame, events: DataFrame, dates: DataFrame) -> DataFrame:
    """Clean rows with their event and date ids (left lookups; unmatched rows keep NULL)."""
    ev = events.select("event_name", "event_id")
    dt = dates.select(F.col("full_date").alias("event_start_date"), "date_id")
    return results.join(ev, "event_name", "left").join(dt, "event_start_date", "left")


def fct_results(results: DataFrame, events: DataFrame, dates: DataFrame, staging: str | None = None) -> DataFrame:
    """One row per clean row: a gapless ordered result id, three keys and four measures."""
    keyed = attach_keys(results, events, dates).select(*FACT_COLUMNS[1:])
    return ordered_ids(keyed, fact_order(), "result_id", "result-ids", staging).select(*FACT_COLUMNS)


def order_by_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """A dimension in ascending key order (NULL first), for readers that want sorted output.

    A global sort is a range shuffle of the whole table, so it is applied only on request."""
    return df.orderBy(*[F.asc_nulls_first(k) for k in keys])
