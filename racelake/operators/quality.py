"""Data-quality checks on raw results, cleaned results and the country lookup.

Checks that need a per-group figure compared with a per-row one (late rows of a race) first
pre-aggregate to one row per group and value, so a race or athlete with a huge number of rows
never has to sit whole in one task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from racelake.functions.parsing import parse_event_start_date

RACE_KEYS = ["event_name", "event_dates"]


def _n() -> F.Column:
    return F.count(F.lit(1))


def exact_duplicate_records(df: DataFrame, keep: Callable[[DataFrame], DataFrame], most_broadcast: int = 4_000_000) -> DataFrame:
    """Records that occur more than once (all columns equal, NULL equal to NULL), with their
    number of copies.

    Rows are first counted by a hash of the record. Only those whose hash occurs again are grouped
    as whole records, so the many that occur once are never held or shuffled in full. ``keep``
    stores the repeated hashes; up to ``most_broadcast`` of them are sent to every task.
    """
    hashed = df.withColumn("_hash", F.xxhash64(*df.columns))
    repeated = keep(hashed.groupBy("_hash").agg(_n().alias("n")).filter(F.col("n") >= 2).select("_hash"))
    few = repeated.count() <= most_broadcast
    again = hashed.join(F.broadcast(repeated) if few else repeated, "_hash", "left_semi")
    return again.groupBy(*df.columns).agg(_n().alias("copies")).filter(F.col("copies") >= 2)


def event_finisher_check(raw: DataFrame) -> DataFrame:
    """Per race (name and date text): records, distinct athletes and the reported finisher
    counts, with whether the report matches the records."""
    per_race = raw.groupBy(*RACE_KEYS).agg(
        _n().alias("records"),
        F.count_distinct("athlete_id").alias("athletes"),
        F.min("event_number_of_finishers").alias("reported_min"),
        F.max("event_number_of_finishers").alias("reported_max"),
    )
    lo, hi, n = F.col("reported_min"), F.col("reported_max"), F.col("records")
    matches = (F.when(lo.isNull() & hi.isNull(), F.lit(None).cast("boolean"))
               .otherwise(F.coalesce((lo == hi) & (hi == n), F.lit(False))))
    return per_race.withColumn("matches", matches)


def lookup_conflicts(countries: DataFrame) -> DataFrame:
    """Lookup codes on two or more rows, with distinct names and continents and whether all
    their rows are identical."""
    coded = countries.filter(F.col("country_code").isNotNull())
    return (coded.groupBy("country_code").agg(
        _n().alias("rows"),
        F.count_distinct("country_name").alias("names"),
        F.count_distinct("continent").alias("continents"),
        (F.count_distinct(F.struct("country_name", "continent")) == 1).alias("same_rows"),
    ).filter(F.col("rows") >= 2))


def ingest_audit_by_file(raw: DataFrame) -> DataFrame:
    """Per landed file: its landing time, records, distinct races and span of event years."""
    return raw.groupBy("source_file").agg(
        F.min("landed_at").alias("landed_at"),
        _n().alias("records"),
        F.count_distinct(F.struct(*RACE_KEYS)).alias("races"),
        F.min("year_of_event").alias("min_year"),
        F.max("year_of_event").alias("max_year"),
    )


def split_event_arrivals(raw: DataFrame) -> DataFrame:
    """Races whose rows came in two or more landed files, with first and last landing and the
    number of rows that landed after the first.

    Rows are first counted per (race, file, landing time); the window that finds each race's
    first landing then runs over that small table only.
    """
    per_file = raw.groupBy(*RACE_KEYS, "source_file", "landed_at").agg(_n().alias("n"))
    first = F.min("landed_at").over(Window.partitionBy(*RACE_KEYS))
    per_file = per_file.withColumn("_first", first)
    return (per_file.groupBy(*RACE_KEYS).agg(
        F.count_distinct("source_file").alias("files"),
        F.min("landed_at").alias("first_landed"),
        F.max("landed_at").alias("last_landed"),
        F.sum("n").alias("records"),
        F.coalesce(F.sum(F.when(F.col("landed_at") > F.col("_first"), F.col("n"))), F.lit(0)).alias("late_records"),
    ).filter(F.col("files") >= 2))


def year_date_disagreements(raw: DataFrame) -> DataFrame:
    """Races whose year column disagrees with the year of their parsed start date.

    Rows are counted per (name, date text, year) first; the date text is parsed once per group.
    """
    groups = raw.groupBy("event_name", "event_dates", "year_of_event").agg(_n().alias("results"))
    start_year = F.year(parse_event_start_date(F.col("event_dates")))
    groups = groups.withColumn("start_year", start_year)
    return (groups.filter(F.col("year_of_event").isNotNull() & F.col("start_year").isNotNull()
                          & (F.col("year_of_event") != F.col("start_year")))
            .select("event_name", "event_dates", "year_of_event", "start_year", "results"))


def athlete_attribute_changes(clean: DataFrame) -> DataFrame:
    """Athletes whose cleaned results carry more than one gender, country or birth year.

    Rows are first reduced to distinct (athlete, gender, country, birth year) tuples with their
    counts, so the three exact distinct counts run over far fewer rows than the results.
    """
    attributes = ["athlete_gender", "athlete_country", "athlete_year_of_birth"]
    tuples = (clean.filter(F.col("athlete_id").isNotNull())
              .groupBy("athlete_id", *attributes).agg(_n().alias("_n")))
    out = tuples.groupBy("athlete_id").agg(
        F.count_distinct("athlete_gender").alias("genders"),
        F.count_distinct("athlete_country").alias("countries"),
        F.count_distinct("athlete_year_of_birth").alias("birth_years"),
        F.sum("_n").cast("bigint").alias("results"),
    )
    return out.filter((F.col("genders") > 1) | (F.col("countries") > 1) | (F.col("birth_years") > 1))


def event_attribute_changes(clean: DataFrame) -> DataFrame:
    """Event names whose cleaned results carry more than one (value, unit, type) triple,
    NULL equal to NULL, with their distinct dated editions and rows."""
    triple = F.struct("event_distance_value", "event_distance_unit", "event_type")
    out = (clean.filter(F.col("event_name").isNotNull()).groupBy("event_name").agg(
        F.count_distinct(triple).alias("variants"),
        F.count_distinct("event_start_date").alias("editions"),
        _n().alias("results"),
    ))
    return out.filter(F.col("variants") > 1)


def unmatched_country_codes(clean: DataFrame, countries: DataFrame) -> DataFrame:
    """Cleaned country codes with no exactly equal lookup code, with their results and athletes.

    Results are aggregated per code before the anti-join, so the join sees one row per code.
    """
    per_code = (clean.groupBy(F.col("athlete_country").alias("country_code"))
                .agg(_n().alias("results"), F.count_distinct("athlete_id").alias("athletes")))
    codes = countries.select("country_code").filter(F.col("country_code").isNotNull()).distinct()
    return per_code.join(codes, "country_code", "left_anti")
