"""Incremental refresh of the star schema when new cleaned rows arrive.

A full refresh re-ranks every id. The incremental refresh instead keeps every existing id and
writes only what changed:

- the fact gets the new rows appended, with result ids continuing after the current maximum
  in the fact's order;
- the date and country dimensions get their new keys appended (dates numbered after the
  current maximum in date order);
- the athlete and event dimensions are change logs: each refresh appends one row per key its
  new rows touch, with a ``refresh`` number; the current dimension is each key's row from its
  latest refresh. New event names get ids after the current maximum, in name order.

Every table is partitioned by the refresh number. A refresh reads only the partitions of earlier
refreshes and overwrites only its own (dynamic partition overwrite), so a refresh that failed
part-way can simply be run again with the same number.

Each dimension row keeps the date its attributes come from, so a touched key's new row is the
greater of its stored (date, attributes) and the latest (date, attributes) among the new rows:
the same rule as a full rebuild, computed from the new rows and the dimension alone. The
highest ids handed out so far are kept in a one-row-per-refresh table. The work of a refresh
therefore follows the new rows and the dimension sizes, never the fact or the history.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from racelake.functions.parsing import calendar_attributes
from racelake.operators import model as m
from racelake.operators.keys import ordered_ids
from racelake.session import fresh_folder, remove_own_folder

TABLES = ("dim_athlete", "dim_event", "dim_date", "dim_country", "fct_results", "_high_water")
DATE = "event_start_date"


def table_paths(target: str) -> dict[str, str]:
    return {name: os.path.join(target, name) for name in TABLES}


def _write(df: DataFrame, path: str, refresh_number: int) -> None:
    (df.withColumn("refresh", F.lit(refresh_number)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("refresh").parquet(path))


def _before(spark: SparkSession, path: str, refresh_number: int) -> DataFrame:
    """A table as it stood before the given refresh."""
    return spark.read.parquet(path).filter(F.col("refresh") < refresh_number)


def current_rows(log: DataFrame, key: str) -> DataFrame:
    """Each key's row from its latest refresh (NULL keys included), in the dimension's columns."""
    latest = Window.partitionBy(key)
    newest = log.withColumn("_last", F.max("refresh").over(latest)).filter(F.col("refresh") == F.col("_last"))
    return newest.drop("refresh", "_last", "latest_date")


def _latest(df: DataFrame, key: str, attributes: list[str]) -> DataFrame:
    """Per key, the greatest (date, attributes) struct among dated rows (NULL when none)."""
    best = F.max(F.when(F.col(DATE).isNotNull(), F.struct(DATE, *attributes))).alias("_latest")
    return df.groupBy(key).agg(best)


def _unpack(df: DataFrame, key: str, attributes: list[str], extra: list[str] = ()) -> DataFrame:
    return df.select(*extra, key, *[F.col(f"_latest.{a}").alias(a) for a in attributes],
                     F.col(f"_latest.{DATE}").alias("latest_date"))


def _merge_latest(log: DataFrame, new_clean: DataFrame, key: str, attributes: list[str]) -> DataFrame:
    """Touched keys with the greater of their stored and their new (date, attributes)."""
    new = _latest(new_clean, key, attributes)
    newest = Window.partitionBy(key)
    last = log.withColumn("_last", F.max("refresh").over(newest)).filter(F.col("refresh") == F.col("_last"))
    touched = new.select(F.col(key).alias("_touched"))
    stored = last.join(touched, last[key].eqNullSafe(touched["_touched"]), "left_semi")
    stored = stored.select(F.col(key).alias("_key"), F.when(F.col("latest_date").isNotNull(), F.struct(
        F.col("latest_date").alias(DATE), *attributes)).alias("_stored"))
    joined = new.join(stored, new[key].eqNullSafe(stored["_key"]), "left")
    return joined.select(key, F.greatest("_latest", "_stored").alias("_latest"))


def _high_water(spark: SparkSession, path: str, refresh_number: int) -> tuple[int, int, int]:
    row = _before(spark, path, refresh_number).orderBy(F.desc("refresh")).first()
    return row["result_id"], row["event_id"], row["date_id"]


def _record_high_water(spark: SparkSession, paths: dict[str, str], refresh_number: int,
                       result_id: int, event_id: int, date_id: int) -> None:
    marks = spark.createDataFrame([(result_id, event_id, date_id)], "result_id bigint, event_id bigint, date_id bigint")
    _write(marks, paths["_high_water"], refresh_number)


def _max(df: DataFrame, column: str) -> int:
    return df.agg(F.coalesce(F.max(column), F.lit(0))).first()[0]


def build(spark: SparkSession, clean: DataFrame, countries: DataFrame, target: str) -> dict[str, str]:
    """The first full build, laid out for incremental refreshes (refresh number 0)."""
    paths = table_paths(target)
    staging = fresh_folder(spark, "incremental-staging")
    athletes = _unpack(_latest(clean, "athlete_id", m.ATHLETE_ATTRIBUTES), "athlete_id", m.ATHLETE_ATTRIBUTES)
    _write(athletes, paths["dim_athlete"], 0)
    per_name = _unpack(_latest(clean, "event_name", m.EVENT_ATTRIBUTES), "event_name", m.EVENT_ATTRIBUTES)
    events = ordered_ids(per_name, [F.asc_nulls_first("event_name")], "event_id", "event-ids", staging)
    _write(events.filter(F.col("event_name").isNotNull()), paths["dim_event"], 0)
    _write(m.dim_date(clean, staging), paths["dim_date"], 0)
    _write(m.dim_country(clean, countries), paths["dim_country"], 0)
    stored_events = current_rows(spark.read.parquet(paths["dim_event"]), "event_name")
    dates = spark.read.parquet(paths["dim_date"]).drop("refresh")
    _write(m.fct_results(clean, stored_events, dates, staging), paths["fct_results"], 0)
    remove_own_folder(spark, staging)
    _record_high_water(spark, paths, 0, _max(spark.read.parquet(paths["fct_results"]), "result_id"),
                       _max(spark.read.parquet(paths["dim_event"]), "event_id"), _max(dates, "date_id"))
    return paths


def refresh(spark: SparkSession, paths: dict[str, str], new_clean: DataFrame, countries: DataFrame,
            refresh_number: int) -> None:
    """Apply the newly cleaned rows ``new_clean`` to the stored schema."""
    staging = fresh_folder(spark, "incremental-staging")
    last_result, last_event, last_date = _high_water(spark, paths["_high_water"], refresh_number)

    # Athletes touched by the new rows: the greater of stored and new latest values.
    athlete_log = _before(spark, paths["dim_athlete"], refresh_number)
    athletes = _merge_latest(athlete_log, new_clean, "athlete_id", m.ATHLETE_ATTRIBUTES)
    _write(_unpack(athletes, "athlete_id", m.ATHLETE_ATTRIBUTES), paths["dim_athlete"], refresh_number)

    # Events: existing names keep their id, new names follow the highest id so far.
    event_log = _before(spark, paths["dim_event"], refresh_number)
    known = current_rows(event_log, "event_name").select("event_name", "event_id")
    touched = _merge_latest(event_log, new_clean.filter(F.col("event_name").isNotNull()), "event_name",
                            m.EVENT_ATTRIBUTES)
    touched = _unpack(touched, "event_name", m.EVENT_ATTRIBUTES)
    kept_ids = touched.join(known, "event_name", "inner")
    new_names = touched.join(known, "event_name", "left_anti")
    numbered = ordered_ids(new_names, [F.asc("event_name")], "event_id", "event-ids", staging)
    new_event_ids = numbered.count()
    numbered = numbered.withColumn("event_id", F.col("event_id") + F.lit(last_event))
    columns = ["event_id", "event_name", *m.EVENT_ATTRIBUTES, "latest_date"]
    _write(kept_ids.select(*columns).unionByName(numbered.select(*columns)), paths["dim_event"], refresh_number)

    # Dates: new dates appended after the highest id so far.
    dates = _before(spark, paths["dim_date"], refresh_number)
    fresh_dates = (new_clean.select(F.col(DATE).alias("full_date")).filter(F.col("full_date").isNotNull())
                   .distinct().join(dates.select("full_date"), "full_date", "left_anti"))
    dated = ordered_ids(fresh_dates, [F.asc("full_date")], "date_id", "date-ids", staging)
    new_date_ids = dated.count()
    _write(dated.select((F.col("date_id") + F.lit(last_date)).alias("date_id"), "full_date",
                        *[c.alias(n) for n, c in calendar_attributes(F.col("full_date")).items()]),
           paths["dim_date"], refresh_number)

    # Countries: codes seen for the first time.
    stored_codes = _before(spark, paths["dim_country"], refresh_number).select("country_code").distinct()
    _write(m.dim_country(new_clean, countries).join(stored_codes, "country_code", "left_anti"),
           paths["dim_country"], refresh_number)

    # Fact: new rows keyed with the current dimensions, ids continuing after the highest so far.
    events = current_rows(spark.read.parquet(paths["dim_event"]).filter(F.col("refresh") <= refresh_number),
                          "event_name")
    dates = spark.read.parquet(paths["dim_date"]).filter(F.col("refresh") <= refresh_number).drop("refresh")
    keyed = m.attach_keys(new_clean, events, dates).select(*m.FACT_COLUMNS[1:])
    facts = ordered_ids(keyed, m.fact_order(), "result_id", "result-ids", staging)
    facts = facts.withColumn("result_id", F.col("result_id") + F.lit(last_result)).select(*m.FACT_COLUMNS)
    _write(facts, paths["fct_results"], refresh_number)
    _record_high_water(spark, paths, refresh_number, last_result + facts.count(),
                       last_event + new_event_ids, last_date + new_date_ids)
    remove_own_folder(spark, staging)
