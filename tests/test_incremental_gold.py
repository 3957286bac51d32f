"""The incremental star-schema refresh against a full rebuild over the same cleaned rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import normalised_rows, scale_folder
from racelake.operators import incremental, model
from racelake.plans import streams
from racelake.session import fresh_folder


@pytest.fixture(scope="module")
def refreshed(spark):
    run = fresh_folder(spark, "test-incremental")
    paths = streams.run_incremental_gold_refresh(spark, scale_folder("sf0.001"), run)
    history = spark.read.parquet(f"{run}/silver/results")
    new = spark.read.parquet(f"{run}/silver/new_results")
    return paths, history, new


def _current(spark, paths, name, key):
    return incremental.current_rows(spark.read.parquet(paths[name]), key)


def test_fact_covers_all_rows_with_gapless_ids(spark, refreshed):
    paths, history, new = refreshed
    fact = spark.read.parquet(paths["fct_results"])
    n = history.count() + new.count()
    stats = fact.agg(F.count("*"), F.countDistinct("result_id"), F.min("result_id"), F.max("result_id")).first()
    assert tuple(stats) == (n, n, 1, n)


def test_dimensions_equal_a_full_rebuild(spark, refreshed):
    paths, history, new = refreshed
    everything = history.unionByName(new)
    athletes = _current(spark, paths, "dim_athlete", "athlete_id")
    assert normalised_rows(athletes.collect()) == normalised_rows(model.dim_athlete(everything).collect())
    events = _current(spark, paths, "dim_event", "event_name").drop("event_id")
    assert normalised_rows(events.collect()) == normalised_rows(model.dim_event(everything).drop("event_id").collect())
    dates = spark.read.parquet(paths["dim_date"]).drop("refresh")
    assert dates.count() == dates.select("date_id").distinct().count()
    assert normalised_rows(dates.drop("date_id").collect()) == normalised_rows(
        model.dim_date(everything).drop("date_id").collect())


def test_earlier_ids_are_kept(spark, refreshed):
    paths, history, _ = refreshed
    first_events = spark.read.parquet(paths["dim_event"]).filter("refresh = 0").select("event_name", "event_id")
    now = _current(spark, paths, "dim_event", "event_name").select("event_name", F.col("event_id").alias("now"))
    joined = first_events.join(now, "event_name")
    assert joined.filter(F.col("event_id") != F.col("now")).count() == 0
    assert joined.count() == first_events.count()


def test_fact_joins_back_to_the_cleaned_rows(spark, refreshed):
    paths, history, new = refreshed
    fact = spark.read.parquet(paths["fct_results"])
    events = _current(spark, paths, "dim_event", "event_name")
    dates = spark.read.parquet(paths["dim_date"]).drop("refresh")
    back = (fact.join(events.select("event_id", "event_name"), "event_id", "left")
            .join(dates.select("date_id", F.col("full_date").alias("event_start_date")), "date_id", "left")
            .select("event_name", "event_start_date", "athlete_id", *model.FACT_MEASURES))
    want = history.unionByName(new).select("event_name", "event_start_date", "athlete_id", *model.FACT_MEASURES)
    assert normalised_rows(back.collect()) == normalised_rows(want.collect())


def test_two_refreshes_equal_a_full_rebuild(spark):
    from racelake.operators import cleaning
    from racelake.sources.landing import parse_records
    from racelake.sources.tables import read_country_codes, read_raw_results

    folder = scale_folder("odd")
    countries = read_country_codes(spark, folder)
    history = cleaning.clean_results(read_raw_results(spark, folder))
    lines = spark.read.parquet(f"{folder}/results_landing.parquet")
    names = sorted(r[0] for r in lines.select("file_name").distinct().collect())
    batches = [cleaning.clean_results(parse_records(lines.filter(F.col("file_name").isin(part))))
               for part in (names[:2], names[2:])]
    run = fresh_folder(spark, "test-two-refreshes")
    paths = incremental.build(spark, history, countries, run)
    for number, batch in enumerate(batches, start=1):
        incremental.refresh(spark, paths, batch, countries, number)
    # Running the last refresh again (as after a failure part-way) changes nothing.
    incremental.refresh(spark, paths, batches[1], countries, 2)
    everything = history.unionByName(batches[0]).unionByName(batches[1])
    assert normalised_rows(_current(spark, paths, "dim_athlete", "athlete_id").collect()) == normalised_rows(
        model.dim_athlete(everything).collect())
    events = _current(spark, paths, "dim_event", "event_name")
    assert events.count() == events.select("event_id").distinct().count()
    assert normalised_rows(events.drop("event_id").collect()) == normalised_rows(
        model.dim_event(everything).drop("event_id").collect())
    fact = spark.read.parquet(paths["fct_results"])
    n = everything.count()
    assert tuple(fact.agg(F.count("*"), F.countDistinct("result_id"), F.max("result_id")).first()) == (n, n, n)
