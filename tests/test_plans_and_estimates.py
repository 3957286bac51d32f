"""Physical-plan properties, order independence and the accuracy of the estimating queries."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from conftest import normalised_rows, scale_folder
from racelake.operators import cleaning, model
from racelake.plans import analysis, cleaning as cleaning_jobs, raw_profile
from racelake.session import fresh_folder
from racelake.sources.tables import read_raw_results


def _plan(df) -> str:
    """The physical plan as ``explain`` prints it."""
    import contextlib
    import io

    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_cleaning_is_one_narrow_stage_without_python(spark):
    plan = _plan(cleaning_jobs.clean_results(spark, scale_folder("sf0.01")))
    assert "Exchange" not in plan
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert plan.count("regexp_extract(event_distance_length") <= 2
    assert plan.split("== Physical Plan ==")[1].lstrip().startswith("*(")


def test_latest_value_dimension_does_not_depend_on_partitioning(spark):
    raw = read_raw_results(spark, scale_folder("sf0.01"))
    clean = cleaning.clean_results(raw)
    one = model.dim_athlete(clean.repartition(1))
    many = model.dim_athlete(clean.repartition(16, "event_name"))
    assert normalised_rows(one.collect()) == normalised_rows(many.collect())


def test_ordered_ids_do_not_gather_rows_in_one_task(spark):
    raw = read_raw_results(spark, scale_folder("sf0.01"))
    clean = cleaning.clean_results(raw)
    fact = model.fct_results(clean, model.dim_event(clean), model.dim_date(clean))
    plan = _plan(fact)
    assert "SinglePartition" not in plan.split("BroadcastExchange")[0]
    ids = fact.agg(F.count("*"), F.countDistinct("result_id"), F.max("result_id")).first()
    assert ids[0] == ids[1] == ids[2] == clean.count()


def test_small_dimensions_come_from_one_pass_over_results(spark):
    # Made-up results: NULL names, dates and countries, a race whose attributes changed, and repeats.
    rows = [("Dam Run", dt.date(2020, 5, 1), 50.0, "km", "distance", 9, "SWE"), ("Dam Run", dt.date(2021, 5, 1), 55.0, "km", "distance", None, None),
            ("Dam Run", None, 60.0, "km", "distance", 7, "FIN"), ("Hill Day", None, 24.0, "h", "length", 3, "unknown"),
            (None, dt.date(2022, 1, 2), 6.0, "h", "length", 2, "SWE"), (None, None, 6.0, "h", "length", 2, None)]
    names = ["event_name", "event_start_date", *model.EVENT_ATTRIBUTES, "athlete_country"]
    schema = "event_name string, event_start_date date, event_distance_value double, event_distance_unit string, event_type string, event_number_of_finishers int, athlete_country string"
    folder = fresh_folder(spark, "test-results")
    spark.createDataFrame(rows * 3, schema).select(*names).write.parquet(folder)
    results = spark.read.parquet(folder)
    lookup = spark.createDataFrame([("SWE", "Sweden", "Europe"), ("SWE", "Sverige", "Europe"), (None, "none", None)], "country_code string, country_name string, continent string")

    observed = model.races_and_countries(results)
    assert _plan(observed).count("FileScan") == 1
    races, codes = observed.filter("is_race"), observed.filter("NOT is_race")
    assert (races.count(), codes.count()) == (6, 4)
    for few, all_rows in [(model.dim_event(races), model.dim_event(results)), (model.dim_date(races), model.dim_date(results)),
                          (model.dim_country(codes, lookup), model.dim_country(results, lookup))]:
        assert normalised_rows(few.collect()) == normalised_rows(all_rows.collect())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_distinct_names_within_five_percent(spark, scale):
    folder = scale_folder(scale)
    estimate = raw_profile.approx_distinct_event_names(spark, folder).first()[0]
    exact = read_raw_results(spark, folder).select("event_name").dropna().distinct().count()
    assert abs(estimate - exact) <= 0.05 * exact


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_percentiles_within_one_percent_of_rank(spark, scale):
    folder = scale_folder(scale)
    got = {r["event_type"]: r for r in analysis.approx_speed_percentiles(spark, folder).collect()}
    clean = cleaning_jobs.clean_results(spark, folder).select("event_type", "recomputed_speed_kmh")
    speeds = {}
    for row in clean.collect():
        speeds.setdefault(row[0], []).append(row[1])
    assert set(got) == set(speeds)
    for kind, values in speeds.items():
        values.sort()
        n = len(values)
        assert got[kind]["results"] == n
        for q, name in [(0.1, "p10"), (0.5, "p50"), (0.9, "p90")]:
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got[kind][name]]
            assert ranks, (kind, name)
            assert min(abs(r - target) for r in ranks) <= 0.01 * n


def test_fact_keys_resolve_and_rows_match_clean_rows(spark):
    from racelake.plans import gold

    folder = scale_folder("odd")
    fact = gold.gold_refresh(spark, folder)
    clean = cleaning_jobs.clean_results(spark, folder)
    assert fact.count() == clean.count()
    events = model.dim_event(clean).select("event_id")
    dates = model.dim_date(clean).select("date_id")
    assert fact.filter(F.col("event_id").isNotNull()).join(events, "event_id", "left_anti").count() == 0
    assert fact.filter(F.col("date_id").isNotNull()).join(dates, "date_id", "left_anti").count() == 0


def test_cleaning_is_the_same_with_ansi_off(spark):
    folder = scale_folder("odd")
    before = spark.conf.get("spark.sql.ansi.enabled")
    try:
        spark.conf.set("spark.sql.ansi.enabled", "true")
        with_ansi = normalised_rows(cleaning_jobs.clean_results(spark, folder).collect())
        spark.conf.set("spark.sql.ansi.enabled", "false")
        without = normalised_rows(cleaning_jobs.clean_results(spark, folder).collect())
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
    assert with_ansi == without
