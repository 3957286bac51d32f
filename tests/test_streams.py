"""Streaming flows: files landing one by one give the batch result, a restart resumes where it
stopped, and a run with no new input changes nothing."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from conftest import normalised_rows, scale_folder
from racelake.operators import cleaning, model, profiling
from racelake.plans import streams
from racelake.session import fresh_folder
from racelake.sources.schemas import feed_schema
from racelake.sources.tables import read_raw_results
from racelake.streaming import flows, stateful


@pytest.fixture(scope="module")
def landed(spark):
    """The small raw table split into one Parquet file per landed source file."""
    raw = read_raw_results(spark, scale_folder("sf0.001"))
    files = sorted(r[0] for r in raw.select("source_file").distinct().collect())
    assert len(files) >= 3
    staging = fresh_folder(spark, "landed-parts")
    parts = []
    for i, name in enumerate(files):
        path = os.path.join(staging, f"part{i:03d}")
        raw.filter(F.col("source_file") == name).coalesce(1).write.parquet(path)
        parts.append(path)
    return raw, parts


def _land(parts_done, parts, landing):
    """Move the next parts into the landing folder (copies of already-written Parquet files)."""
    import shutil
    for path in parts:
        for f in os.listdir(path):
            if f.endswith(".parquet"):
                shutil.copy(os.path.join(path, f), os.path.join(landing, f"{os.path.basename(path)}-{f}"))
        parts_done.append(path)


def _rows(df):
    return normalised_rows(df.collect())


def test_clean_stream_resumes_without_loss_or_repeats(spark, landed):
    raw, parts = landed
    run = fresh_folder(spark, "test-clean-stream")
    landing, table, checkpoint = (os.path.join(run, x) for x in ("landing", "silver", "checkpoint"))
    os.makedirs(landing)
    done = []

    def run_once():
        flows.append(flows.clean_results_stream(flows.read_stream(spark, landing, raw.schema, max_files_per_trigger=1)),
                     table, checkpoint)
        return spark.read.parquet(table)

    _land(done, parts[:1], landing)
    first = run_once()
    assert _rows(first) == _rows(cleaning.clean_results(raw.filter(F.col("source_file").isin(
        [r[0] for r in spark.read.parquet(*done).select("source_file").distinct().collect()]))))
    _land(done, parts[1:], landing)
    assert _rows(run_once()) == _rows(cleaning.clean_results(raw))
    assert _rows(run_once()) == _rows(cleaning.clean_results(raw))


def test_running_counts_and_funnel_match_batch(spark, landed):
    raw, parts = landed
    run = fresh_folder(spark, "test-running")
    landing = os.path.join(run, "landing")
    os.makedirs(landing)
    done = []
    years, funnel = os.path.join(run, "years"), os.path.join(run, "funnel")

    def run_once():
        stream = flows.read_stream(spark, landing, raw.schema, max_files_per_trigger=1)
        stateful.keep_counts_current(stream, ["year_of_event"], years, os.path.join(run, "ck-years"))
        stream = flows.read_stream(spark, landing, raw.schema, max_files_per_trigger=1)
        stateful.keep_funnel_current(cleaning.annotate_quality(stream), funnel, os.path.join(run, "ck-funnel"))

    _land(done, parts[:2], landing)
    run_once()
    _land(done, parts[2:], landing)
    run_once()
    run_once()
    assert _rows(spark.read.parquet(years)) == _rows(profiling.results_per_year(raw))
    assert _rows(spark.read.parquet(funnel)) == _rows(profiling.quality_funnel(raw))


@pytest.mark.parametrize("reverse", [False, True])
def test_athlete_merge_equals_dimension_in_any_arrival_order(spark, landed, reverse):
    raw, parts = landed
    parts = list(reversed(parts)) if reverse else parts
    run = fresh_folder(spark, "test-merge")
    landing, table = os.path.join(run, "landing"), os.path.join(run, "dim_athlete")
    os.makedirs(landing)
    done = []

    def run_once():
        clean = cleaning.clean_results(flows.read_stream(spark, landing, raw.schema, max_files_per_trigger=1))
        stateful.merge_latest_athletes(clean, table, os.path.join(run, "ck"))
        return stateful.athlete_rows(stateful.read_merged(spark, table))

    _land(done, parts[:1], landing)
    first = run_once()
    seen = spark.read.parquet(*done)
    assert _rows(first) == _rows(model.dim_athlete(cleaning.clean_results(seen)))
    _land(done, parts[1:], landing)
    assert _rows(run_once()) == _rows(model.dim_athlete(cleaning.clean_results(raw)))
    assert _rows(run_once()) == _rows(model.dim_athlete(cleaning.clean_results(raw)))


def test_csv_stream_skips_headers_and_tracks_files(spark):
    run = fresh_folder(spark, "test-csv-stream")
    landing = os.path.join(run, "landing")
    os.makedirs(landing)
    header = ",".join(f.name for f in feed_schema().fields)
    # Made-up records; the second file swaps no columns but quotes a club with a comma.
    first = [header, '2018,06.01.2018,Alder Trail,50km,20,5:00:00 h,North,SWE,1980.0,F,W35,10.0,1']
    second = [header, '2019,5.1.2019,Alder Trail,55KM,25,5:00:00 h,"Club, e.V.",NOR,,F,,10000,1',
              '2020,01.06.2020,Cedar Day,24h,12,240.6 km,,XXX,bad,M,M23,n/a,3']
    table, checkpoint = os.path.join(run, "raw"), os.path.join(run, "ck")
    with open(os.path.join(landing, "a.csv"), "w") as fh:
        fh.write("\n".join(first) + "\n")
    flows.append(flows.read_csv_stream(spark, landing, feed_schema()), table, checkpoint)
    with open(os.path.join(landing, "b.csv"), "w") as fh:
        fh.write("\n".join(second) + "\n")
    flows.append(flows.read_csv_stream(spark, landing, feed_schema()), table, checkpoint)
    flows.append(flows.read_csv_stream(spark, landing, feed_schema()), table, checkpoint)
    got = spark.read.parquet(table)
    rows = sorted(((r["source_file"], r["Athlete club"] or "", r["Athlete year of birth"]) for r in got.collect()),
                  key=repr)
    assert rows == [("a.csv", "North", 1980.0), ("b.csv", "", None), ("b.csv", "Club, e.V.", None)]
    assert cleaning.clean_results(got.drop("source_file", "landed_at")).count() == 3


def test_landing_to_gold_rerun_adds_nothing(spark):
    folder = scale_folder("sf0.001")
    run = fresh_folder(spark, "test-landing-to-gold")
    paths = streams.run_landing_to_gold(spark, folder, run)
    counts = {n: spark.read.parquet(os.path.join(run, *n.split("/"))).count()
              for n in ("bronze/landed_results", "bronze/results", "silver/results", "silver/countries")}
    fact = _rows(spark.read.parquet(paths["fct_results"]))
    streams.run_landing_to_gold(spark, folder, run)
    again = {n: spark.read.parquet(os.path.join(run, *n.split("/"))).count() for n in counts}
    assert again == counts
    assert _rows(spark.read.parquet(paths["fct_results"])) == fact
    assert len(fact) == counts["silver/results"]
    lines = spark.read.parquet(os.path.join(folder, "results_landing.parquet"))
    records = lines.filter((F.col("line_no") > 1) & (F.col("line") != "")).count()
    assert counts["bronze/landed_results"] == records
    assert counts["bronze/results"] == read_raw_results(spark, folder).count()


def test_landing_to_gold_equals_a_batch_build(spark):
    from racelake.operators import model
    from racelake.sources.landing import parse_records

    folder = scale_folder("odd")
    run = fresh_folder(spark, "test-landing-to-gold-batch")
    paths = streams.run_landing_to_gold(spark, folder, run)
    lines = spark.read.parquet(os.path.join(folder, "results_landing.parquet"))
    raw = read_raw_results(spark, folder).unionByName(parse_records(lines))
    clean = cleaning.clean_results(raw)
    want = model.fct_results(clean, model.dim_event(clean), model.dim_date(clean))
    assert _rows(spark.read.parquet(paths["fct_results"])) == _rows(want)


def test_country_feed_keeps_every_row_across_restarts(spark):
    countries = spark.read.parquet(os.path.join(scale_folder("odd"), "country_codes.parquet"))
    halves = countries.randomSplit([0.5, 0.5], seed=7)
    run = fresh_folder(spark, "test-countries")
    landing, raw, clean = (os.path.join(run, x) for x in ("landing", "raw", "clean"))
    for i, half in enumerate(halves):
        half.coalesce(1).write.parquet(os.path.join(landing, f"drop{i}"))
        flows.append(flows.read_stream(spark, landing + "/*", countries.schema), raw, os.path.join(run, "ck-raw"))
        stored = spark.read.parquet(raw)
        flows.append(flows.clean_countries_stream(flows.read_stream(spark, raw, stored.schema)), clean,
                     os.path.join(run, "ck-clean"))
    flows.append(flows.clean_countries_stream(flows.read_stream(spark, raw, stored.schema)), clean,
                 os.path.join(run, "ck-clean"))
    assert _rows(spark.read.parquet(clean)) == _rows(countries)
