"""The long-form reports agree with the single reports, and landed-line ingestion resumes
file by file without loss or repeats."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from conftest import normalised_rows, scale_folder
from racelake.operators import quality
from racelake.plans import cleaning, raw_profile, streams
from racelake.session import fresh_folder
from racelake.sources import landing
from racelake.sources.tables import read_stored, refresh_table
from racelake.streaming import flows


def _section(report, name):
    rows = report.filter(F.col("section") == name).collect()
    out = {}
    for r in rows:
        out.setdefault(r["item"], {})[r["metric"]] = r["value"]
    return out


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_raw_profile_report_agrees_with_single_reports(spark, scale):
    folder = scale_folder(scale)
    report = raw_profile.raw_profile_report(spark, folder)
    top = _section(report, "top_events")
    assert {k: int(v["results"]) for k, v in top.items()} == {
        r["event_name"]: r["results"] for r in raw_profile.top_events(spark, folder).collect()}
    years = _section(report, "results_per_year")
    assert sum(int(v["results"]) for v in years.values()) == spark.read.parquet(
        os.path.join(folder, "race_results.parquet")).count()
    nulls = _section(report, "nulls")
    assert {k: int(v["null_count"]) for k, v in nulls.items()} == {
        r["column_name"]: r["null_count"] for r in raw_profile.null_profile(spark, folder).collect()}
    distinct = _section(report, "distinct")["event_name"]["distinct_event_names"]
    assert int(distinct) == raw_profile.count_distinct_event_names(spark, folder).first()[0]
    countries = _section(report, "top_countries")
    assert {k: int(v["results"]) for k, v in countries.items()} == {
        r["athlete_country"]: r["results"] for r in raw_profile.top_countries(spark, folder).collect()}
    ages = _section(report, "age_distribution")
    assert {float(k): int(v["results"]) for k, v in ages.items()} == {
        r["age"]: r["results"] for r in raw_profile.age_distribution(spark, folder).collect()}
    summary = _section(report, "age_summary")["age"]
    want = raw_profile.age_summary(spark, folder).first()
    assert int(summary["count"]) == want["count"]
    assert abs(float(summary["mean"]) - want["mean"]) < 1e-9
    numeric = _section(report, "numeric")
    for row in raw_profile.describe_numeric(spark, folder).collect():
        assert int(numeric[row["column_name"]]["count"]) == row["count"]
        assert float(numeric[row["column_name"]]["max"]) == row["max"]
    shape = _section(report, "shape")
    assert [int(v["row_count"]) for v in shape.values()] == [sum(int(v["results"]) for v in years.values())]
    schema = _section(report, "schema")
    assert {k: v["data_type"] for k, v in schema.items()} == {
        r["column_name"]: r["data_type"] for r in raw_profile.profile_shape(spark, folder).collect()}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_silver_quality_report_agrees_with_funnel(spark, scale):
    folder = scale_folder(scale)
    report = cleaning.silver_quality_report(spark, folder)
    funnel = _section(report, "funnel")["all rows"]
    want = cleaning.quality_funnel(spark, folder).first()
    assert int(funnel["kept"]) == want["kept"] and int(funnel["input_rows"]) == want["input_rows"]
    assert all(int(funnel[k]) == want[k] for k in ["dropped_invalid", "dropped_speed", "total_dropped"])
    validity = _section(report, "validity")
    assert {k: int(v["results"]) for k, v in validity.items()} == {
        (None if r["is_valid"] is None else str(r["is_valid"]).lower()): r["results"]
        for r in cleaning.validity_breakdown(spark, folder).collect()}
    plausibility = _section(report, "plausibility")
    assert sum(int(v["results"]) for v in plausibility.values()) == sum(
        r["results"] for r in cleaning.plausibility_breakdown(spark, folder).collect())
    units = _section(report, "unit_breakdown")
    assert sum(int(v["results"]) for v in units.values()) == want["input_rows"]
    sample = _section(report, "clean_sample")
    assert len(sample) == min(10, want["kept"])


def test_landed_files_ingest_once_each(spark):
    lines = spark.read.parquet(os.path.join(scale_folder("odd"), "results_landing.parquet"))
    names = sorted(r[0] for r in lines.select("file_name").distinct().collect())
    run = fresh_folder(spark, "test-ingest")
    landing_dir, table, checkpoint = (os.path.join(run, x) for x in ("landing", "raw", "ck"))
    types = [f.dataType.simpleString() for f in streams.fix_landing_schema(spark, scale_folder("odd")).fields]

    def land(name, i):
        lines.filter(F.col("file_name") == name).coalesce(1).write.parquet(os.path.join(landing_dir, f"drop{i}"))

    def ingest():
        stream = flows.read_stream(spark, landing_dir + "/*", lines.schema)
        flows.append(flows.ingest_landing_lines(stream, types), table, checkpoint)
        return spark.read.parquet(table)

    land(names[0], 0)
    first = ingest().count()
    assert first == landing.record_lines(lines.filter(F.col("file_name") == names[0])).count()
    for i, name in enumerate(names[1:], start=1):
        land(name, i)
    everything = ingest()
    assert normalised_rows(everything.collect()) == normalised_rows(
        flows.ingest_landing_lines(lines, types).collect())
    assert ingest().count() == everything.count()


@pytest.mark.parametrize("most_broadcast", [0, 10])
def test_only_repeated_records_are_compared_as_a_whole(spark, tmp_path, most_broadcast):
    table = spark.createDataFrame([(1, "a"), (1, "a"), (1, "A"), (None, "a"), (None, "a"), (None, "a"), (2, None), (None, None)], "n int, t string")
    kept = []

    def keep(df):
        kept.append(read_stored(spark, refresh_table(df, os.path.join(tmp_path, "repeated"))))
        return kept[0]

    got = quality.exact_duplicate_records(table, keep, most_broadcast)
    assert {tuple(r) for r in got.collect()} == {(1, "a", 2), (None, "a", 3)} and kept[0].count() == 2
