"""Named tables, ingestion of real CSV files, and jobs that are run again with the same target."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from conftest import normalised_rows, scale_folder
from racelake.operators import cleaning, model
from racelake.plans import gold, landing, publishing, streams
from racelake.session import fresh_folder
from racelake.sources.catalog import publish_table, read_named
from racelake.sources.landing import parse_records
from racelake.sources.schemas import RAW_RESULT_COLUMNS, RESULT_HEADERS
from racelake.sources.tables import read_landing_lines, read_raw_results


def _rows(df):
    return normalised_rows(df.collect())


@pytest.fixture(scope="module")
def published(spark):
    folder, target = scale_folder("odd"), fresh_folder(spark, "test-layers")
    return folder, target, publishing.publish_layers(spark, folder, target).collect()


def test_nine_commented_tables_are_read_back_by_name(spark, published):
    folder, _, listed = published
    raw = read_raw_results(spark, folder).unionByName(parse_records(read_landing_lines(spark, folder)))
    clean = cleaning.clean_results(raw)
    countries = spark.read.parquet(os.path.join(folder, "country_codes.parquet"))
    got = {(r.layer, r.table_name): (r.row_count, r.column_count) for r in listed}
    assert got == {
        ("bronze", "raw_marathon"): (raw.count(), 15), ("bronze", "raw_countries"): (countries.count(), 3),
        ("silver", "marathon_obt"): (clean.count(), 18), ("silver", "countries"): (countries.count(), 3),
        ("gold", "dim_athlete"): (clean.select("athlete_id").distinct().count(), 6),
        ("gold", "dim_event"): (clean.select("event_name").dropna().distinct().count(), 6),
        ("gold", "dim_date"): (clean.select("event_start_date").dropna().distinct().count(), 7),
        ("gold", "dim_country"): (model.dim_country(clean, countries).count(), 3),
        ("gold", "fct_results"): (clean.count(), 8)}
    assert all(r.comment for r in listed)
    assert spark.table("bronze.raw_marathon").columns[:13] == RESULT_HEADERS
    assert _rows(spark.sql("SELECT * FROM silver.marathon_obt")) == _rows(clean)


def test_publishing_again_changes_no_count_and_a_new_target_moves_the_names(spark, published):
    folder, target, listed = published
    assert publishing.publish_layers(spark, folder, target).collect() == listed
    other = publishing.publish_layers(spark, scale_folder("sf0.001"), fresh_folder(spark, "test-layers")).collect()
    assert other[0].row_count < listed[0].row_count
    assert publishing.publish_layers(spark, folder, target).collect() == listed


def test_a_table_that_owns_its_files_is_not_replaced(spark):
    spark.range(3).write.mode("overwrite").saveAsTable("kept_numbers")
    path = fresh_folder(spark, "test-catalog")
    spark.range(5).write.parquet(path)
    with pytest.raises(ValueError):
        publish_table(spark, "default", "kept_numbers", path, "five numbers")
    assert read_named(spark, "kept_numbers").count() == 3
    spark.sql("DROP TABLE kept_numbers")


@pytest.mark.parametrize("name, key", [("dim_athlete", "athlete_id"), ("dim_event", "event_id"), ("dim_country", "country_code")])
def test_dimensions_are_replaced_and_stored_in_key_order(spark, name, key):
    target = fresh_folder(spark, "test-gold-target")
    getattr(gold, name)(spark, scale_folder("sf0.01"), target)
    path = os.path.join(target, "gold", name)
    parts = sorted(f for f in os.listdir(path) if f.endswith(".parquet"))
    keys = [r[0] for part in parts for r in spark.read.parquet(os.path.join(path, part)).select(key).coalesce(1).collect()]
    assert len(keys) > 5 and keys == sorted(keys, key=lambda k: (k is not None, k))
    small = getattr(gold, name)(spark, scale_folder("sf0.001"), target)
    assert _rows(small) == _rows(getattr(gold, name)(spark, scale_folder("sf0.001"))) and small.count() < len(keys)


def _write_files(lines, landing_dir, names, modified):
    os.makedirs(landing_dir, exist_ok=True)
    for name in names:
        path = os.path.join(landing_dir, name)
        rows = sorted((r.line_no, r.line) for r in lines if r.file_name == name)
        with open(path, "w", encoding="utf-8", newline="") as file:
            file.write("".join(line + "\n" for _, line in rows))
        os.utime(path, (modified, modified))


def test_csv_files_are_ingested_once_whatever_their_dates(spark):
    table = read_landing_lines(spark, scale_folder("odd"))
    lines = table.collect()
    names = sorted({r.file_name for r in lines})
    run = fresh_folder(spark, "test-csv-files")
    landing_dir, target = os.path.join(run, "landing"), os.path.join(run, "target")
    columns = [*RAW_RESULT_COLUMNS, "source_file"]
    _write_files(lines, landing_dir, names[1:3], 1_600_000_000)
    first = streams.ingest_csv_files(spark, landing_dir, target).select(columns)
    assert _rows(first) == _rows(parse_records(table.where(F.col("file_name").isin(names[1:3]))).select(columns))
    _write_files(lines, landing_dir, [*names[:1], *names[3:]], 1_000_000_000)  # older than the first ones
    want = _rows(parse_records(table).select(columns))
    assert _rows(streams.ingest_csv_files(spark, landing_dir, target).select(columns)) == want
    assert _rows(streams.ingest_csv_files(spark, landing_dir, target).select(columns)) == want


def test_csv_lines_with_odd_characters_are_kept_exactly(spark):
    # Made-up records with quotes, separators and control characters in their text.
    records = ['2020,01.06.2020,"A ""b"", c",50km,9,5:00:00 h,x\\y,SWE,1980.0,F,W35,9.1,1', "  2020 , x\x01y,'a',,,,,,bad,M,,,99999999999999999999",
               "only one field", ",,,,,,,,,,,,", '"open quote,1,2', "2020,a,b,c,1,2,3,4,5,6,7,8,9,10,11", "é,中文,\t,50km"]
    run = fresh_folder(spark, "test-csv-odd")
    os.makedirs(os.path.join(run, "landing"))
    with open(os.path.join(run, "landing", "odd.csv"), "w", encoding="utf-8", newline="") as file:
        file.write("\n".join(["any, header", records[0], "", *records[1:]]))
    lines = spark.createDataFrame([("odd.csv", None, i + 2, r) for i, r in enumerate(records)], "file_name string, landed_at timestamp, line_no long, line string")
    columns = [*RAW_RESULT_COLUMNS, "source_file"]
    got = streams.ingest_csv_files(spark, os.path.join(run, "landing"), os.path.join(run, "target"))
    assert _rows(got.select(columns)) == _rows(parse_records(lines).select(columns))


def test_quarantine_withholds_no_line(spark):
    folder, target = scale_folder("odd"), fresh_folder(spark, "test-quarantine")
    bad = landing.landing_quarantine(spark, folder, target)
    raw = spark.read.parquet(os.path.join(target, "bronze", "landed_results"))
    assert bad.count() > 0 and raw.count() == parse_records(read_landing_lines(spark, folder)).count()
    before = bad.count()
    assert landing.landing_quarantine(spark, folder, target).count() == before


def test_stream_jobs_resume_with_the_same_target(spark):
    folder, target = scale_folder("sf0.001"), fresh_folder(spark, "test-stream-target")
    for job in (streams.clean_results_stream, streams.ingest_results_landing, streams.dim_athlete_upsert_stream, streams.running_results_per_year):
        own = os.path.join(target, job.__name__)
        assert _rows(job(spark, folder, own)) == _rows(job(spark, folder, own)), job.__name__
