"""A small invented feed with known outcomes for every cleaning rule and every gold table."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from conftest import normalised_rows
from racelake.operators import cleaning, model, profiling
from racelake.session import fresh_folder
from racelake.sources.csv_files import list_landing_files, file_names, read_csv_inferred

# Invented results: row 7 repeats row 1; rows 8-17 each fail one rule.
RESULTS_CSV = """Year of event,Event dates,Event name,Event distance/length,Event number of finishers,Athlete performance,Athlete club,Athlete country,Athlete year of birth,Athlete gender,Athlete age category,Athlete average speed,Athlete ID
2018,06.01.2018,Alder Trail,50km,20,5:00:00 h,North,SWE,1980.0,F,W35,10.0,1
2019,5.1.2019,Alder Trail,55KM,25,5:00:00 h,,NOR,,F,,10000,1
2019,31.12.2019-01.01.2020,Birch Hundred,100mi,8,25:00:00 h,East,USA,1975.0,M,M40,6.4,2
2020,01.06.2020,Cedar Day,24h,12,240.6004 km,West,XXX,1990.0,M,M23,n/a,3
2020,05.-06.09.2020,Dune Loop,42km,5,2:00:00 h,,,2018.0,,,21.0,4
1798,01.06.1798,Elm Walk,50mi,1,10:00:00 h,,GBR,1760.0,M,M35,8.0,5
2018,06.01.2018,Alder Trail,50km,20,5:00:00 h,North,SWE,1980.0,F,W35,10.0,1
2020,01.07.2020,Fir Week,6d,9,600.000 km,,SWE,1970.0,M,M50,4.2,6
2018,06.01.2018,Alder Trail,50km,20,50.000 km,,SWE,1971.0,M,M45,,7
2020,01.06.2020,Cedar Day,24h,12,24:00:00 h,,SWE,1972.0,F,W45,,8
2018,06.01.2018,Alder Trail,50km,20,,,SWE,1973.0,F,W45,,9
2018,06.01.2018,Alder Trail,50km,20,5:00:00h,,SWE,1974.0,M,M40,10.0,10
2019,31.12.2019-01.01.2020,Birch Hundred,100mi,8,2d 03:00:00 h,,USA,1975.0,M,M40,3.2,11
2020,05.-06.09.2020,Dune Loop,42km,5,1:59:59 h,,USA,1976.0,M,M40,21.0,12
2018,06.01.2018,Alder Trail,50km,20,0:00:00 h,,USA,1977.0,F,W40,,13
2020,01.06.2020,Cedar Day,24h,12,0.000 km,,USA,1978.0,F,W40,0.0,14
2018,06.01.2018,Alder Trail,50km,20,7:15 h,,USA,1979.0,M,M35,6.9,15
"""

# Invented lookup: XXX is missing and KEN unused on purpose.
COUNTRIES_CSV = """Country Code,Country Name,Continent
GBR,Great Britain,Europe
KEN,Kenya,Africa
NOR,Norway,Europe
SWE,Sweden,Europe
USA,United States,North America
"""


@pytest.fixture(scope="module")
def feeds(spark):
    folder = fresh_folder(spark, "golden")
    os.makedirs(os.path.join(folder, "results"))
    os.makedirs(os.path.join(folder, "countries"))
    with open(os.path.join(folder, "results", "results.csv"), "w", encoding="utf-8") as fh:
        fh.write(RESULTS_CSV)
    with open(os.path.join(folder, "countries", "countries.csv"), "w", encoding="utf-8") as fh:
        fh.write(COUNTRIES_CSV)
    raw = read_csv_inferred(spark, os.path.join(folder, "results"))
    countries = cleaning.clean_countries(read_csv_inferred(spark, os.path.join(folder, "countries")))
    return folder, raw, countries


def test_inferred_types_and_file_listing(spark, feeds):
    folder, raw, _ = feeds
    types = dict(raw.dtypes)
    assert types["Athlete year of birth"] == "double"
    assert types["Year of event"] == "int"
    listed = file_names(list_landing_files(spark, os.path.join(folder, "results"))).collect()
    assert [r["file_name"] for r in listed] == ["results.csv"]
    assert listed[0]["length"] == len(RESULTS_CSV.encode())


def test_kept_rows(feeds):
    _, raw, _ = feeds
    clean = cleaning.clean_results(raw)
    rows = sorted((r["athlete_id"], r["event_start_date"], r["performance_seconds"], r["performance_km"],
                   r["recomputed_speed_kmh"], r["age_at_event"]) for r in clean.collect())
    assert rows == [
        (1, dt.date(2018, 1, 6), 18000, None, 10.0, 38),
        (1, dt.date(2018, 1, 6), 18000, None, 10.0, 38),
        (1, dt.date(2019, 1, 5), 18000, None, 11.0, None),
        (2, dt.date(2019, 12, 31), 90000, None, 6.44, 44),
        (3, dt.date(2020, 6, 1), None, 240.6, 10.03, 30),
        (4, None, 7200, None, 21.0, 2),
        (5, dt.date(1798, 6, 1), 36000, None, 8.05, 38),
    ]


def test_funnel(feeds):
    _, raw, _ = feeds
    funnel = profiling.quality_funnel(cleaning.rename_columns_to_snake_case(raw)).first()
    assert (funnel["input_rows"], funnel["dropped_invalid"], funnel["dropped_speed"], funnel["kept"]) == (17, 5, 5, 7)
    assert funnel["kept"] + funnel["total_dropped"] == funnel["input_rows"]


def test_gold_tables(spark, feeds):
    _, raw, countries = feeds
    clean = cleaning.clean_results(raw)
    events = model.dim_event(clean)
    assert [(r["event_id"], r["event_name"]) for r in events.orderBy("event_id").collect()] == [
        (1, "Alder Trail"), (2, "Birch Hundred"), (3, "Cedar Day"), (4, "Dune Loop"), (5, "Elm Walk")]
    alder = events.filter(F.col("event_id") == 1).first()
    assert (alder["event_distance_value"], alder["event_number_of_finishers"]) == (55.0, 25)
    dune = events.filter(F.col("event_id") == 4).first()
    assert dune["event_distance_value"] is None and dune["event_type"] is None

    dates = model.dim_date(clean)
    assert [(r["date_id"], str(r["full_date"]), r["weekday"]) for r in dates.orderBy("date_id").collect()] == [
        (1, "1798-06-01", "Friday"), (2, "2018-01-06", "Saturday"), (3, "2019-01-05", "Saturday"),
        (4, "2019-12-31", "Tuesday"), (5, "2020-06-01", "Monday")]

    athletes = {r["athlete_id"]: tuple(r)[1:] for r in model.dim_athlete(clean).collect()}
    assert athletes[1] == ("F", "NOR", "unknown", "unknown", None)
    assert athletes[4] == (None, None, None, None, None)

    country_rows = sorted(tuple(r) for r in model.dim_country(clean, countries).collect())
    assert country_rows == [("GBR", "Great Britain", "Europe"), ("NOR", "Norway", "Europe"),
                            ("SWE", "Sweden", "Europe"), ("USA", "United States", "North America"),
                            ("XXX", "XXX", "Unknown"), ("unknown", "unknown", "Unknown")]

    fact = model.fct_results(clean, events, dates)
    got = [(r["result_id"], r["event_id"], r["athlete_id"], r["date_id"]) for r in fact.orderBy("result_id").collect()]
    assert got == [(1, 1, 1, 2), (2, 1, 1, 2), (3, 1, 1, 3), (4, 2, 2, 4), (5, 3, 3, 5), (6, 4, 4, None), (7, 5, 5, 1)]


def test_duplicate_headers_are_refused(spark):
    df = spark.createDataFrame([(1, 2)], "`Event Name` int, `event name` int")
    with pytest.raises(ValueError):
        cleaning.rename_columns_to_snake_case(df)


def test_schema_fixed_from_one_sample_reads_every_file(spark, feeds):
    from racelake.sources.csv_files import infer_csv_schema, read_csv
    from racelake.sources.schemas import feed_schema

    folder, raw, _ = feeds
    sample = os.path.join(folder, "results", "results.csv")
    inferred = infer_csv_schema(spark, sample)
    assert [f.name for f in inferred.fields] == [f.name for f in feed_schema().fields]
    fixed = read_csv(spark, os.path.join(folder, "results"), feed_schema())
    assert fixed.count() == 17
    assert normalised_rows(cleaning.clean_results(fixed).collect()) == normalised_rows(
        cleaning.clean_results(raw).collect())


def test_header_check_refuses_reordered_columns(spark, feeds):
    from racelake.sources.csv_files import read_csv
    from racelake.sources.schemas import feed_schema

    folder, _, _ = feeds
    drifted = os.path.join(folder, "drifted")
    os.makedirs(drifted)
    header, first = RESULTS_CSV.splitlines()[:2]
    names = header.split(",")
    values = first.split(",")
    names[6], names[7], values[6], values[7] = names[7], names[6], values[7], values[6]
    with open(os.path.join(drifted, "swapped.csv"), "w", encoding="utf-8") as fh:
        fh.write(",".join(names) + "\n" + ",".join(values) + "\n")
    assert read_csv(spark, drifted, feed_schema()).first()["Athlete club"] == "SWE"
    with pytest.raises(Exception):
        read_csv(spark, drifted, feed_schema(), check_headers=True).collect()
