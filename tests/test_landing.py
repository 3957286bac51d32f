"""Landed-file jobs against brute-force versions written with Python's csv module."""

from __future__ import annotations

import csv
import re
from collections import defaultdict

import pytest

from conftest import duck_for, normalised_rows, scale_folder
from racelake.plans import landing, streams
from racelake.sources.schemas import RESULT_TYPES

FOLDERS = ["sf0.001", "odd", "sf0.01"]


def _fields(line: str) -> list[str]:
    return next(csv.reader([line]))


def _is_int(text: str, bits: int) -> bool:
    return bool(re.fullmatch(r"[+-]?[0-9]+", text)) and -(2 ** (bits - 1)) <= int(text) < 2 ** (bits - 1)


def _is_decimal(text: str) -> bool:
    return bool(re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", text))


def _typed(text, kind):
    if text is None or text == "":
        return None
    if kind == "int":
        return int(text) if _is_int(text, 32) else None
    if kind == "bigint":
        return int(text) if _is_int(text, 64) else None
    if kind == "double":
        return float(text) if _is_decimal(text) else None
    return text


def _lines(folder):
    con = duck_for(folder)
    return con.sql("SELECT file_name, landed_at, line_no, line FROM results_landing").fetchall()


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request):
    return scale_folder(request.param)


def test_quarantine_matches_brute_force(spark, folder):
    want = []
    for file_name, _, line_no, line in _lines(folder):
        if line_no == 1 or line == "":
            continue
        fields = _fields(line)
        if len(fields) < 13:
            reason = "too_few_fields"
        elif len(fields) > 13:
            reason = "too_many_fields"
        else:
            bad = any(fields[i] != "" and not ok(fields[i]) for i, ok in
                      [(0, lambda t: _is_int(t, 32)), (4, lambda t: _is_int(t, 32)), (8, _is_decimal),
                       (12, lambda t: _is_int(t, 64))])
            reason = "bad_number" if bad else None
        if reason:
            want.append((file_name, line_no, line, reason))
    got = landing.landing_quarantine(spark, folder).collect()
    assert normalised_rows(got) == normalised_rows(want)


def test_ingest_matches_brute_force(spark, folder):
    want = []
    for file_name, landed_at, line_no, line in _lines(folder):
        if line_no == 1 or line == "":
            continue
        fields = (_fields(line) + [None] * 13)[:13]
        want.append(tuple(_typed(f, t) for f, t in zip(fields, RESULT_TYPES)) + (file_name, landed_at))
    got = streams.ingest_results_landing(spark, folder)
    assert got.columns[-2:] == ["source_file", "landed_at"]
    assert normalised_rows(got.collect()) == normalised_rows(want)


def test_infer_schema_matches_brute_force(spark, folder):
    rows = _lines(folder)
    landed = {}
    for f, t, _, _ in rows:
        landed[f] = min(t, landed.get(f, t))
    sample = min(landed, key=lambda f: (landed[f], f))
    heads = {f: line for f, _, n, line in rows if n == 1}
    header = _fields(heads[sample]) if sample in heads else []
    values = defaultdict(list)
    for f, _, n, line in rows:
        if f == sample and n > 1 and line != "":
            for i, v in enumerate(_fields(line)[:len(header)]):
                if v != "":
                    values[i].append(v)
    want = []
    for i, name in enumerate(header):
        vs = values[i]
        if not vs:
            kind = "string"
        elif all(_is_int(v, 32) for v in vs):
            kind = "int"
        elif all(_is_int(v, 64) for v in vs):
            kind = "bigint"
        elif all(_is_decimal(v) for v in vs):
            kind = "double"
        else:
            kind = "string"
        want.append((i + 1, name, kind))
    got = landing.infer_landing_schema(spark, folder).orderBy("position").collect()
    assert [tuple(r) for r in got] == want


def test_field_count_and_split_agree_with_csv_module(spark):
    # Made-up lines covering quoting cases.
    lines = ['a,b,c', 'a,"b,c",d', '"x ""y"" z",,', '', 'one', '"open,quote', ' sp , ace ', '1,2,"cut, sho']
    from pyspark.sql import functions as F
    from racelake.functions.csv_fields import field_count, split_csv_line

    df = spark.createDataFrame([(x,) for x in lines], "line string")
    got = df.select(field_count(F.col("line")).alias("n"), split_csv_line(F.col("line")).alias("f")).collect()
    for line, row in zip(lines, got):
        expected = _fields(line) if line else [""]
        assert row["n"] == len(expected), line
        assert row["f"] == expected, line


def test_files_without_a_header_line(spark):
    from pyspark.sql import functions as F
    from racelake.sources import landing as ld

    # Made-up landed lines: file b.csv lost its line 1.
    header = "Year of event,Event dates,Event name,Event distance/length,Event number of finishers," \
             "Athlete performance,Athlete club,Athlete country,Athlete year of birth,Athlete gender," \
             "Athlete age category,Athlete average speed,Athlete ID"
    rows = [("a.csv", 2, 1, header), ("a.csv", 2, 2, "2018,1.1.2018,X,50km,1,5:00:00 h,,SWE,,M,,,1"),
            ("b.csv", 1, 2, "2019,1.1.2019,Y,50km,1,5:00:00 h,,SWE,,M,,,2")]
    lines = spark.createDataFrame(rows, "file_name string, landed_at long, line_no long, line string") \
        .withColumn("landed_at", F.col("landed_at").cast("timestamp"))
    drift = {r["file_name"]: tuple(r)[2:] for r in ld.schema_drift(lines).collect()}
    assert drift == {"a.csv": (13, True, True), "b.csv": (None, None, None)}
    assert ld.sample_file(lines).first()[0] == "b.csv"
    assert ld.infer_field_types(lines).count() == 0


def test_types_are_inferred_from_the_lines_of_the_sample_file_only(spark):
    import contextlib
    import io

    from racelake.session import fresh_folder
    from racelake.sources import landing as ld

    # Made-up landed lines: two files landed first at the same time, an empty line, a line with a field too many.
    rows = [("b.csv", 1, 1, "id,name"), ("b.csv", 1, 2, "7,x"), ("b.csv", 1, 3, ""), ("b.csv", 1, 4, "3000000000,y,8.5"),
            ("c.csv", 1, 1, "id,name"), ("c.csv", 1, 2, "z,1"), ("a.csv", 2, 1, "name"), ("a.csv", 2, 2, "1.5"), (None, 5, 2, "1,2")]
    folder = fresh_folder(spark, "test-lines")
    spark.createDataFrame(rows, "file_name string, landed_at long, line_no long, line string").write.parquet(folder)
    inferred = ld.infer_field_types(spark.read.parquet(folder))
    assert sorted(map(tuple, inferred.collect())) == [(1, "id", "bigint"), (2, "name", "string")]
    with contextlib.redirect_stdout(out := io.StringIO()):
        inferred.explain(True)
    scans = [line for line in out.getvalue().splitlines() if "FileScan" in line and "line_no" in line]
    assert scans and all("EqualTo(file_name" in line for line in scans)
    unnamed = spark.createDataFrame([(None, 1, 1, "id"), (None, 1, 2, "7")], "file_name string, landed_at long, line_no long, line string")
    assert ld.infer_field_types(unnamed).count() == 0
