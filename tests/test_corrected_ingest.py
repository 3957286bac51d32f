"""The ingest that reads columns by header name, against a plain reading of the same lines."""

from __future__ import annotations

import csv
import os
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from conftest import normalised_rows, scale_folder
from racelake.functions.text import to_snake_case
from racelake.plans import landing
from racelake.sources.schemas import RAW_RESULT_COLUMNS, RESULT_TYPES
from racelake.sources.tables import read_landing_lines

NUMBERS = {"int": r"[+-]?[0-9]+", "bigint": r"[+-]?[0-9]+", "double": r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)"}
LIMITS = {"int": 2**31, "bigint": 2**63, "double": float("inf")}


def typed(text: str, kind: str):
    if text == "" or kind == "string":
        return text or None
    if not re.fullmatch(NUMBERS[kind], text):
        raise ValueError(text)
    number = float(text) if kind == "double" else int(text)
    if not -LIMITS[kind] <= number < LIMITS[kind]:
        raise ValueError(text)
    return number


def plain_ingest(lines) -> tuple[list, set, dict]:
    """Records, (file, line number) of the lines set aside, and the status of every file."""
    files = defaultdict(list)
    for r in lines:
        files[r.file_name].append((r.line_no, r.line, r.landed_at))
    records, aside, status, contents = [], set(), {}, set()
    for name in sorted(files, key=lambda f: (min(x[2] for x in files[f]), f)):
        content = tuple(sorted(x[:2] for x in files[name]))
        header = [to_snake_case(h) for h in next(csv.reader([dict(content).get(1, "")]), [])]
        status[name] = "skipped" if content in contents else "loaded" if sorted(header) == sorted(RAW_RESULT_COLUMNS) else "rejected"
        contents.add(content)
        for number, line, landed_at in files[name]:
            if status[name] != "loaded" or number <= 1 or not line:
                continue
            fields = next(csv.reader([line]))
            try:
                if len(fields) != 13:
                    raise ValueError(line)
                records.append((*[typed(fields[header.index(c)], t) for c, t in zip(RAW_RESULT_COLUMNS, RESULT_TYPES)], name, number, landed_at))
            except ValueError:
                aside.add((name, number))
    return records, aside, status


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_records_equal_a_plain_reading(spark, tmp_path, scale):
    folder = scale_folder(scale)
    records, aside, status = plain_ingest(read_landing_lines(spark, folder).collect())
    got = landing.corrected_ingest(spark, folder, str(tmp_path))
    assert normalised_rows(tuple(r) for r in got.collect()) == normalised_rows(records)
    bronze = os.path.join(tmp_path, "bronze")
    assert {(r.file_name, r.line_no) for r in spark.read.parquet(os.path.join(bronze, "set_aside")).collect()} == aside
    assert {r.file_name: r.status for r in spark.read.parquet(os.path.join(bronze, "landed_files")).collect()} == status


def store(lines, folder: str) -> str:
    lines.write.parquet(os.path.join(folder, "results_landing.parquet"))
    return folder


def test_later_runs_add_only_new_files_and_know_earlier_ones(spark, tmp_path):
    lines = read_landing_lines(spark, scale_folder("sf0.001"))
    loaded = {r.source_file for r in landing.corrected_ingest(spark, scale_folder("sf0.001")).select("source_file").distinct().collect()}
    one, two = sorted(loaded)[:2]
    first = lines.where(F.col("file_name") == one)
    target = str(tmp_path / "tables")
    before = landing.corrected_ingest(spark, store(first, str(tmp_path / "first")), target).count()
    assert before > 0 and landing.corrected_ingest(spark, str(tmp_path / "first"), target).count() == before
    # A copy made up for the test, dated before its original, and one with its columns in reverse order.
    copy = first.withColumns({"file_name": F.lit("copy.csv"), "landed_at": F.expr("landed_at - INTERVAL 1 YEAR")})
    header = ",".join(reversed(RAW_RESULT_COLUMNS))
    turned = spark.createDataFrame([("turned.csv", 1, header), ("turned.csv", 2, "7,9.5,M35,M,1980,SWE,,8:00:00 h,12,50km,Made-up race,01.02.2020,2020"),
                                    ("turned.csv", 3, "7,9.5"), ("turned.csv", 4, "x" + "," * 12)], "file_name string, line_no long, line string")
    turned = turned.withColumn("landed_at", F.lit("2024-01-01").cast("timestamp"))
    both = first.unionByName(lines.where(F.col("file_name") == two)).unionByName(copy).unionByName(turned.select(
        *[F.col(c).cast(lines.schema[c].dataType) for c in lines.columns]))
    after = landing.corrected_ingest(spark, store(both, str(tmp_path / "second")), target)
    assert after.where(F.col("source_file") == one).count() == before
    assert {r[0] for r in after.select("source_file").distinct().collect()} == {one, two, "turned.csv"}
    row = after.where("source_file = 'turned.csv'").collect()
    assert [(r.athlete_id, r.year_of_event, r.event_name, r.athlete_club, r.line_no) for r in row] == [(7, 2020, "Made-up race", None, 2)]
    reasons = {r.file_name: r.reason for r in spark.read.parquet(os.path.join(target, "bronze", "landed_files")).collect()}
    assert reasons["copy.csv"] == f"repeats {one}"
