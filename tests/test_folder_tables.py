"""Streams over tables stored as folders of part files, old files, and very long fields."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F

from conftest import normalised_rows, scale_folder
from racelake.functions.csv_fields import field_count, split_csv_line
from racelake.plans import streams
from racelake.streaming import flows


@pytest.fixture(scope="module")
def parted(spark, tmp_path_factory):
    """The smallest tables, each as a folder of three part files."""
    target = str(tmp_path_factory.mktemp("parted"))
    for name in ("race_results", "results_landing", "country_codes"):
        spark.read.parquet(f"{scale_folder('sf0.001')}/{name}.parquet").repartition(3).write.parquet(f"{target}/{name}.parquet")
    return target


@pytest.mark.parametrize("job", ["ingest_results_landing", "clean_results_stream", "countries_feed_stream",
                                 "running_results_per_year", "running_quality_funnel", "dim_athlete_upsert_stream"])
def test_folder_gives_the_rows_of_the_file(spark, parted, job):
    run = getattr(streams, job)
    whole, parts = run(spark, scale_folder("sf0.001")).collect(), run(spark, parted).collect()
    assert whole and normalised_rows(parts) == normalised_rows(whole)


def test_landing_to_gold_keeps_every_row_of_folders(spark, parted):
    assert streams.landing_to_gold(spark, parted).count() == streams.landing_to_gold(spark, scale_folder("sf0.001")).count()


def test_file_that_lands_with_an_old_date_is_read(spark, tmp_path):
    source, table, checkpoint = (str(tmp_path / name) for name in ("in", "table", "checkpoint"))
    spark.range(3).coalesce(1).write.parquet(source)
    read = lambda: flows.append(flows.read_stream(spark, source, spark.range(1).schema), table, checkpoint)
    read()
    part = next(f for f in os.listdir(source) if f.startswith("part"))
    late = os.path.join(source, "late.parquet")
    shutil.copy(os.path.join(source, part), late)
    os.utime(late, (1_600_000_000, 1_600_000_000))
    read()
    assert spark.read.parquet(table).count() == 6


def test_very_long_quoted_field(spark):
    lines = spark.createDataFrame([('a,"' + "x" * 200_000 + '",b',), ('"' + '""' * 50_000 + '",b',)], "line string")
    got = lines.select(field_count(F.col("line")), F.size(split_csv_line(F.col("line")))).collect()
    assert [tuple(r) for r in got] == [(3, 3), (2, 2)]
