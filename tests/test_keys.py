"""Gapless ids against Spark's own window functions over the same rows."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from conftest import scale_folder
from racelake.operators import cleaning, keys, model
from racelake.sources.tables import read_raw_results


def test_dense_ids_equal_dense_rank(spark):
    raw = read_raw_results(spark, scale_folder("odd"))
    got = keys.dense_ids(raw, "event_name", "event_id")
    want = raw.select("event_name").distinct().withColumn(
        "event_id", F.dense_rank().over(Window.orderBy(F.asc_nulls_first("event_name"))).cast("bigint"))
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(
        ((r["event_id"], r["event_name"]) for r in want.collect()), key=repr)


def test_row_numbers_are_gapless_and_ordered(spark):
    clean = cleaning.clean_results(read_raw_results(spark, scale_folder("sf0.01")))
    numbered = keys.row_numbers(clean.select("athlete_id", "performance_seconds"),
                                [F.asc_nulls_first("athlete_id"), F.asc_nulls_first("performance_seconds")], "n")
    rows = numbered.orderBy("n").collect()
    assert [r["n"] for r in rows] == list(range(1, len(rows) + 1))
    pairs = [(r["athlete_id"] is not None, r["athlete_id"] or 0, r["performance_seconds"] is not None,
              r["performance_seconds"] or 0) for r in rows]
    assert pairs == sorted(pairs)


def test_order_by_key_sorts_nulls_first(spark):
    clean = cleaning.clean_results(read_raw_results(spark, scale_folder("odd")))
    ids = [r["athlete_id"] for r in model.order_by_key(model.dim_athlete(clean), ["athlete_id"]).collect()]
    assert ids == sorted(ids, key=lambda x: (x is not None, x or 0))
