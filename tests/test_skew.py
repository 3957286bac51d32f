"""A key holding a third of all rows is spread over several tasks, and results stay whole."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from conftest import normalised_rows, scale_folder
from racelake.operators import analysis, cleaning, keys, model
from racelake.session import fresh_folder
from racelake.sources.tables import read_raw_results

HOT = 999999


def _skewed(spark):
    raw = read_raw_results(spark, scale_folder("sf0.01"))
    # Every third row (by a hash of its content) is moved to one made-up athlete id.
    hot = F.pmod(F.xxhash64(*raw.columns), F.lit(3)) == 0
    return raw.withColumn("athlete_id", F.when(hot, F.lit(HOT).cast("bigint")).otherwise(F.col("athlete_id")))


def test_hot_athlete_is_split_across_sorted_partitions(spark):
    # At this size adaptive execution would merge all sorted partitions into one; keep the
    # configured number so the split is visible as it is at scale.
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        _check_split(spark)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)


def _check_split(spark):
    clean = cleaning.clean_results(_skewed(spark))
    share = clean.filter(F.col("athlete_id") == HOT).count() / clean.count()
    assert share > 0.3
    staging = fresh_folder(spark, "test-skew")
    numbered = keys.ordered_ids(clean.select("athlete_id", "event_name", "performance_seconds"),
                                [F.asc_nulls_first("athlete_id"), F.asc_nulls_first("event_name"),
                                 F.asc_nulls_first("performance_seconds")], "n", "rows", staging)
    tags = spark.read.parquet(os.path.join(staging, "rows"))
    parts = (tags.filter(F.col("athlete_id") == HOT)
             .select(F.shiftright("_order_tag", 33).alias("p")).distinct().count())
    assert parts >= 2
    stats = numbered.agg(F.count("*"), F.countDistinct("n"), F.max("n")).first()
    assert stats[0] == stats[1] == stats[2]


def test_hot_athlete_dimension_and_leaderboard_stay_whole(spark):
    clean = cleaning.clean_results(_skewed(spark))
    hot_rows = clean.filter(F.col("athlete_id") == HOT)
    board = analysis.event_leaderboard(clean)
    assert board.count() == clean.count()
    assert board.filter(F.col("athlete_id") == HOT).count() == hot_rows.count()
    dim = model.dim_athlete(clean).filter(F.col("athlete_id") == HOT)
    latest = (hot_rows.filter(F.col("event_start_date").isNotNull())
              .orderBy(*[F.desc_nulls_last(c) for c in ["event_start_date", *model.ATHLETE_ATTRIBUTES]]).limit(1))
    assert normalised_rows(dim.collect()) == normalised_rows(
        latest.select("athlete_id", *model.ATHLETE_ATTRIBUTES).collect())


def test_large_and_usual_races_are_ranked_alike_with_one_shuffle_of_results(spark):
    # Made-up results: ties, repeats, no performance, a race without name and date, a kind without a score.
    races = [("Dam Run", "2020-05-01", "distance"), ("Hill Day", None, "length"), (None, None, "distance"), (None, None, None)]
    rows = [(*race, n % 7, None if n % 5 == 0 else 9000 + n % 4, None if n % 3 == 0 else 50.5 + n % 6)
            for size, race in zip((40, 9, 25, 3), races) for n in range(size)]
    folder = fresh_folder(spark, "test-results")
    schema = "event_name string, event_start_date string, event_type string, athlete_id bigint, performance_seconds int, performance_km double"
    spark.createDataFrame(rows, schema).withColumn("event_start_date", F.to_date("event_start_date")).write.parquet(folder)
    clean = spark.read.parquet(folder)

    def score(row):
        value = {"distance": row[4], "length": None if row[5] is None else -row[5]}.get(row[2])
        return float("-inf") if value is None else value

    fields = {race: [score(r) for r in rows if r[:3] == race] for race in races}
    expected = sorted((str(r[:6]), 1 + sum(s < score(r) for s in fields[r[:3]]), len(fields[r[:3]])) for r in rows)
    for large_race in (0, 10, 30, analysis.LARGE_RACE):
        board = analysis.event_leaderboard(clean, large_race).withColumn("event_start_date", F.col("event_start_date").cast("string"))
        assert sorted((str(tuple(r)[:6]), r["place"], r["finishers"]) for r in board.collect()) == expected

    board = analysis.event_leaderboard(clean)
    board.collect()
    final = board._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert "SortMergeJoin" not in final and final.count("Window") == 1
