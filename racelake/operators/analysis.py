"""Analyses over cleaned results and the star schema: placings, careers, personal bests, race
editions, course records, participation, speed by age category, continents and speed
percentiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RACE = ["event_name", "event_start_date", "event_type"]


# A race with more results than this is not ranked in one task. At about 100 bytes a row, that is 10 MB.
LARGE_RACE = 100_000


def event_leaderboard(clean: DataFrame, large_race: int = LARGE_RACE) -> DataFrame:
    """Every cleaned result with its place in its race and the race's number of finishers.

    Set-distance races rank by time ascending, set-time races by distance descending; equal
    performances share the lowest place and the next place skips (1, 2, 2, 4).

    Races are ranked whole, which shuffles each result once. Those with more than ``large_race``
    results are split by performance instead. ``clean`` is read several times and should be stored.
    """
    score = F.when(F.col("event_type") == "distance", F.col("performance_seconds").cast("double")) \
        .when(F.col("event_type") == "length", -F.col("performance_km"))
    scored = clean.select(*RACE, "athlete_id", "performance_seconds", "performance_km", score.alias("_score"))
    sizes = scored.groupBy(*RACE).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > large_race)
    # At most one row per ``large_race`` results, so it can be broadcast.
    large = F.broadcast(sizes.select(*[F.col(k).alias(f"_r{i}") for i, k in enumerate(RACE)]))
    same_race = [F.col(k).eqNullSafe(F.col(f"_r{i}")) for i, k in enumerate(RACE)]
    return _rank_whole_races(scored.join(large, same_race, "left_anti")).unionByName(
        _rank_by_performance(scored.join(large, same_race, "left_semi")))


def _rank_whole_races(scored: DataFrame) -> DataFrame:
    race = Window.partitionBy(*RACE).orderBy(F.asc_nulls_first("_score"))
    everyone = race.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return scored.withColumns({"place": F.rank().over(race), "finishers": F.count(F.lit(1)).over(everyone)}).drop("_score")


def _rank_by_performance(scored: DataFrame) -> DataFrame:
    """The place is 1 + the number of the race's rows with a strictly better performance. Rows
    are first counted per (race, performance), the running count runs over that table, and
    the places are joined back; a race with a huge field is therefore split by performance
    value instead of being sorted whole in one task.
    """
    per_score = scored.groupBy(*RACE, "_score").agg(F.count(F.lit(1)).alias("_n"))
    race = Window.partitionBy(*RACE)
    better = race.orderBy(F.asc_nulls_first("_score")).rowsBetween(Window.unboundedPreceding, -1)
    keys = RACE + ["_score"]
    places = per_score.select(
        *[F.col(k).alias(f"_p{i}") for i, k in enumerate(keys)],
        (F.coalesce(F.sum("_n").over(better), F.lit(0)) + 1).cast("int").alias("place"),
        F.sum("_n").over(race).cast("bigint").alias("finishers"),
    )
    cond = [F.col(k).eqNullSafe(F.col(f"_p{i}")) for i, k in enumerate(keys)]
    joined = scored.join(places, cond, "inner")
    return joined.select(*RACE, "athlete_id", "performance_seconds", "performance_km", "place", "finishers")


def athlete_career_summary(clean: DataFrame) -> DataFrame:
    """Per athlete: results, distinct races, first and last year, results by race type and
    mean and best recomputed speed."""
    return clean.groupBy("athlete_id").agg(
        F.count(F.lit(1)).alias("results"),
        F.count_distinct(F.struct("event_name", "event_start_date")).alias("races"),
        F.min("year_of_event").alias("first_year"),
        F.max("year_of_event").alias("last_year"),
        F.count_if(F.col("event_type") == "distance").alias("distance_results"),
        F.count_if(F.col("event_type") == "length").alias("length_results"),
        F.avg("recomputed_speed_kmh").alias("mean_speed_kmh"),
        F.max("recomputed_speed_kmh").alias("best_speed_kmh"),
    )


def results_by_continent_year(clean: DataFrame, athletes: DataFrame, countries: DataFrame) -> DataFrame:
    """Results and distinct athletes per continent and year of the start date.

    The continent is that of the athlete's latest country in the country dimension (a code on several
    rows counts once per row). Results are first reduced to one row per athlete and year, so the joins see
    far fewer rows, and no surrogate keys are needed.
    """
    per_year = clean.groupBy("athlete_id", F.year("event_start_date").alias("year")).agg(F.count(F.lit(1)).alias("_n"))
    with_country = per_year.join(athletes.select("athlete_id", "athlete_country"), "athlete_id", "left")
    dims = countries.select(F.col("country_code").alias("athlete_country"), "continent")
    with_continent = with_country.join(dims, "athlete_country", "left")
    return with_continent.groupBy("continent", "year").agg(
        F.sum("_n").cast("bigint").alias("results"),
        F.count_distinct("athlete_id").alias("athletes"),
    )


def approx_percentiles(df: DataFrame, group: str, value: str, quantiles=(0.1, 0.5, 0.9),
                       accuracy: int = 10000) -> DataFrame:
    """Exact row counts and approximate percentiles of ``value`` per ``group``.

    Each partition keeps a bounded quantile summary per group (rank error about 1/accuracy of
    the group's rows); the summaries are merged, so no group is ever gathered whole.
    """
    pct = F.percentile_approx(value, list(quantiles), accuracy)
    out = df.groupBy(group).agg(F.count(F.lit(1)).alias("results"), pct.alias("_p"))
    names = [f"p{int(round(q * 100))}" for q in quantiles]
    return out.select(group, "results", *[F.col("_p")[i].alias(n) for i, n in enumerate(names)])


def personal_bests(clean: DataFrame) -> DataFrame:
    """Per athlete and race format (type, distance value and unit): results, the best time
    (set-distance races) or the longest distance (set-time races), and the first year it was
    reached.

    One aggregate: the best is the greatest (score, -year) struct, where the score is the
    negated time or the distance, so ties go to the earliest year.
    """
    score = F.when(F.col("event_type") == "distance", -F.col("performance_seconds").cast("double")) \
        .otherwise(F.col("performance_km"))
    keys = ["athlete_id", "event_type", "event_distance_value", "event_distance_unit"]
    best = F.max(F.struct(score.alias("score"), (-F.col("year_of_event")).alias("neg_year"),
                          F.col("performance_seconds").alias("s"), F.col("performance_km").alias("k")))
    out = clean.groupBy(*keys).agg(F.count(F.lit(1)).alias("results"), best.alias("_best"))
    return out.select(*keys, "results", F.col("_best.s").alias("best_seconds"), F.col("_best.k").alias("best_km"),
                      (-F.col("_best.neg_year")).alias("best_year"))


def edition_summary(clean: DataFrame) -> DataFrame:
    """Per race edition (name, start date, type): finishers, distinct athletes and countries,
    the winning performance and the mean recomputed speed."""
    return clean.groupBy("event_name", "event_start_date", "event_type").agg(
        F.count(F.lit(1)).alias("finishers"),
        F.count_distinct("athlete_id").alias("athletes"),
        F.count_distinct(F.nullif("athlete_country", F.lit("unknown"))).alias("countries"),
        F.min("performance_seconds").alias("winning_seconds"),
        F.max("performance_km").alias("winning_km"),
        F.avg("recomputed_speed_kmh").alias("mean_speed_kmh"),
    )


def participation_by_country_year(clean: DataFrame) -> DataFrame:
    """Per athlete country and year of event: results, distinct athletes and the share of
    results by women (gender 'F' among rows with a gender), in percent."""
    gendered = F.col("athlete_gender").isNotNull()
    return clean.groupBy("athlete_country", "year_of_event").agg(
        F.count(F.lit(1)).alias("results"),
        F.count_distinct("athlete_id").alias("athletes"),
        F.try_divide(F.count_if(F.col("athlete_gender") == "F") * F.lit(100.0), F.count_if(gendered))
        .alias("women_pct"),
    )


def course_records(clean: DataFrame) -> DataFrame:
    """Per event name and race format (type, distance value and unit): finishes and the best
    performance ever (fastest time or longest distance), with its holder and date.

    One aggregate of the greatest (score, earlier date, smaller athlete id) struct; undated
    results rank after dated ones at equal performance, and ties go to the earliest date, then
    the smallest athlete id.
    """
    score = F.when(F.col("event_type") == "distance", -F.col("performance_seconds").cast("double")) \
        .otherwise(F.col("performance_km"))
    keys = ["event_name", "event_type", "event_distance_value", "event_distance_unit"]
    best = F.max(F.struct(score.alias("score"), F.col("event_start_date").isNotNull().alias("dated"),
                          (-F.datediff(F.col("event_start_date"), F.lit("1970-01-01"))).alias("neg_day"),
                          (-F.col("athlete_id")).alias("neg_athlete"),
                          F.col("performance_seconds").alias("s"), F.col("performance_km").alias("k"),
                          F.col("event_start_date").alias("d"), F.col("athlete_id").alias("a")))
    out = clean.groupBy(*keys).agg(F.count(F.lit(1)).alias("finishes"), best.alias("_best"))
    return out.select(*keys, "finishes", F.col("_best.s").alias("record_seconds"),
                      F.col("_best.k").alias("record_km"), F.col("_best.a").alias("record_athlete_id"),
                      F.col("_best.d").alias("record_date"))


def speed_by_age_category(clean: DataFrame) -> DataFrame:
    """Per gender, age category and race type: results, distinct athletes and the mean, lowest
    and highest recomputed speed."""
    return clean.groupBy("athlete_gender", "athlete_age_category", "event_type").agg(
        F.count(F.lit(1)).alias("results"),
        F.count_distinct("athlete_id").alias("athletes"),
        F.avg("recomputed_speed_kmh").alias("mean_speed_kmh"),
        F.min("recomputed_speed_kmh").alias("min_speed_kmh"),
        F.max("recomputed_speed_kmh").alias("max_speed_kmh"),
    )


def athlete_yearly_progress(clean: DataFrame) -> DataFrame:
    """Per athlete and year of event: results, the best recomputed speed, and the change from
    the best of the athlete's previous active year. Rows without an athlete or a year are left
    out.

    Results are first reduced to one row per (athlete, year), so the window that looks back
    to the previous year runs over at most one row per year an athlete raced, however many
    results the athlete has.
    """
    yearly = (clean.filter(F.col("athlete_id").isNotNull() & F.col("year_of_event").isNotNull())
              .groupBy("athlete_id", "year_of_event")
              .agg(F.count(F.lit(1)).alias("results"), F.max("recomputed_speed_kmh").alias("best_speed_kmh")))
    back = Window.partitionBy("athlete_id").orderBy("year_of_event")
    return yearly.select(
        "athlete_id", "year_of_event", "results", "best_speed_kmh",
        F.lag("year_of_event").over(back).alias("previous_year"),
        F.lag("best_speed_kmh").over(back).alias("previous_best_speed_kmh"),
    ).withColumn("change_kmh", F.col("best_speed_kmh") - F.col("previous_best_speed_kmh"))
