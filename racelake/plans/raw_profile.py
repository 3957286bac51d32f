"""Jobs that profile the raw results table: shape, statistics, NULLs, distributions.

Every report reads only the columns it needs from the columnar table, so the whole profile
costs a few column scans rather than a cached copy of the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from racelake.functions.parsing import raw_age
from racelake.operators import profiling as prof
from racelake.sources.schemas import LINEAGE_COLUMNS, RAW_RESULT_COLUMNS, type_name
from racelake.sources.tables import read_raw_results

# Numeric columns the raw profile describes.
RAW_NUMERIC_COLUMNS = ["year_of_event", "event_number_of_finishers", "athlete_year_of_birth", "athlete_id"]

# --- expected results as DuckDB SQL ------------------------------------------------------------

_RAW_AGE_SQL = "(year_of_event::DOUBLE - athlete_year_of_birth::DOUBLE)"

DESCRIBE_NUMERIC_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count({c})::BIGINT AS count, avg({c}::DOUBLE) AS mean, "
    f"stddev_samp({c}::DOUBLE) AS stddev, min({c})::DOUBLE AS min, max({c})::DOUBLE AS max FROM race_results"
    for c in RAW_NUMERIC_COLUMNS)

_NULL_PROFILE_TEMPLATE = """
SELECT column_name, null_count::BIGINT AS null_count,
  CASE WHEN total > 0 THEN 100.0 * null_count / total END AS null_pct
FROM (UNPIVOT (SELECT count(*) AS total, {counts} FROM race_results)
      ON {names} INTO NAME column_name VALUE null_count)
"""

COUNT_DISTINCT_EVENT_NAMES_SQL = """
SELECT count(*)::BIGINT AS distinct_event_names FROM (SELECT DISTINCT event_name FROM race_results)
"""

AGE_SUMMARY_SQL = f"""
SELECT count(age)::BIGINT AS count, avg(age) AS mean, stddev_samp(age) AS stddev, min(age) AS min, max(age) AS max
FROM (SELECT {_RAW_AGE_SQL} AS age FROM race_results) WHERE age BETWEEN 10 AND 100
"""

AGE_DISTRIBUTION_SQL = f"""
SELECT age, count(*)::BIGINT AS results
FROM (SELECT {_RAW_AGE_SQL} AS age FROM race_results) WHERE age BETWEEN 10 AND 100 GROUP BY age
"""

RESULTS_PER_YEAR_SQL = """
SELECT year_of_event, count(*)::BIGINT AS results FROM race_results GROUP BY year_of_event
"""

TOP_EVENTS_SQL = """
SELECT event_name, count(*)::BIGINT AS results FROM race_results GROUP BY event_name
ORDER BY results DESC, event_name ASC NULLS FIRST LIMIT 20
"""

TOP_COUNTRIES_SQL = """
SELECT athlete_country, count(*)::BIGINT AS results FROM race_results GROUP BY athlete_country
ORDER BY results DESC, athlete_country ASC NULLS FIRST LIMIT 10
"""


def null_profile_sql(columns: list[str]) -> str:
    counts = ", ".join(f"count(*) FILTER (WHERE {c} IS NULL) AS {c}" for c in columns)
    return _NULL_PROFILE_TEMPLATE.format(counts=counts, names=", ".join(columns))


NULL_PROFILE_SQL = null_profile_sql(RAW_RESULT_COLUMNS + LINEAGE_COLUMNS)

PROFILE_SHAPE_SQL = """
SELECT ordinal_position::INTEGER AS position, column_name,
  CASE WHEN data_type = 'INTEGER' THEN 'int' WHEN data_type = 'BIGINT' THEN 'bigint'
       WHEN data_type = 'DOUBLE' THEN 'double' WHEN data_type = 'VARCHAR' THEN 'string'
       WHEN data_type LIKE 'TIMESTAMP%' THEN 'timestamp' ELSE lower(data_type) END AS data_type,
  (SELECT count(*) FROM race_results)::BIGINT AS row_count,
  (SELECT count(*) FROM information_schema.columns WHERE table_name = 'race_results')::INTEGER AS column_count
FROM information_schema.columns WHERE table_name = 'race_results'
"""


# --- jobs ------------------------------------------------------------------------------

def profile_shape(spark: SparkSession, folder: str) -> DataFrame:
    """Row count, column count and each column's position, name and type."""
    return prof.profile_shape(read_raw_results(spark, folder))


def describe_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, standard deviation, minimum and maximum of each numeric raw column."""
    return prof.describe_numeric(read_raw_results(spark, folder), RAW_NUMERIC_COLUMNS)


def null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """NULLs per raw column, as a count and a share of all rows."""
    return prof.null_profile(read_raw_results(spark, folder))


def count_distinct_event_names(spark: SparkSession, folder: str) -> DataFrame:
    """Exact number of distinct raw event names, NULL counting as one value."""
    return prof.count_distinct_values(read_raw_results(spark, folder), "event_name", "distinct_event_names")


def approx_distinct_event_names(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated number of distinct non-NULL event names, from a fixed-size sketch per partition
    (relative standard deviation 1%, so well within 5%)."""
    return prof.approx_count_distinct_values(read_raw_results(spark, folder), "event_name",
                                             "approx_distinct_event_names", rsd=0.01)


def age_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics of the age at the event over raw rows aged 10 to 100."""
    return prof.age_summary(read_raw_results(spark, folder))


def age_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Raw result rows per age at the event, ages 10 to 100."""
    return prof.age_distribution(read_raw_results(spark, folder))


def results_per_year(spark: SparkSession, folder: str) -> DataFrame:
    """Raw result rows per year of event."""
    return prof.results_per_year(read_raw_results(spark, folder))


def top_events(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty event names with the most raw rows."""
    return prof.top_events(read_raw_results(spark, folder), 20)


def top_countries(spark: SparkSession, folder: str) -> DataFrame:
    """The ten athlete country codes with the most raw rows (rows, not athletes)."""
    return prof.top_countries(read_raw_results(spark, folder), 10)


def raw_profile_report(spark: SparkSession, folder: str) -> DataFrame:
    """The whole raw profile as one long table of (section, item, metric, value) rows.

    Sections: shape, schema, numeric statistics, NULLs, distinct events, top events, age
    summary, age distribution, rows per year and top countries. Every whole-table statistic
    (the first six sections) comes from one aggregate over one scan, turned into rows by one
    projection; the four distributions are one group-by each, reading only their columns.
    """
    raw = read_raw_results(spark, folder)
    ranged_age = F.when(raw_age(F.col("year_of_event"), F.col("athlete_year_of_birth")).between(10, 100),
                        raw_age(F.col("year_of_event"), F.col("athlete_year_of_birth")))
    name = F.col("event_name")
    stats = {"_rows": F.count(F.lit(1)),
             "_distinct": F.count_distinct(name) + F.coalesce(F.max(name.isNull().cast("int")), F.lit(0)),
             "_age_count": F.count(ranged_age), "_age_mean": F.avg(ranged_age),
             "_age_stddev": F.stddev_samp(ranged_age), "_age_min": F.min(ranged_age),
             "_age_max": F.max(ranged_age)}
    for i, c in enumerate(RAW_NUMERIC_COLUMNS):
        x = F.col(c).cast("double")
        stats.update({f"_n{i}": F.count(x), f"_mean{i}": F.avg(x), f"_sd{i}": F.stddev_samp(x),
                      f"_min{i}": F.min(x), f"_max{i}": F.max(x)})
    for j, c in enumerate(raw.columns):
        stats[f"_null{j}"] = F.count_if(F.col(c).isNull())
    one = raw.agg(*[e.alias(n) for n, e in stats.items()])

    def row(section: str, item: str, metric: str, value: F.Column) -> F.Column:
        return F.struct(F.lit(section).alias("section"), F.lit(item).alias("item"), F.lit(metric).alias("metric"),
                        value.cast("string").alias("value"))

    fields = raw.schema.fields
    structs = [row("shape", str(len(fields)), "row_count", F.col("_rows")),
               row("shape", str(len(fields)), "column_count", F.lit(len(fields)))]
    for i, f in enumerate(fields, start=1):
        structs += [row("schema", f.name, "position", F.lit(i)), row("schema", f.name, "data_type",
                                                                     F.lit(type_name(f.dataType)))]
    for i, c in enumerate(RAW_NUMERIC_COLUMNS):
        structs += [row("numeric", c, m, F.col(f"_{k}{i}")) for m, k in
                    [("count", "n"), ("mean", "mean"), ("stddev", "sd"), ("min", "min"), ("max", "max")]]
    for j, c in enumerate(raw.columns):
        structs += [row("nulls", c, "null_count", F.col(f"_null{j}")),
                    row("nulls", c, "null_pct", F.try_divide(F.col(f"_null{j}") * F.lit(100.0), F.col("_rows")))]
    structs.append(row("distinct", "event_name", "distinct_event_names", F.col("_distinct")))
    structs += [row("age_summary", "age", m, F.col(f"_age_{m}")) for m in ["count", "mean", "stddev", "min", "max"]]
    whole_table = one.select(F.inline(F.array(*structs)))

    rows = prof.report_rows
    return prof.stack_reports([
        whole_table,
        rows(prof.top_events(raw), "top_events", "event_name", ["results"]),
        rows(prof.age_distribution(raw), "age_distribution", "age", ["results"]),
        rows(prof.results_per_year(raw), "results_per_year", "year_of_event", ["results"]),
        rows(prof.top_countries(raw), "top_countries", "athlete_country", ["results"]),
    ])
