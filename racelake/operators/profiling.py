"""Profiles of raw and cleaned results, returned as DataFrames.

Each report is one aggregate over one scan: per-column statistics are computed together in a
single ``agg`` (partial aggregation on every partition, one tiny final merge) and turned into
rows afterwards with ``inline`` over the one-row result, so a wide profile costs no more
scans than a narrow one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from racelake.operators.cleaning import annotate_quality, filter_plausible_age, parse_event_columns
from racelake.sources.schemas import type_name


def _rows_from_struct_array(one_row: DataFrame, structs: list[Column], keep: list[str] = ()) -> DataFrame:
    """Turn a one-row aggregate into several rows, one per struct."""
    return one_row.select(*keep, F.inline(F.array(*structs)))


def profile_shape(df: DataFrame) -> DataFrame:
    """Row count and column count with each column's position, name and type."""
    fields = df.schema.fields
    structs = [F.struct(F.lit(i).alias("position"), F.lit(f.name).alias("column_name"),
                        F.lit(type_name(f.dataType)).alias("data_type"))
               for i, f in enumerate(fields, start=1)]
    counted = df.agg(F.count(F.lit(1)).alias("row_count"))
    out = _rows_from_struct_array(counted, structs, keep=["row_count"])
    return out.select("position", "column_name", "data_type", "row_count",
                      F.lit(len(fields)).alias("column_count"))


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]


def describe_numeric(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Count, mean, sample standard deviation, minimum and maximum of numeric columns, as
    doubles; NULLs are ignored and the statistics are NULL where undefined."""
    columns = columns if columns is not None else numeric_columns(df)
    aggs = []
    for i, c in enumerate(columns):
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"n{i}"), F.avg(x).alias(f"mean{i}"),
                 F.stddev_samp(x).alias(f"sd{i}"), F.min(x).alias(f"min{i}"), F.max(x).alias(f"max{i}")]
    one = df.agg(*aggs)
    structs = [F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("count"),
                        F.col(f"mean{i}").alias("mean"), F.col(f"sd{i}").alias("stddev"),
                        F.col(f"min{i}").alias("min"), F.col(f"max{i}").alias("max"))
               for i, c in enumerate(columns)]
    return _rows_from_struct_array(one, structs)


def null_profile(df: DataFrame) -> DataFrame:
    """NULL count and percentage of rows per column; empty text and NaN are not NULL."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(df.columns)]
    one = df.agg(*aggs)
    structs = [F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("null_count"))
               for i, c in enumerate(df.columns)]
    out = _rows_from_struct_array(one, structs, keep=["_rows"])
    return out.select("column_name", "null_count",
                      F.try_divide(F.col("null_count") * F.lit(100.0), F.col("_rows")).alias("null_pct"))


def count_distinct_values(df: DataFrame, column: str, alias: str) -> DataFrame:
    """Exact number of distinct values of a column, NULL counting as one value."""
    c = F.col(column)
    return df.agg((F.count_distinct(c) + F.coalesce(F.max(c.isNull().cast("int")), F.lit(0)))
                  .cast("bigint").alias(alias))


def approx_count_distinct_values(df: DataFrame, column: str, alias: str, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of the distinct non-NULL values of a column (relative standard
    deviation ``rsd``): a fixed-size sketch per partition, merged once."""
    return df.agg(F.approx_count_distinct(F.col(column), rsd).cast("double").alias(alias))


def age_summary(raw: DataFrame, low: float = 10, high: float = 100) -> DataFrame:
    """Statistics of the double age over raw rows whose age lies in [low, high]."""
    aged = filter_plausible_age(raw, low, high)
    a = F.col("age")
    return aged.agg(F.count(a).alias("count"), F.avg(a).alias("mean"), F.stddev_samp(a).alias("stddev"),
                    F.min(a).alias("min"), F.max(a).alias("max"))


def age_distribution(raw: DataFrame, low: float = 10, high: float = 100) -> DataFrame:
    """Raw result rows per age in [low, high]."""
    return (filter_plausible_age(raw, low, high).groupBy("age")
            .agg(F.count(F.lit(1)).alias("results")))


def rows_per_group(df: DataFrame, *keys: str, name: str = "results") -> DataFrame:
    """Rows per distinct key combination, NULL being a value."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def results_per_year(raw: DataFrame) -> DataFrame:
    """Raw result rows (not races) per year of event."""
    return rows_per_group(raw, "year_of_event")


def top_by_rows(df: DataFrame, column: str, k: int) -> DataFrame:
    """The ``k`` values of ``column`` with the most rows; ties go to the smaller value, NULL
    smallest. Spark plans this as a per-partition top-k and one small final merge."""
    counted = rows_per_group(df, column)
    return counted.orderBy(F.desc("results"), F.asc_nulls_first(column)).limit(k)


def top_events(raw: DataFrame, k: int = 20) -> DataFrame:
    return top_by_rows(raw, "event_name", k)


def top_countries(raw: DataFrame, k: int = 10) -> DataFrame:
    return top_by_rows(raw, "athlete_country", k)


def event_unit_breakdown(raw: DataFrame) -> DataFrame:
    """Raw rows per parsed race type and distance unit, before any filter."""
    return rows_per_group(parse_event_columns(raw), "event_type", "event_distance_unit")


def validity_breakdown(raw: DataFrame) -> DataFrame:
    """Raw rows per outcome of the validity rule (true, false, NULL)."""
    return rows_per_group(annotate_quality(raw), "is_valid")


def plausibility_breakdown(raw: DataFrame) -> DataFrame:
    """Among valid raw rows, rows per outcome of the speed rule (true, false, NULL)."""
    valid = annotate_quality(raw).filter(F.col("is_valid"))
    return rows_per_group(valid, "is_plausible")


FUNNEL_COLUMNS = ["input_rows", "dropped_invalid", "dropped_speed", "kept", "total_dropped",
                  "dropped_invalid_pct", "dropped_speed_pct", "kept_pct", "total_dropped_pct"]


def funnel_counts(annotated: DataFrame) -> DataFrame:
    """The funnel's three counts from rows carrying ``is_valid`` and ``is_plausible``."""
    valid = F.coalesce(F.col("is_valid"), F.lit(False))
    plausible = F.coalesce(F.col("is_plausible"), F.lit(False))
    return annotated.agg(
        F.count(F.lit(1)).alias("input_rows"),
        F.count_if(~valid).alias("dropped_invalid"),
        F.count_if(valid & ~plausible).alias("dropped_speed"),
    )


def funnel_from_counts(counts: DataFrame) -> DataFrame:
    """Complete the funnel from ``input_rows``, ``dropped_invalid`` and ``dropped_speed``."""
    n = F.col("input_rows")
    out = counts.select(
        n.cast("bigint").alias("input_rows"),
        F.col("dropped_invalid").cast("bigint").alias("dropped_invalid"),
        F.col("dropped_speed").cast("bigint").alias("dropped_speed"),
        (n - F.col("dropped_invalid") - F.col("dropped_speed")).cast("bigint").alias("kept"),
        (F.col("dropped_invalid") + F.col("dropped_speed")).cast("bigint").alias("total_dropped"),
    )
    pct = {f"{c}_pct": F.try_divide(F.col(c) * F.lit(100.0), F.col("input_rows"))
           for c in ["dropped_invalid", "dropped_speed", "kept", "total_dropped"]}
    return out.withColumns(pct).select(*FUNNEL_COLUMNS)


def quality_funnel(raw: DataFrame) -> DataFrame:
    """Every raw row is kept or charged to the first rule it fails; shares are of input rows.
    One scan, one aggregate."""
    return funnel_from_counts(funnel_counts(annotate_quality(raw)))


def report_rows(df: DataFrame, section: str, item: str | Column, metrics: list[str]) -> DataFrame:
    """Rows of a report in long form: (section, item, metric, value as text), one per metric."""
    item_col = F.col(item) if isinstance(item, str) else item
    structs = [F.struct(F.lit(m).alias("metric"), F.col(m).cast("string").alias("value")) for m in metrics]
    return df.select(F.lit(section).alias("section"), item_col.cast("string").alias("item"),
                     F.inline(F.array(*structs)))


def stack_reports(parts: list[DataFrame]) -> DataFrame:
    report = parts[0]
    for part in parts[1:]:
        report = report.unionByName(part)
    return report


def preview(df: DataFrame, n: int = 20, columns: list[str] | None = None) -> DataFrame:
    """The first ``n`` rows in ascending order of all (or the given) columns, NULL first, so
    the sample is repeatable."""
    columns = columns or df.columns
    return df.select(*columns).orderBy(*[F.asc_nulls_first(c) for c in columns]).limit(n)
