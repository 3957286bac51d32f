"""Schemas of the feeds and layer tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The results feed's CSV headers, in the order the feed delivers them.
RESULT_HEADERS = [
    "Year of event",
    "Event dates",
    "Event name",
    "Event distance/length",
    "Event number of finishers",
    "Athlete performance",
    "Athlete club",
    "Athlete country",
    "Athlete year of birth",
    "Athlete gender",
    "Athlete age category",
    "Athlete average speed",
    "Athlete ID",
]

# Types of the feed's fields, by position, as the raw results table stores them.
RESULT_TYPES = ["int", "string", "string", "string", "int", "string", "string", "string",
                "double", "string", "string", "string", "bigint"]

RAW_RESULT_COLUMNS = [
    "year_of_event",
    "event_dates",
    "event_name",
    "event_distance_length",
    "event_number_of_finishers",
    "athlete_performance",
    "athlete_club",
    "athlete_country",
    "athlete_year_of_birth",
    "athlete_gender",
    "athlete_age_category",
    "athlete_average_speed",
    "athlete_id",
]

# Lineage columns the ingest adds to every raw record.
LINEAGE_COLUMNS = ["source_file", "landed_at"]

_SPARK_TYPES = {
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "double": T.DoubleType(),
    "string": T.StringType(),
    "timestamp": T.TimestampType(),
    "date": T.DateType(),
    "boolean": T.BooleanType(),
}


def spark_type(name: str) -> T.DataType:
    return _SPARK_TYPES[name]


def raw_results_schema(with_lineage: bool = True) -> T.StructType:
    """Schema of the raw results table in snake case, with the lineage columns."""
    fields = [T.StructField(n, spark_type(t), True) for n, t in zip(RAW_RESULT_COLUMNS, RESULT_TYPES)]
    if with_lineage:
        fields += [T.StructField("source_file", T.StringType(), True),
                   T.StructField("landed_at", T.TimestampType(), True)]
    return T.StructType(fields)


def feed_schema(headers: list[str] = RESULT_HEADERS, types: list[str] = RESULT_TYPES) -> T.StructType:
    """Schema of the feed under its original headers, as a CSV reader applies it by position."""
    return T.StructType([T.StructField(h, spark_type(t), True) for h, t in zip(headers, types)])


COUNTRY_HEADERS = ["Country Code", "Country Name", "Continent"]
COUNTRY_COLUMNS = ["country_code", "country_name", "continent"]

CLEAN_RESULT_COLUMNS = [
    "athlete_id",
    "event_name",
    "event_start_date",
    "year_of_event",
    "event_distance_value",
    "event_distance_unit",
    "event_type",
    "event_number_of_finishers",
    "athlete_gender",
    "athlete_country",
    "athlete_age_category",
    "athlete_club",
    "athlete_year_of_birth",
    "age_at_event",
    "performance_seconds",
    "performance_km",
    "recomputed_speed_kmh",
    "athlete_average_speed",
]

TYPE_NAMES = {
    T.IntegerType: "int",
    T.LongType: "bigint",
    T.DoubleType: "double",
    T.StringType: "string",
    T.TimestampType: "timestamp",
    T.TimestampNTZType: "timestamp",
    T.DateType: "date",
    T.BooleanType: "boolean",
    T.ShortType: "smallint",
    T.ByteType: "tinyint",
    T.FloatType: "float",
}


def type_name(data_type: T.DataType) -> str:
    """Short SQL name of a type ('int', 'bigint', 'double', 'string', 'timestamp', ...)."""
    return TYPE_NAMES.get(type(data_type)) or data_type.simpleString()
