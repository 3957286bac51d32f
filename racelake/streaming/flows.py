"""Append-only streaming flows between layer tables.

Each flow reads a table (or landed files) as a stream, applies a per-row transformation and
appends to a Parquet table through Spark's file sink, whose metadata log together with the
checkpoint gives exactly-once appends: a restart resumes after the last committed batch and
a run with no new input adds nothing. Runs use ``availableNow``: all input present at the
start is processed (in as many batches as the source limits allow) and the query stops.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from racelake.functions.csv_fields import CSV_OPTIONS
from racelake.operators.cleaning import clean_countries, clean_results
from racelake.sources.landing import parse_record_lines, parse_records
from racelake.sources.schemas import LINEAGE_COLUMNS, RAW_RESULT_COLUMNS, RESULT_HEADERS, RESULT_TYPES, spark_type


# A file source skips files that are older than its newest one by more than this. Copies and backfills
# keep their old dates, so by default no age is too great.
ANY_AGE = "36500d"


def read_stream(spark: SparkSession, folder: str, schema: T.StructType, file_glob: str | None = None,
                max_files_per_trigger: int | None = None, max_file_age: str = ANY_AGE) -> DataFrame:
    """New Parquet files of a table folder as a stream, optionally only files matching a glob."""
    reader = spark.readStream.schema(schema).option("maxFileAge", max_file_age)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def read_csv_stream(spark: SparkSession, folder: str, schema: T.StructType,
                    max_files_per_trigger: int | None = None, check_headers: bool = False,
                    max_file_age: str = ANY_AGE) -> DataFrame:
    """New headered CSV files of a landing folder as a stream of records under a fixed schema.

    The header line of each file is skipped and fields are assigned by position; the schema is
    not re-inferred per file. With ``check_headers`` a file whose header does not name the
    schema's fields in order fails the batch instead of loading shifted values. Adds the file's
    name and modification time as lineage.
    """
    reader = (spark.readStream.schema(schema).options(**CSV_OPTIONS)
              .option("maxFileAge", max_file_age).option("header", "true").option("enforceSchema", str(not check_headers).lower()))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.csv(folder)
    return stream.select("*", F.col("_metadata.file_name").alias("source_file"),
                         F.col("_metadata.file_modification_time").alias("landed_at"))


# A separator that no feed uses keeps each line in one field; a line that holds it anyway is kept whole
# in the column for records that do not fit.
_WHOLE_LINES = {"sep": "\x01", "quote": "", "header": "true", "encoding": "UTF-8", "mode": "PERMISSIVE",
                "columnNameOfCorruptRecord": "whole"}


def read_record_lines_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None,
                             max_file_age: str = ANY_AGE) -> DataFrame:
    """The record lines of new CSV files in a landing folder, as text, with the file's name and date.

    The first line of each file is skipped whatever it says, and so are blank lines. Large files are
    read in parts by several tasks.
    """
    reader = spark.readStream.schema("line string, whole string").options(**_WHOLE_LINES).option("maxFileAge", max_file_age)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.csv(folder).select(
        F.col("_metadata.file_name").alias("file_name"), F.col("_metadata.file_modification_time").alias("landed_at"),
        F.coalesce("whole", "line").alias("line"))


def ingest_csv_lines(lines: DataFrame, types: list[str] = RESULT_TYPES, headers: list[str] = RESULT_HEADERS) -> DataFrame:
    """Record lines of CSV files as raw records under the feed's headers."""
    return with_feed_headers(parse_record_lines(lines, types), headers)


def append(stream: DataFrame, table: str, checkpoint: str, name: str | None = None) -> StreamingQuery:
    """Append a stream to the Parquet table at ``table`` and run until the input present now
    is processed."""
    writer = (stream.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).trigger(availableNow=True))
    if name:
        writer = writer.queryName(name)
    query = writer.start(table)
    query.awaitTermination()
    return query


def with_feed_headers(raw: DataFrame, headers: list[str] = RESULT_HEADERS) -> DataFrame:
    """Raw records under the feed's original headers (lineage columns keep their names)."""
    return raw.select(*[F.col(c).alias(h) for c, h in zip(RAW_RESULT_COLUMNS, headers)], *LINEAGE_COLUMNS)


def raw_table_schema(headers: list[str] = RESULT_HEADERS, types: list[str] = RESULT_TYPES) -> T.StructType:
    """Schema of a raw results table stored under the feed's headers."""
    fields = [T.StructField(h, spark_type(t), True) for h, t in zip(headers, types)]
    return T.StructType(fields + [T.StructField("source_file", T.StringType(), True),
                                  T.StructField("landed_at", T.TimestampType(), True)])


def ingest_landing_lines(lines: DataFrame, types: list[str] = RESULT_TYPES,
                         headers: list[str] = RESULT_HEADERS) -> DataFrame:
    """Landed lines (a batch or a stream) as raw records under the feed's headers."""
    return with_feed_headers(parse_records(lines, types), headers)


def clean_results_stream(raw_stream: DataFrame) -> DataFrame:
    """The cleaning rules applied to a stream of raw records (headers in any case/spacing)."""
    return clean_results(raw_stream)


def clean_countries_stream(raw_stream: DataFrame) -> DataFrame:
    return clean_countries(raw_stream)
