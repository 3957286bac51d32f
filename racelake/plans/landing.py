"""Jobs over landed result files: inventory, header checks, quarantine, schema inference and
duplicate files."""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from racelake.plans.streams import ingest_landed_files
from racelake.sources import landing as ld
from racelake.session import fresh_folder
from racelake.sources.schemas import RAW_RESULT_COLUMNS, raw_results_schema
from racelake.sources.tables import read_landing_lines, read_stored, refresh_table

# --- expected results as DuckDB SQL; header lines are plain comma-separated text -----------------

_SNAKE_SQL = r"regexp_replace(lower(trim(regexp_replace(h, '[/\\]', ' ', 'g'))), '\s+', '_', 'g')"

LANDING_FILE_INVENTORY_SQL = """
SELECT file_name, min(landed_at) AS landed_at, count(*)::BIGINT AS lines,
  count(*) FILTER (WHERE line_no > 1 AND line <> '')::BIGINT AS records,
  sum(octet_length(encode(line)) + 1)::BIGINT AS bytes
FROM results_landing GROUP BY file_name
"""

SNAKE_CASE_HEADERS_SQL = f"""
WITH f AS (
  SELECT file_name, unnest(generate_series(1, len(string_split(line, ','))))::INTEGER AS position,
         unnest(string_split(line, ',')) AS h
  FROM results_landing WHERE line_no = 1
), n AS (SELECT file_name, position, h AS header, {_SNAKE_SQL} AS column_name FROM f)
SELECT file_name, position, header, column_name,
  count(*) OVER (PARTITION BY file_name, column_name) > 1 AS collides
FROM n
"""

_EXPECTED = "[" + ", ".join(f"'{c}'" for c in RAW_RESULT_COLUMNS) + "]"

LANDING_SCHEMA_DRIFT_SQL = f"""
WITH f AS (
  SELECT file_name, min(landed_at) AS landed_at, max(CASE WHEN line_no = 1 THEN line END) AS header
  FROM results_landing GROUP BY file_name
), h AS (
  SELECT file_name, landed_at,
    list_transform(string_split(header, ','), lambda h: {_SNAKE_SQL}) AS names
  FROM f
)
SELECT file_name, landed_at, len(names)::INTEGER AS fields,
  list_sort(names) = list_sort({_EXPECTED}) AS same_names,
  names = {_EXPECTED} AS same_order
FROM h
"""

DUPLICATE_LANDED_FILES_SQL = """
WITH content AS (
  SELECT file_name, min(landed_at) AS landed_at, string_agg(line_no::VARCHAR || chr(1) || line, chr(2) ORDER BY line_no) AS body
  FROM results_landing GROUP BY file_name
), grouped AS (
  SELECT file_name, landed_at,
    first_value(file_name) OVER (PARTITION BY body ORDER BY landed_at, file_name) AS original,
    count(*) OVER (PARTITION BY body)::BIGINT AS copies
  FROM content
)
SELECT * FROM grouped WHERE copies >= 2
"""


# --- jobs ------------------------------------------------------------------------------

def landing_file_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Landed files with landing time, line count, record count and size."""
    return ld.file_inventory(read_landing_lines(spark, folder))


def snake_case_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Each landed file's header names in snake case, with collisions flagged."""
    return ld.snake_case_headers(read_landing_lines(spark, folder))


def landing_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Each landed file's header against the expected columns and order."""
    return ld.schema_drift(read_landing_lines(spark, folder)).select(
        "file_name", "landed_at", "fields", "same_names", "same_order")


def landing_quarantine(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Landed lines that are not complete, well-typed records, from the quarantine table that the ingest
    writes. All lines, good and bad, go into the raw results table beside it. With a ``target`` folder
    both tables stay there, and a later run adds only new files."""
    run = target or fresh_folder(spark, "quarantine")
    ingest_landed_files(spark, folder, run)
    return read_stored(spark, os.path.join(run, "bronze", "quarantine"))


def infer_landing_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Column types of the feed, inferred from its earliest landed file."""
    return ld.infer_field_types(read_landing_lines(spark, folder))


def duplicate_landed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Landed files whose content repeats another file's."""
    return ld.duplicate_files(read_landing_lines(spark, folder))


# Each run writes its rows as one part of every table, numbered by ``load``.
LANDED_FILES = "file_name string, landed_at timestamp, status string, reason string, _lines bigint, _h1 decimal(38,0), _h2 decimal(38,0), load int"
SET_ASIDE = "file_name string, line_no bigint, line string, reason string, load int"
CORRECTED = [*RAW_RESULT_COLUMNS, "source_file", "line_no", "landed_at"]


def _loads(spark: SparkSession, path: str, schema) -> DataFrame:
    """The table at ``path``, or an empty one before the first load."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def _write_load(df: DataFrame, path: str, load: int) -> None:
    """Write one load, replacing what a broken run may have left of it."""
    (df.withColumn("load", F.lit(load)).write.partitionBy("load").mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").parquet(path))


def corrected_ingest(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Landed records in the columns that their files' headers name; returns the whole table.

    Files that repeat another one are skipped, and files without the expected columns rejected; the table
    ``landed_files`` lists all files with the reason. Lines that are no complete record go to the table
    ``set_aside``. With a ``target`` folder the tables stay there, and a later run adds only new files. The file list is
    written last: a run that breaks before leaves its load open, and the next run replaces it.
    """
    bronze = os.path.join(target or fresh_folder(spark, "corrected-ingest"), "bronze")
    files, records, aside = (os.path.join(bronze, name) for name in ("landed_files", "corrected_results", "set_aside"))
    known = _loads(spark, files, LANDED_FILES)
    new = read_landing_lines(spark, folder).join(known.select("file_name"), "file_name", "left_anti")
    if not new.isEmpty():
        load = (known.agg(F.max("load")).first()[0] or 0) + 1
        # Stored outside the tables first, since the list of files is read while it is written.
        judged = read_stored(spark, refresh_table(ld.judge_files(new, known), fresh_folder(spark, "judged-files")))
        parsed = ld.parse_by_header(new.join(judged.where("status = 'loaded'").select("file_name"), "file_name", "left_semi"))
        _write_load(parsed.where("reason IS NULL").select(CORRECTED), records, load)
        _write_load(parsed.where("reason IS NOT NULL").select(F.col("source_file").alias("file_name"), "line_no", "line", "reason"), aside, load)
        _write_load(judged, files, load)
    return _loads(spark, records, raw_results_schema().add("line_no", "long").add("load", "integer")).select(CORRECTED)
