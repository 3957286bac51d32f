"""Headered CSV files: batch reads, schema inference from a sample and a file inventory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from racelake.functions.csv_fields import CSV_OPTIONS


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Batch scan of headered UTF-8 CSV with inferred column types (an extra pass over the
    data; prefer a fixed schema for repeated reads)."""
    return (spark.read.options(**CSV_OPTIONS).option("header", "true").option("inferSchema", "true")
            .option("encoding", "UTF-8").csv(path))


def read_csv(spark: SparkSession, path: str, schema: T.StructType, check_headers: bool = False) -> DataFrame:
    """Batch scan of headered CSV under a fixed schema, fields assigned by position.

    With ``check_headers`` each file's header must name the schema's fields in order, and a
    file whose columns were reordered fails the read instead of loading shifted values.
    """
    return (spark.read.schema(schema).options(**CSV_OPTIONS).option("header", "true")
            .option("enforceSchema", str(not check_headers).lower()).csv(path))


def infer_csv_schema(spark: SparkSession, sample: str) -> T.StructType:
    """The schema of a feed, inferred once from one sample file, to apply to every later file."""
    return read_csv_inferred(spark, sample).schema


def list_landing_files(spark: SparkSession, folder: str, glob: str = "*.csv") -> DataFrame:
    """Landed files as a queryable inventory: path, size in bytes and modification time.

    Only file metadata is read (the content column is never selected)."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(folder)
    return files.select("path", "length", "modificationTime")


def file_names(files: DataFrame) -> DataFrame:
    """File names and sizes of an inventory, without folders or times."""
    return files.select(F.regexp_extract("path", r"([^/]+)$", 1).alias("file_name"), "length")
