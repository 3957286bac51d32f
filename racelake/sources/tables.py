"""Reading the input tables and writing layer tables.

Tables live as Parquet below a folder: ``<folder>/<name>.parquet`` for inputs and
``<folder>/<layer>/<name>`` for stored layer tables. Writes replace a table in one job;
readers should not run while it is replaced (Parquet overwrites are not atomic).
"""

from __future__ import annotations

import json
import os

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RACE_RESULTS = "race_results"
RESULTS_LANDING = "results_landing"
COUNTRY_CODES = "country_codes"


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a table is stored as a folder of part files, in any store that Spark reads."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return files.getFileStatus(hadoop_path).isDirectory()


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Batch snapshot of an input table."""
    return spark.read.parquet(table_path(folder, name))


def read_raw_results(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, RACE_RESULTS)


def read_landing_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, RESULTS_LANDING)


def read_country_codes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, COUNTRY_CODES)


def refresh_table(df: DataFrame, path: str) -> str:
    """Create or replace the stored result of a batch query at ``path``."""
    df.write.mode("overwrite").parquet(path)
    return path


def read_stored(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def fixed_schema(spark: SparkSession, path: str, infer: Callable[[], T.StructType]) -> T.StructType:
    """The schema kept at ``path``; the first call infers it and keeps it there.

    A feed's schema is fixed once this way, however often its table is loaded.
    """
    try:
        return T.StructType.fromJson(json.loads(spark.read.text(path).first()[0]))
    except AnalysisException:  # nothing is stored there yet
        schema = infer()
        spark.createDataFrame([(schema.json(),)], "value string").coalesce(1).write.text(path)
        return schema
