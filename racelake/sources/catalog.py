"""Stored tables under names: ``layer.table``, each with a comment, for use in SQL.

A named table is an external one. Its files stay where the jobs keep them, so streams append to it and
refreshes replace it through its folder, and dropping the name never drops data.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession


def _location(spark: SparkSession, name: str) -> str:
    described = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'").first()
    return described["data_type"]


def _same_folder(one: str, other: str) -> bool:
    """Whether two paths name one folder; only one of them may spell out its file system."""
    plain = [re.sub(r"^file:/+", "/", path).rstrip("/") for path in (one, other)]
    return plain[0] == plain[1]


def publish_table(spark: SparkSession, layer: str, table: str, path: str, comment: str) -> str:
    """Names the Parquet table at ``path`` ``layer.table`` with a comment; returns the name.

    Calling it again shows readers the table's present files. A name that stood for another folder is
    moved to this one. A table of that name that owns its files is left alone, and the call fails.
    """
    name = f"{layer}.{table}"
    if not spark.catalog.databaseExists(layer):
        spark.sql(f"CREATE DATABASE {layer} COMMENT 'Tables of the {layer} layer'")
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(f"{name} is a table with files of its own")
        if _same_folder(_location(spark, name), path):
            spark.catalog.refreshTable(name)
            return name
        spark.sql(f"DROP TABLE {name}")
    spark.catalog.createTable(name, path=path, source="parquet", description=comment)
    return name


def read_named(spark: SparkSession, name: str) -> DataFrame:
    """Batch snapshot of a table by its name."""
    return spark.read.table(name)
