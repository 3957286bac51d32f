"""Publishing: every layer's tables under names that SQL can use, each with a comment."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from racelake.plans.gold import refresh_star_schema
from racelake.plans.streams import append_all_raw_results, append_clean_results, stream_countries
from racelake.session import fresh_folder
from racelake.sources.catalog import publish_table, read_named

# What each published table holds, by layer and name.
TABLES = {
    ("bronze", "raw_marathon"): "Results as the feed delivers them, under its own headers, with the file each came from",
    ("bronze", "raw_countries"): "Country codes, names and continents as delivered",
    ("silver", "marathon_obt"): "Cleaned results: typed, valid for their race and at a plausible speed",
    ("silver", "countries"): "Country lookup under plain column names",
    ("gold", "dim_athlete"): "One row per athlete, as of their latest dated result",
    ("gold", "dim_event"): "One row per event name, with its distance",
    ("gold", "dim_date"): "Start dates of races and their calendar attributes",
    ("gold", "dim_country"): "Countries of athletes, with names and continents",
    ("gold", "fct_results"): "One row per cleaned result, with keys of its event, athlete and date",
}


def publish_layers(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Runs the chain from landed files to the star schema, names its nine tables and lists them.

    The tables lie below ``target``, by default a new folder below the shared checkpoint folder. Another
    run with the same target appends what is new to the bronze and silver tables and replaces the gold
    ones; dimensions are stored in the order of their key. Gives layer, table_name, row_count, column_count
    and comment, as found under each name.
    """
    run = target or fresh_folder(spark, "layers")
    paths = {(layer, table): os.path.join(run, layer, table) for layer, table in TABLES}
    append_all_raw_results(spark, folder, run, paths["bronze", "raw_marathon"])
    append_clean_results(spark, run, paths["bronze", "raw_marathon"], paths["silver", "marathon_obt"])
    stream_countries(spark, folder, run, paths["bronze", "raw_countries"], paths["silver", "countries"])

    def publish(layer: str) -> None:
        for (own, table), comment in TABLES.items():
            if own == layer:
                publish_table(spark, layer, table, paths[layer, table], comment)

    publish("bronze")
    publish("silver")
    refresh_star_schema(spark, read_named(spark, "silver.marathon_obt"), read_named(spark, "silver.countries"), os.path.join(run, "gold"))
    publish("gold")
    return list_published(spark)


def list_published(spark: SparkSession) -> DataFrame:
    """The published tables with their size and comment, read by name."""
    def entry(layer: str, table: str) -> DataFrame:
        rows = read_named(spark, f"{layer}.{table}")
        comment = spark.catalog.getTable(f"{layer}.{table}").description
        return rows.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(layer).alias("layer"), F.lit(table).alias("table_name"), "row_count",
            F.lit(len(rows.columns)).alias("column_count"), F.lit(comment).alias("comment"))

    return reduce(DataFrame.unionByName, [entry(*name) for name in TABLES])
