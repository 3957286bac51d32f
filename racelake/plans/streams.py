"""Streaming jobs: ingest landed files, clean new raw rows, stream the country feed, keep
running aggregates and the athlete dimension current, and run the whole chain to gold.

Every job keeps its tables and checkpoints in one folder, its ``target``. Another run with the same
target resumes where the last one stopped. Without a target the job works in a new folder below the
session's shared checkpoint folder.
"""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from racelake.operators.cleaning import annotate_quality, rename_columns_to_snake_case
from racelake.plans.cleaning import CLEAN_RESULTS_SQL, QUALITY_FUNNEL_SQL
from racelake.operators import incremental
from racelake.operators.model import FACT_COLUMNS
from racelake.plans.gold import DIM_ATHLETE_SQL, refresh_star_schema, snapshot_clean_results
from racelake.plans.raw_profile import RESULTS_PER_YEAR_SQL
from racelake.session import fresh_folder
from racelake.sources import csv_files
from racelake.sources import landing as ld
from racelake.sources.schemas import raw_results_schema, type_name
from racelake.sources.tables import COUNTRY_CODES, RACE_RESULTS, RESULTS_LANDING, fixed_schema, \
    is_folder, read_country_codes, read_raw_results, read_stored, table_path
from racelake.streaming import flows, stateful

LOG = logging.getLogger(__name__)

# --- expected results as DuckDB SQL: each stream's final table equals a batch query ---------------

CLEAN_RESULTS_STREAM_SQL = CLEAN_RESULTS_SQL
RUNNING_RESULTS_PER_YEAR_SQL = RESULTS_PER_YEAR_SQL
RUNNING_QUALITY_FUNNEL_SQL = QUALITY_FUNNEL_SQL
DIM_ATHLETE_UPSERT_STREAM_SQL = DIM_ATHLETE_SQL
COUNTRIES_FEED_STREAM_SQL = "SELECT country_code, country_name, continent FROM country_codes"


def _input_stream(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The files of an input table as a stream, whether it is one file or a folder of part files."""
    path = table_path(folder, name)
    schema = spark.read.parquet(path).schema
    if is_folder(spark, path):
        return flows.read_stream(spark, path, schema)
    return flows.read_stream(spark, folder, schema, file_glob=f"{name}.parquet")


def _typed_raw(raw: DataFrame) -> DataFrame:
    """A raw table read back under snake-case names with the raw table's types."""
    snake = rename_columns_to_snake_case(raw)
    schema = raw_results_schema()
    return snake.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


_NARROWEST_FIRST = ["int", "bigint", "double", "string"]


def _declared_schema(inferred: list[tuple[int, str, str]]) -> T.StructType:
    """The raw table's schema, set against the types of a sample file.

    The declared types are kept. Positions whose sample values do not fit them are logged, since the
    quarantine will set those values aside.
    """
    schema = ld.fix_feed_schema(inferred)
    for position, header, kind in sorted(inferred):
        if position <= len(schema.fields):
            declared = schema.fields[position - 1].dataType.simpleString()
            if _NARROWEST_FIRST.index(kind) > _NARROWEST_FIRST.index(declared):
                LOG.warning("sample column %d (%s) holds %s values where %s is declared", position, header,
                            kind, declared)
    return schema


def fix_landing_schema(spark: SparkSession, folder: str) -> T.StructType:
    """The ingest schema, from the sample landed file (one row per header field reaches the driver)."""
    lines = spark.read.parquet(table_path(folder, RESULTS_LANDING))
    return _declared_schema([(r["position"], r["column_name"], r["data_type"]) for r in ld.infer_field_types(lines).collect()])


def ingest_landed_files(spark: SparkSession, folder: str, run: str) -> str:
    """Stream landed lines into the raw results table (feed headers) and bad lines into the
    quarantine table; returns the raw table's path. The first run fixes the schema for all later ones."""
    schema = fixed_schema(spark, os.path.join(run, "schemas", "landed_results"), lambda: fix_landing_schema(spark, folder))
    types = [f.dataType.simpleString() for f in schema.fields]
    raw_table = os.path.join(run, "bronze", "landed_results")
    lines = _input_stream(spark, folder, RESULTS_LANDING)
    flows.append(flows.ingest_landing_lines(lines, types, [f.name for f in schema.fields]), raw_table,
                 os.path.join(run, "checkpoints", "ingest"))
    flows.append(ld.quarantine(_input_stream(spark, folder, RESULTS_LANDING), types),
                 os.path.join(run, "bronze", "quarantine"), os.path.join(run, "checkpoints", "quarantine"))
    return raw_table


def ingest_csv_files(spark: SparkSession, landing: str, target: str) -> DataFrame:
    """Result files of the folder ``landing`` that were not ingested yet, appended to the raw results table
    below ``target``; returns the whole table under snake-case names.

    File names tell which files are done, so their dates do not matter. The first run fixes the schema
    from the first file by name.
    """
    def from_sample() -> T.StructType:
        sample = csv_files.list_landing_files(spark, landing).agg(F.min("path")).first()[0]
        fields = csv_files.infer_csv_schema(spark, sample).fields
        return _declared_schema([(i, f.name, type_name(f.dataType)) for i, f in enumerate(fields, 1) if type_name(f.dataType) in _NARROWEST_FIRST])

    schema = fixed_schema(spark, os.path.join(target, "schemas", "csv_results"), from_sample)
    raw_table = os.path.join(target, "bronze", "csv_results")
    records = flows.ingest_csv_lines(flows.read_record_lines_stream(spark, landing), [f.dataType.simpleString() for f in schema.fields],
                                     [f.name for f in schema.fields])
    flows.append(records, raw_table, os.path.join(target, "checkpoints", "csv_ingest"))
    return _typed_raw(read_stored(spark, raw_table))


def ingest_results_landing(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Landed result files ingested, append-only, into a raw table under a schema fixed once."""
    run = target or fresh_folder(spark, "ingest")
    raw_table = ingest_landed_files(spark, folder, run)
    return _typed_raw(read_stored(spark, raw_table))


def clean_results_stream(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Raw results cleaned as a stream and appended to the cleaned results table."""
    run = target or fresh_folder(spark, "clean-stream")
    table = os.path.join(run, "silver", "results")
    flows.append(flows.clean_results_stream(_input_stream(spark, folder, RACE_RESULTS)), table,
                 os.path.join(run, "checkpoints", "clean"))
    return read_stored(spark, table)


def append_all_raw_results(spark: SparkSession, folder: str, run: str, table: str) -> None:
    """Earlier raw results and newly landed ones in one raw table, under the feed's headers."""
    schema = fixed_schema(spark, os.path.join(run, "schemas", "landed_results"), lambda: fix_landing_schema(spark, folder))
    landed = flows.ingest_landing_lines(_input_stream(spark, folder, RESULTS_LANDING), [f.dataType.simpleString() for f in schema.fields])
    earlier = flows.with_feed_headers(_input_stream(spark, folder, RACE_RESULTS))
    flows.append(earlier.unionByName(landed), table, os.path.join(run, "checkpoints", "raw_results"))


def append_clean_results(spark: SparkSession, run: str, raw_table: str, table: str) -> None:
    """New rows of a raw table, cleaned and appended to the cleaned table."""
    raw = flows.read_stream(spark, raw_table, flows.raw_table_schema())
    flows.append(flows.clean_results_stream(raw), table, os.path.join(run, "checkpoints", "clean_results"))


def stream_countries(spark: SparkSession, folder: str, run: str, bronze: str | None = None, silver: str | None = None) -> str:
    """Country feed to a raw lookup table, then cleaned into the lookup; returns its path."""
    bronze = bronze or os.path.join(run, "bronze", "countries")
    silver = silver or os.path.join(run, "silver", "countries")
    flows.append(_input_stream(spark, folder, COUNTRY_CODES), bronze, os.path.join(run, "checkpoints", "countries_raw"))
    schema = spark.read.parquet(bronze).schema
    flows.append(flows.clean_countries_stream(flows.read_stream(spark, bronze, schema)), silver,
                 os.path.join(run, "checkpoints", "countries_clean"))
    return silver


def countries_feed_stream(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """The country feed streamed into raw and cleaned lookup tables, rows kept as delivered."""
    run = target or fresh_folder(spark, "countries")
    return read_stored(spark, stream_countries(spark, folder, run))


def running_results_per_year(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Raw rows per year of event, kept current as raw results stream in."""
    run = target or fresh_folder(spark, "running-years")
    table = os.path.join(run, "gold", "results_per_year")
    stateful.keep_counts_current(_input_stream(spark, folder, RACE_RESULTS), ["year_of_event"], table,
                                 os.path.join(run, "checkpoints", "years"))
    return read_stored(spark, table)


def running_quality_funnel(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """The cleaning funnel's counts, kept current as raw results stream in."""
    run = target or fresh_folder(spark, "running-funnel")
    table = os.path.join(run, "gold", "quality_funnel")
    stateful.keep_funnel_current(annotate_quality(_input_stream(spark, folder, RACE_RESULTS)), table,
                                 os.path.join(run, "checkpoints", "funnel"))
    return read_stored(spark, table)


def dim_athlete_upsert_stream(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """The athlete dimension kept current by merging each batch of newly cleaned results."""
    run = target or fresh_folder(spark, "athlete-merge")
    table = os.path.join(run, "gold", "dim_athlete")
    clean = flows.clean_results_stream(_input_stream(spark, folder, RACE_RESULTS))
    stateful.merge_latest_athletes(clean, table, os.path.join(run, "checkpoints", "athletes"))
    return stateful.athlete_rows(stateful.read_merged(spark, table))


def run_landing_to_gold(spark: SparkSession, folder: str, run: str) -> dict[str, str]:
    """The whole chain in ``run``: landed files and earlier raw results into raw tables, both
    cleaned as streams into the cleaned table, the country feed into the lookup, then the
    star schema refreshed from one snapshot. Every stage resumes from its own checkpoint, so
    a rerun with no new input appends nothing and rebuilds the same gold tables."""
    checkpoints = os.path.join(run, "checkpoints")
    landed = ingest_landed_files(spark, folder, run)
    history = os.path.join(run, "bronze", "results")
    flows.append(flows.with_feed_headers(_input_stream(spark, folder, RACE_RESULTS)), history,
                 os.path.join(checkpoints, "history"))
    raw_schema = flows.raw_table_schema()
    raw = flows.read_stream(spark, history, raw_schema).unionByName(flows.read_stream(spark, landed, raw_schema))
    silver = os.path.join(run, "silver", "results")
    flows.append(flows.clean_results_stream(raw), silver, os.path.join(checkpoints, "clean"))
    countries = stream_countries(spark, folder, run)
    return refresh_star_schema(spark, read_stored(spark, silver), read_stored(spark, countries),
                               os.path.join(run, "gold"))


def landing_to_gold(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Landed files through raw and cleaned tables to a refreshed star schema; returns the fact."""
    paths = run_landing_to_gold(spark, folder, target or fresh_folder(spark, "landing-to-gold"))
    return read_stored(spark, paths["fct_results"])


def run_incremental_gold_refresh(spark: SparkSession, folder: str, run: str) -> dict[str, str]:
    """Build the star schema from the raw results table, then apply the results of newly landed
    files incrementally: ingest them, clean them as a stream, and refresh only what they touch."""
    countries = read_country_codes(spark, folder)
    history = snapshot_clean_results(spark, read_raw_results(spark, folder), os.path.join(run, "silver", "results"))
    paths = incremental.build(spark, history, countries, os.path.join(run, "gold"))
    landed = ingest_landed_files(spark, folder, run)
    new_table = os.path.join(run, "silver", "new_results")
    flows.append(flows.clean_results_stream(flows.read_stream(spark, landed, flows.raw_table_schema())), new_table,
                 os.path.join(run, "checkpoints", "clean_new"))
    new_clean = read_stored(spark, new_table)
    incremental.refresh(spark, paths, new_clean, countries, refresh_number=1)
    return paths


def incremental_gold_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """The results fact after newly landed results were applied incrementally to a star schema
    built from the earlier raw results: earlier rows keep their ids, new rows follow."""
    paths = run_incremental_gold_refresh(spark, folder, fresh_folder(spark, "incremental-gold"))
    return read_stored(spark, paths["fct_results"]).select(*FACT_COLUMNS)
