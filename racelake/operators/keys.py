"""Gapless ordered ids (1..N) computed without moving every row to one partition.

A plain ``row_number() OVER (ORDER BY ...)`` with no partitioning sends the whole input to a
single task. Instead:

1. ``orderBy`` range-partitions on the *full* sort key (Spark samples the key to choose the
   split points, so a hot leading key value is still spread over several partitions by the
   later keys) and sorts each partition;
2. ``monotonically_increasing_id`` tags each row with (partition index << 33) + position in
   the partition, which follows the global order;
3. the tagged rows are written once to the shared checkpoint folder, which fixes the
   partitioning (re-running the sort could sample different split points) and cuts lineage;
4. rows per partition are counted from the stored tag column alone, turned into running
   offsets (one row per partition, so this table is bounded by the partition count, not by
   the data) and broadcast back to number every row.

For a table of distinct values this gives the same numbers as ``dense_rank``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from racelake.session import fresh_folder

_TAG = "_order_tag"
_PART = "_order_part"
_POSITION_BITS = 33


def ordered_ids(df: DataFrame, order: list[Column], id_column: str, purpose: str = "ids",
                staging: str | None = None) -> DataFrame:
    """``df`` with ``id_column`` = 1..N following ``order``; rows still tied are numbered in an
    arbitrary but fixed order. The id is the first column.

    The sorted rows are staged in ``staging`` (a new folder below the checkpoint folder by
    default); the returned DataFrame reads them, so a caller that stores the result may remove
    its own staging folder afterwards.
    """
    spark: SparkSession = df.sparkSession
    staging = os.path.join(staging, purpose) if staging else fresh_folder(spark, purpose)
    tagged = df.orderBy(*order).withColumn(_TAG, F.monotonically_increasing_id())
    tagged.write.parquet(staging)
    stored = spark.read.parquet(staging)

    part = F.shiftright(F.col(_TAG), _POSITION_BITS)
    sizes = stored.groupBy(part.alias(_PART)).agg(F.count(F.lit(1)).alias("_rows"))
    # One row per partition of the sorted data: a tiny table, safe to window and broadcast.
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(_PART, F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))

    position = F.col(_TAG).bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    numbered = (stored.withColumn(_PART, part)
                .join(F.broadcast(offsets), _PART)
                .withColumn(id_column, (F.col("_offset") + position + F.lit(1)).cast("bigint")))
    return numbered.select(id_column, *df.columns)


def dense_ids(df: DataFrame, column: str, id_column: str, nulls_first: bool = True,
              staging: str | None = None) -> DataFrame:
    """Dense ids from 1 over the distinct values of ``column`` in ascending order (NULL first
    by default): the same numbers as ``dense_rank`` over the column, without a
    single-partition window. One row per distinct value."""
    order = F.asc_nulls_first(column) if nulls_first else F.asc_nulls_last(column)
    return ordered_ids(df.select(column).distinct(), [order], id_column, f"{id_column}-dense", staging)


def row_numbers(df: DataFrame, order: list[Column], id_column: str, staging: str | None = None) -> DataFrame:
    """Gapless row numbers 1..N following ``order``: ``row_number()`` over the whole input,
    computed without moving every row to one partition."""
    return ordered_ids(df, order, id_column, f"{id_column}-rows", staging)
