"""Stateful streams: running counts, the running quality funnel and the athlete dimension
kept current by merging each batch.

Running state lives in Spark's state store under the query's checkpoint, so a restart
neither loses nor double counts rows. Each batch's output is written with ``foreachBatch``
as absolute values (never increments), which makes a replayed batch harmless.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from racelake.operators.model import ATHLETE_ATTRIBUTES
from racelake.operators.profiling import funnel_from_counts


def _run(stream: DataFrame, mode: str, checkpoint: str, handler, state_partitions: int | None = None) -> None:
    """Run a stateful stream to the end of its present input.

    The number of state partitions is fixed by the first run and kept in the checkpoint. It is
    taken as one per core of the cluster unless given: the query starts on a copy of the session
    made at start, so the setting is changed only around ``start``.
    """
    spark = stream.sparkSession
    partitions = state_partitions or spark.sparkContext.defaultParallelism
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    try:
        query = (stream.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
                 .foreachBatch(handler).trigger(availableNow=True).start())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    query.awaitTermination()


def keep_counts_current(stream: DataFrame, keys: list[str], table: str, checkpoint: str,
                        name: str = "results") -> None:
    """Rows per key, updated as the stream delivers rows (late rows for old keys included).

    Every batch rewrites the stored table with the complete current counts, which is right for
    keys of bounded number such as years.
    """
    counts = stream.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))

    def store(batch: DataFrame, batch_id: int) -> None:
        # One row per key of a bounded domain: one file is enough.
        batch.coalesce(1).write.mode("overwrite").parquet(table)

    _run(counts, "complete", checkpoint, store)


def keep_funnel_current(annotated_stream: DataFrame, table: str, checkpoint: str) -> None:
    """The quality funnel over every row seen so far, rewritten after each batch."""
    valid = F.coalesce(F.col("is_valid"), F.lit(False))
    plausible = F.coalesce(F.col("is_plausible"), F.lit(False))
    counts = annotated_stream.agg(
        F.count(F.lit(1)).alias("input_rows"),
        F.count_if(~valid).alias("dropped_invalid"),
        F.count_if(valid & ~plausible).alias("dropped_speed"),
    )

    def store(batch: DataFrame, batch_id: int) -> None:
        funnel_from_counts(batch).coalesce(1).write.mode("overwrite").parquet(table)

    _run(counts, "complete", checkpoint, store)


# --- athlete dimension merge -------------------------------------------------------------

def _written_at(spark: SparkSession, path: str) -> int | None:
    """When the table at ``path`` was completed; None while it is absent or being written."""
    mark = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")
    files = mark.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return files.getFileStatus(mark).getModificationTime() if files.exists(mark) else None


def _versions(table: str) -> list[str]:
    return [os.path.join(table, f"version={i}") for i in range(2)]


def read_merged(spark: SparkSession, table: str) -> DataFrame | None:
    """The stored merge table as its last completed batch left it, or None before the first."""
    written = {path: at for path in _versions(table) if (at := _written_at(spark, path)) is not None}
    return spark.read.parquet(max(written, key=written.get)) if written else None


def merge_latest_athletes(clean_stream: DataFrame, table: str, checkpoint: str) -> None:
    """Keep one stored row per athlete with the attributes of their latest dated result.

    The state store keeps, per athlete, the greatest (date, attributes) struct seen so far, so
    arrival order and batching never change the outcome. Each batch emits only the athletes it
    touched, with their absolute latest values, and merges them into the stored table.

    The table has two versions, which batches write in turn from each other. A batch that breaks off leaves
    the version before it whole, and its replay writes the same rows again.
    """
    spark = clean_stream.sparkSession
    latest = F.max(F.when(F.col("event_start_date").isNotNull(),
                          F.struct("event_start_date", *ATHLETE_ATTRIBUTES))).alias("_latest")
    updates = clean_stream.groupBy("athlete_id").agg(latest)

    def merge(batch: DataFrame, batch_id: int) -> None:
        versions = _versions(table)
        merged = batch
        if _written_at(spark, versions[(batch_id + 1) % 2]) is not None:  # by the batch before this one
            previous = spark.read.parquet(versions[(batch_id + 1) % 2])
            changed = batch.select(F.col("athlete_id").alias("_changed"))
            merged = previous.join(changed, previous["athlete_id"].eqNullSafe(changed["_changed"]), "left_anti").unionByName(batch)
        merged.write.mode("overwrite").parquet(versions[batch_id % 2])

    _run(updates, "update", checkpoint, merge)


def athlete_rows(stored: DataFrame) -> DataFrame:
    """The dimension's columns from a stored merge table."""
    return stored.select("athlete_id", *[F.col(f"_latest.{a}").alias(a) for a in ATHLETE_ATTRIBUTES])
