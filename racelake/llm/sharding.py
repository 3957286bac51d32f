"""Deals documents into shards of near equal bytes, with equal texts kept together.

Longest-processing-time scheduling: units, largest first, go to the shard with the least load, which a
heap finds. A group of equal texts above a small share of a shard is a unit of its own; all smaller
groups are bundled by hash. There are at most ``2 * shards * units_per_shard`` units, however many
documents there are, so the schedule fits the driver.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from racelake.llm.frames import read_documents, stored

SHARDS = 40
UNITS_PER_SHARD = 256
ROW_BYTES = 16
CHUNK_ROWS = 200_000


def schedule(sizes: list[int], shards: int) -> list[int]:
    """The shard of each unit: largest first, each to the shard with the least load so far."""
    loads = [(0, shard) for shard in range(shards)]
    chosen = [0] * len(sizes)
    for unit in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        load, shard = loads[0]
        heapq.heapreplace(loads, (load + sizes[unit], shard))
        chosen[unit] = shard
    return chosen


def deal_into_shards(docs: DataFrame, shards: int = SHARDS, doc: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc, size, text_crc32, shard, slot) for every row of ``docs``.

    ``size`` is the text's UTF-8 bytes plus 16. ``slot`` numbers the rows of a shard from 0 without
    gaps. NULL counts as an empty text. A group that is larger than a fair share has a shard to
    itself, since groups are never parted. Repeated rows stay together and get a slot each.
    """
    spark, content = docs.sparkSession, F.coalesce(F.col(text), F.lit(""))
    sized = stored(docs.select(F.col(doc).alias("id"), (F.octet_length(content) + ROW_BYTES).cast("long").alias("size"),
                               F.crc32(F.encode(content, "UTF-8")).alias("crc"), F.xxhash64(content).alias("text_hash")))
    rows, total = sized.agg(F.count(F.lit(1)), F.coalesce(F.sum("size"), F.lit(0))).first()
    bundles = shards * UNITS_PER_SHARD
    bundle = F.pmod("text_hash", F.lit(bundles)).cast("long")
    groups = sized.groupBy("text_hash").agg(F.sum("size").alias("size"))
    large = F.col("size") * bundles >= total
    units = (groups.groupBy(large.alias("large"), F.when(large, F.col("text_hash")).otherwise(bundle).alias("unit"))
             .agg(F.sum("size").alias("size")).orderBy("large", "unit").collect())
    chosen = schedule([u["size"] for u in units], shards)
    table = spark.createDataFrame([(u["large"], u["unit"], s) for u, s in zip(units, chosen)], "large boolean, unit long, shard int")
    own = table.where("large").select(F.col("unit").alias("text_hash"), F.col("shard").alias("own"))
    shared = table.where("NOT large").select(F.col("unit").alias("bundle"), F.col("shard").alias("shared"))
    placed = (sized.withColumn("bundle", bundle).join(F.broadcast(own), "text_hash", "left").join(F.broadcast(shared), "bundle", "left")
              .select("id", "size", "crc", F.coalesce("own", "shared").alias("shard"),
                      F.pmod(F.xxhash64("id", "crc"), F.lit(rows // CHUNK_ROWS * 8 + 8)).alias("chunk")))
    # A shard is numbered in chunks of bounded size, each from where the one before it ends.
    before = Window.partitionBy("shard").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (placed.groupBy("shard", "chunk").agg(F.count(F.lit(1)).alias("n"))
               .select("shard", "chunk", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset")))
    place = F.row_number().over(Window.partitionBy("shard", "chunk").orderBy("id", "crc")) - 1
    return (placed.withColumn("place", place).join(offsets, ["shard", "chunk"])
            .select(F.col("id").alias(doc), "size", F.col("crc").alias("text_crc32"), "shard",
                    (F.col("place") + F.col("offset")).cast("long").alias("slot")))


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard and slot, under the law that shards hold near equal bytes."""
    dealt = deal_into_shards(read_documents(spark, folder).select("doc_id", "text"))
    return dealt.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))
