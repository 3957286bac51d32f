"""Connected components of a link table, by alternating large-star and small-star steps.

Each step is a minimum per node followed by a join, so no node's neighbours are ever gathered in
one row, and a node with very many links is pre-aggregated. The links are stored after each round
in the shared checkpoint folder, so the plan does not grow and a lost executor costs one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from racelake.llm.frames import stored


def _large_star(links: DataFrame) -> DataFrame:
    """Links every node's larger neighbours to the smallest node next to it."""
    both = links.union(links.select("b", "a")).toDF("node", "other")
    least = both.groupBy("node").agg(F.min("other").alias("least"))
    return (both.join(least, "node").where("other > node")
            .select(F.col("other").alias("a"), F.least("node", "least").alias("b")))


def _small_star(links: DataFrame) -> DataFrame:
    """Links every node and its smaller neighbours to the smallest of them."""
    down = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"))
    least = down.groupBy("node").agg(F.min("other").alias("least"))
    moved = down.join(least, "node").where("other <> least").select("other", "least")
    return moved.union(least.select("node", "least")).toDF("a", "b").distinct()


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """(node, component) for every node that ``links`` joins to another one.

    ``component`` is the smallest node reachable. Repeated links, links in both directions and
    links of a node to itself change nothing; links with a NULL end are ignored. An empty table
    gives an empty table.
    """
    pairs = links.select(F.col(left).alias("a"), F.col(right).alias("b")).where("a <> b")
    current, before = stored(pairs.distinct()), None
    while True:
        state = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        current = stored(_small_star(_large_star(current)))
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        current.select("b", "b").distinct())
