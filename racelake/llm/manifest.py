"""A Merkle manifest of a dataset: one digest for all rows, and a proof for each of them.

Every row is a leaf. The leaves of a group, such as a language, are put in order and form a tree:
every 8 neighbours are hashed into one node, level by level, until one is left. The groups' last nodes
form a tree of their own, whose last node stands for the whole dataset. Whoever keeps that digest can
check any row with the hashes beside its way up, without the other rows.

Trees are worked on in blocks of 4,096 neighbours, four levels at once. On the way up a block gives one
node, and the blocks' nodes are treated alike until one is left. On the way down each block meets the
outer nodes that its proofs need, in a cogroup that rebuilds the block's levels, joins the proofs and
folds the rows' present digests. No task holds more than a block, however large a group is.
"""

from __future__ import annotations

from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from racelake.llm.frames import broadcast_if_small, stored
from racelake.operators.keys import ordered_ids

RUN = 8
LEVELS = 4
BLOCK = RUN ** LEVELS
MOST_BROADCAST_GROUPS = 100_000
FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]
_PATH = "places array<int>, beside array<string>, tops array<string>"


def row_digest(fields: list[Column]) -> Column:
    """Hash of a row. A field is its UTF-8 length, a colon and its text; NULL is a hyphen."""
    written = [F.coalesce(F.concat(F.octet_length(f.cast("string")).cast("string"), F.lit(":"), f.cast("string")), F.lit("-")) for f in fields]
    return F.sha2(F.concat(*written), 256)


def _digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def _levels(digests: list[str], size: int) -> list[list[str]]:
    """The nodes of one block, lowest level first, in a tree that has ``size`` nodes on that level."""
    levels = [digests]
    while size > 1 and len(levels) <= LEVELS:
        below = levels[-1]
        levels.append([_digest("".join(below[i:i + RUN])) for i in range(0, len(below), RUN)])
        size = -(-size // RUN)
    return levels


def _top_of_block(nodes: pd.DataFrame) -> pd.DataFrame:
    """The last node of one block, placed among those of the other blocks."""
    nodes, size = nodes.sort_values("place"), int(nodes["size"].iloc[0])
    return pd.DataFrame({"tree": nodes["tree"].iloc[:1], "place": nodes["place"].iloc[:1] // BLOCK, "size": -(-size // BLOCK),
                         "digest": _levels(nodes["digest"].tolist(), size)[-1]})


def _beside(level: list[str]) -> list[str]:
    """For every node of a level, the others of its run, joined."""
    return ["".join(level[i // RUN * RUN:i] + level[i + 1:i // RUN * RUN + RUN]) for i in range(len(level))]


def _fold(digest: str, places: list[int], beside: list[str]) -> str:
    """The last node of a tree, from one node and what stands beside its way up."""
    for place, others in zip(places, beside):
        digest = _digest(others[:64 * place] + digest + others[64 * place:])
    return digest


def _prove_block(nodes: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
    """The ways up of all nodes in a block: inside the block, then the block's own."""
    if nodes.empty:
        return pd.DataFrame(columns=["tree", "place", "row", "digest", "folded", "places", "beside", "tops"])
    nodes = nodes.sort_values("place")
    levels = _levels(nodes["digest"].tolist(), int(nodes["size"].iloc[0]))[:-1]
    others = [_beside(level) for level in levels]
    above_places, above, tops = (list(outer[c].iloc[0]) for c in ("places", "beside", "tops"))
    places = [[i // RUN ** k % RUN for k in range(len(levels))] + above_places for i in range(len(nodes))]
    beside = [[o[i // RUN ** k] for k, o in enumerate(others)] + above for i in range(len(nodes))]
    return pd.DataFrame({"tree": nodes["tree"].array, "place": nodes["place"].array, "row": nodes["row"].array, "digest": nodes["digest"].array,
                         "folded": [_fold(*x) for x in zip(nodes["presented"], places, beside)],
                         "places": places, "beside": beside, "tops": [tops] * len(nodes)})


def _by_block(nodes: DataFrame):
    return nodes.withColumn("block", F.floor(F.col("place") / BLOCK)).groupBy("tree", "block")


def _climb(nodes: DataFrame) -> list[DataFrame]:
    """``nodes`` (tree, place, size, digest), the nodes of their blocks, and so on up to one node a tree."""
    levels = [nodes]
    while True:
        levels.append(stored(_by_block(levels[-1].select("tree", "place", "size", "digest")).applyInPandas(
            _top_of_block, "tree bigint, place bigint, size bigint, digest string")))
        if levels[-1].where("size > 1").isEmpty():
            return levels


def _descend(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """The way up of every node of the lowest level; ``above`` has those of the trees' last nodes."""
    for nodes in reversed(levels[:-1]):
        if "row" not in nodes.columns:
            nodes = nodes.withColumns({"row": F.lit(None).cast("string"), "presented": F.col("digest")})
        row = nodes.schema["row"].dataType.simpleString()
        outer = above.select("tree", F.col("place").alias("block"), "places", "beside", "tops")
        above = (_by_block(nodes).cogroup(outer.groupBy("tree", "block"))
                 .applyInPandas(_prove_block, f"tree bigint, place bigint, row {row}, digest string, folded string, {_PATH}"))
    return above


def prove_rows(rows: DataFrame) -> DataFrame:
    """The manifest of ``rows``, which have ``row`` (an id), ``group``, ``leaf`` and ``presented``.

    ``leaf`` is the digest that the manifest covers, ``presented`` that of the row as it was found later.
    Gives per row: row, leaf, subroot (of its group), root, places and beside (its place in its run and
    the others of the run, joined, on every level up to the root), folded_root (from ``presented``) and
    verified. Rows are ordered by id and leaf, NULL first, so repeated rows are leaves of their own, and
    rows without a group are a group. An empty table gives an empty table.
    """
    leaves = stored(rows.select("row", F.col("group").cast("string").alias("group"), "leaf", "presented"))
    placed = ordered_ids(leaves, [F.asc_nulls_first(c) for c in ("group", "row", "leaf", "presented")], "position", "manifest-leaves")
    groups = stored(placed.groupBy("group").agg(F.min("position").alias("first"), F.count(F.lit(1)).alias("size")))
    count = groups.count()
    trees = ordered_ids(groups, [F.asc("first")], "tree", "manifest-groups").withColumnRenamed("group", "_group")
    nodes = placed.join(broadcast_if_small(trees, count, MOST_BROADCAST_GROUPS), F.col("group").eqNullSafe(F.col("_group"))).select(
        "tree", (F.col("position") - F.col("first")).alias("place"), "size", F.col("leaf").alias("digest"), "presented", "row")
    levels = _climb(nodes)
    # the groups' last nodes are the leaves of one more tree
    crown = _climb(levels[-1].select(F.lit(0).cast("bigint").alias("tree"), (F.col("tree") - 1).alias("place"),
                                     F.lit(count).cast("bigint").alias("size"), "digest"))
    nothing = [F.array().cast("array<int>").alias("places"), F.array().cast("array<string>").alias("beside")]
    subroots = _descend(crown, crown[-1].select("tree", "place", *nothing, F.array("digest").alias("tops")))
    ways = _descend(levels, subroots.select((F.col("place") + 1).alias("tree"), F.lit(0).cast("bigint").alias("place"), "places", "beside",
                                            F.concat(F.array("digest"), "tops").alias("tops")))
    root = F.get("tops", F.lit(1))
    return ways.select("row", F.col("digest").alias("leaf"), F.get("tops", F.lit(0)).alias("subroot"), root.alias("root"),
                       "places", "beside", F.col("folded").alias("folded_root"), (F.col("folded") == root).alias("verified"))


def check_documents(docs: DataFrame, found: str) -> DataFrame:
    """The manifest of ``docs``, one tree per language, and whether the texts in column ``found`` still agree.

    Gives doc_id, leaf, subroot, root, proof_sha256 (of all hashes beside the way up), folded_root and verified.
    """
    columns = [F.col(c) for c in FIELDS]
    leaves = docs.select("*", row_digest(columns).alias("leaf"))
    presented = F.when(F.col(found).eqNullSafe(F.col("text")), F.col("leaf")).otherwise(row_digest([*columns[:-1], F.col(found)]))
    proofs = prove_rows(leaves.select(F.col("doc_id").alias("row"), F.col("lang").alias("group"), "leaf", presented.alias("presented")))
    return proofs.select(F.col("row").alias("doc_id"), "leaf", "subroot", "root", F.sha2(F.array_join("beside", ""), 256).alias("proof_sha256"),
                         "folded_root", "verified")
