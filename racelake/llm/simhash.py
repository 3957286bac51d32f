"""Near-duplicate documents by SimHash fingerprints and BK-trees.

Two fingerprints within ``radius`` bits of each other are linked, and linked documents form a group.
The 64 bits are cut into blocks; fingerprints that close agree on all blocks but ``radius`` of them, so
both appear in some shard that is named by those blocks. Each shard gets its own BK-tree, built where
Spark has shuffled the shard, and every fingerprint is looked up in the trees of its shards. The
fingerprints of a whole corpus have no size bound, so trees are not broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from racelake.llm.components import connected_components
from racelake.llm.frames import read_documents, stored

SHINGLE_WORDS = 4
MOST_BITS = 4
SEED = 42
_CHUNK = 1 << 16


def simhash(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The unsigned 64-bit fingerprint; zero for a text without words."""
    words = (text or b"").lower().split()  # on bytes, both know ASCII only
    if not words:
        return 0
    grams = zip(*[words[i:] for i in range(shingle_words)]) if len(words) >= shingle_words else [words]
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(g), SEED) for g in grams), np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), _CHUNK):
        part = hashes[at:at + _CHUNK]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, doc: str = "doc_id", text: str = "text",
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc, fingerprint) for every row; the fingerprint is the signed form of the 64 bits."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([simhash(t.as_py(), shingle_words) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values.view(np.int64))], names=[doc, "fingerprint"])

    source = docs.select(doc, F.encode(text, "UTF-8").alias("text"))
    kind = source.schema[doc].dataType.simpleString()
    return source.mapInArrow(run, f"`{doc}` {kind}, fingerprint bigint")


def shard_keys(fingerprint: Column, blocks: int, radius: int) -> Column:
    """One key for each choice of ``blocks - radius`` blocks. Fingerprints within ``radius`` bits
    share at least one key."""
    edges = [round(64 * i / blocks) for i in range(blocks + 1)]
    keys = []
    for number, chosen in enumerate(combinations(range(blocks), blocks - radius)):
        key = F.lit(number).cast("long")
        for b in chosen:
            width = edges[b + 1] - edges[b]
            bits = F.shiftrightunsigned(fingerprint, edges[b]).bitwiseAND(F.lit((1 << width) - 1))
            key = F.shiftleft(key, width).bitwiseOR(bits)
        keys.append(key)
    return F.array(*keys)


class LinkTree:
    """A BK-tree that links each new fingerprint to the groups it belongs to.

    Children are keyed by their distance to the parent, so a search within ``radius`` follows only
    edges from distance - radius to distance + radius. ``add`` reports one link for each group that
    the new fingerprint joins, not one for each neighbour. A branch known to hold one group only is
    passed over once that group is linked, so thousands of mutual near copies stay cheap.
    """

    def __init__(self, radius: int):
        self.radius = radius
        self.values: list[int] = []
        self.children: list[dict[int, int]] = []
        self.group: list[int] = []
        self.whole: list[bool] = []  # the branch below the node is of the node's own group

    def _find(self, node: int) -> int:
        while self.group[node] != node:
            self.group[node] = self.group[self.group[node]]
            node = self.group[node]
        return node

    def add(self, value: int) -> list[int]:
        new, linked = len(self.values), []
        self.values.append(value)
        self.children.append({})
        self.group.append(new)
        self.whole.append(True)
        open_nodes = [0] if new else []
        while open_nodes:
            node = open_nodes.pop()
            same = self._find(node) == self._find(new)
            if same and self.whole[node]:
                continue
            distance = (self.values[node] ^ value).bit_count()
            if distance <= self.radius and not same:
                linked.append(self.values[node])
                self.group[self._find(new)] = self._find(node)
            open_nodes += [c for d, c in self.children[node].items() if abs(d - distance) <= self.radius]
        node = 0
        while node != new:
            self.whole[node] = self.whole[node] and self._find(node) == self._find(new)
            node = self.children[node].setdefault((self.values[node] ^ value).bit_count(), new)
        return linked


def _tree_links(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """Links within each shard; equal shards follow one another, equal fingerprints come once."""
    mask, shard, tree, pending = (1 << 64) - 1, None, None, None
    for batch in batches:
        keys, values = batch.column(0).to_numpy(), batch.column(1).to_numpy()
        left, right = [], []
        # a row matters only if a neighbour has its shard; the first row may follow the last batch
        near = np.empty(len(keys), bool)
        near[:-1] = keys[:-1] == keys[1:]
        near[-1:] = True
        near[1:] |= keys[1:] == keys[:-1]
        near[:1] = True
        for key, value in zip(keys[near].tolist(), values[near].tolist()):
            if key != shard:
                shard, tree, pending = key, None, value
                continue
            if tree is None:
                tree = LinkTree(radius)
                tree.add(pending & mask)
            for other in tree.add(value & mask):
                left.append(value)
                right.append(other - (1 << 64) if other >> 63 else other)
        yield pa.RecordBatch.from_arrays([pa.array(left, pa.int64()), pa.array(right, pa.int64())], names=["a", "b"])


def fingerprint_links(distinct: DataFrame, radius: int = MOST_BITS, shard_rows: int = 20_000) -> DataFrame:
    """(a, b) links that connect all fingerprints within ``radius`` bits of each other.

    ``distinct`` has one column, ``fingerprint``, without repeats. The more fingerprints, the more
    blocks, so shards of unrelated fingerprints stay small. A shard of over ``shard_rows``
    fingerprints is dealt into parts, and each pair of parts gets a tree of its own.
    """
    count, blocks = distinct.count(), radius + 2
    while count >> int(64 * (blocks - radius) / blocks) > 16:
        blocks += 1
    spread = distinct.select("fingerprint", F.explode_outer(shard_keys(F.col("fingerprint"), blocks, radius)).alias("shard"))
    large = stored(spread.groupBy("shard").count().where(F.col("count") > shard_rows)
                   .select("shard", F.ceil(2 * F.col("count") / shard_rows).cast("int").alias("parts")))
    whole = spread
    if not large.isEmpty():
        own = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
        pairs = F.transform(F.sequence(F.lit(0), F.col("parts") - 1),
                            lambda i: F.xxhash64("shard", F.least(i, own), F.greatest(i, own)))
        whole = (spread.join(large, "shard", "left")
                 .select("fingerprint", F.explode_outer(F.when(F.col("parts").isNull(), F.array("shard")).otherwise(pairs)).alias("shard")))
    dealt = whole.select("shard", "fingerprint").repartition("shard").sortWithinPartitions("shard", "fingerprint")
    return dealt.mapInArrow(lambda batches: _tree_links(batches, radius), "a bigint, b bigint")


def near_duplicate_groups(docs: DataFrame, doc: str = "doc_id", text: str = "text",
                          shingle_words: int = SHINGLE_WORDS, radius: int = MOST_BITS) -> DataFrame:
    """(doc, fingerprint, component_id) for every row of ``docs``.

    ``component_id`` is the smallest id among all documents reachable over links, the document
    itself included. NULL and empty texts have fingerprint zero and link like any other. Rows
    without an id belong to groups but never name them.
    """
    marked = stored(fingerprints(docs, doc, text, shingle_words))
    first = stored(marked.groupBy("fingerprint").agg(F.min(doc).alias("first")))
    links = stored(fingerprint_links(first.select("fingerprint"), radius))
    labels = connected_components(links, "a", "b").toDF("fingerprint", "component")
    labelled = stored(first.join(labels, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint")))
    names = labelled.groupBy("component").agg(F.min("first").alias("component_id"))
    return (marked.join(labelled.join(names, "component").select("fingerprint", "component_id"), "fingerprint")
            .select(doc, "fingerprint", "component_id"))


def keep_one_per_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = MOST_BITS) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest id.

    Different texts may share an id or have none, so rows are told apart by id, text and the other
    columns, in this order; rows without an id come last. Columns are unchanged.
    """
    others = [F.col(c) for c in docs.columns if c not in ("doc_id", "text")]
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("text"),
                   F.xxhash64(F.to_json(F.struct(*others)) if others else F.lit(0)).alias("others"))
    keyed = docs.select(key.alias("key"), "text", F.struct("*").alias("row"))
    groups = near_duplicate_groups(keyed.select("key", "text"), "key", "text", shingle_words, radius)
    kept = groups.where("key = component_id").select("key").distinct()
    return keyed.select("key", "row").join(kept, "key", "left_semi").dropDuplicates(["key"]).select("row.*")


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its fingerprint in hexadecimal and the group of its near duplicates."""
    groups = near_duplicate_groups(read_documents(spark, folder).select("doc_id", "text"))
    return groups.withColumn("fingerprint", F.translate(F.lpad(F.hex("fingerprint"), 16, "0"), "ABCDEF", "abcdef"))
