"""Hard negatives for training embeddings: rows of another label that score almost as high as a positive.

Inner products are searched as LEMP does. Rows are put into buckets of like length. The longest rows come
first; once an anchor has enough hits, its worst one sets a threshold. A bucket whose rows are too short
to reach it is passed over. For the others, each of the anchor's focus coordinates, its largest ones,
bounds where that coordinate of a unit row may lie; the bucket's sorted coordinate lists give the rows
inside, and only rows that are inside for every focus coordinate are multiplied out, in whole numbers.

Rows are cut by length into cells of bounded size, anchors into sections, and each pair of a cell and a section
is one group of a cogroup. Every group returns its own best, and the best of these are the result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from racelake.llm.frames import stored
from racelake.operators.keys import ordered_ids

CELL_ROWS = (1024, 32_768)  # fewest and most rows in a cell, and most anchors in a section
BUCKET = 1024
FOCUS = 3
WORTHWHILE = 0.25  # multiply out a whole bucket if the focus coordinates are likely to leave more of it than this
POSITIVES, NEGATIVES = 5, 10
LOWEST, HIGHEST = 30, 90  # scores of negatives, in hundredths of the positive's


def _matrix(vectors: pd.Series) -> np.ndarray:
    """Rows of whole numbers; shorter ones are filled up with zeros."""
    width = max(map(len, vectors), default=0)
    out = np.zeros((len(vectors), width), np.int64)
    for row, vector in zip(out, vectors):
        row[:len(vector)] = vector
    return out


def _same_width(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    width = max(a.shape[1], b.shape[1])
    return tuple(np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (a, b))


class LengthBucket:
    """Rows of like length, with the sorted list of every coordinate of their unit vectors."""

    def __init__(self, rows: np.ndarray, lengths: np.ndarray):
        self.rows, self.longest = rows, float(lengths.max())
        # products of whole numbers are exact in doubles, which multiply faster, up to 2**53
        self.fast = rows.astype(np.float64)
        self.reach = int(np.abs(rows).sum(axis=1).max())
        unit = self.fast / np.maximum(lengths, 1e-300)[:, None]
        self.order = np.argsort(unit, axis=0)
        self.lists = np.take_along_axis(unit, self.order, axis=0)

    def scores(self, anchors: np.ndarray, among: np.ndarray | slice = slice(None)) -> np.ndarray:
        if self.reach * int(np.abs(anchors).max(initial=0)) < 1 << 53:
            return (anchors.astype(np.float64) @ self.fast[among].T).astype(np.int64)
        return anchors @ self.rows[among].T

    def candidates(self, anchors: np.ndarray, lengths: np.ndarray, least: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray | slice]]:
        """(anchors, rows) that may reach the anchors' ``least`` scores; anchors without a candidate are left out."""
        most = lengths * self.longest
        cosine = np.divide(least, most, out=np.full(len(least), np.inf), where=most > 0)
        every = least <= 0  # then any angle will do
        angle = np.arccos(np.clip(cosine, -1, 1))
        unit = anchors / np.maximum(lengths, 1e-300)[:, None]
        focus = np.argsort(-np.abs(unit), axis=1)[:, :FOCUS]
        whole = []
        for at in np.flatnonzero(every | (cosine <= 1 + 1e-9)):
            if every[at]:
                whole.append(at)
                continue
            own = np.arccos(np.clip(unit[at, focus[at]], -1, 1))
            low, high = np.cos(np.minimum(own + angle[at], np.pi)) - 1e-9, np.cos(np.maximum(own - angle[at], 0)) + 1e-9
            ranges = [(np.searchsorted(self.lists[:, f], a), np.searchsorted(self.lists[:, f], b, "right"), f) for f, a, b in zip(focus[at], low, high)]
            ranges.sort(key=lambda r: r[1] - r[0])
            if np.prod([(last - first) / len(self.rows) for first, last, _ in ranges]) > WORTHWHILE:
                whole.append(at)
                continue
            inside = None
            for first, last, f in ranges:
                rows = self.order[first:last, f]
                inside = rows if inside is None else np.intersect1d(inside, rows, assume_unique=True)
            if len(inside):
                yield np.array([at]), inside
        if whole:
            yield np.array(whole), slice(None)


def _best(scores: np.ndarray, ids: np.ndarray, count: int) -> np.ndarray:
    """Places of the ``count`` highest scores, ties by the smaller id."""
    if len(scores) > 4 * count:
        least = np.partition(scores, len(scores) - count)[len(scores) - count]
        near = np.flatnonzero(scores >= least)
        return near[np.lexsort((ids[near], -scores[near]))[:count]]
    return np.lexsort((ids, -scores))[:count]


def _search(rows: pd.DataFrame, anchors: pd.DataFrame, count: int, same_label: bool) -> pd.DataFrame:
    """Within one cell: per anchor and target, the ``count`` best rows between the target's bounds.

    An anchor has ``targets``, each an id and the lowest and highest score that count for it.
    """
    names = ["anchor_id", "target", "row_id", "score"]
    if rows.empty or anchors.empty:
        return pd.DataFrame(columns=names)
    rows = rows.sort_values(["length", "id"], ascending=[False, True])
    vectors, questions = _same_width(_matrix(rows["vector"]), _matrix(anchors["vector"]))
    ids, labels, lengths = rows["id"].to_numpy(), rows["label"].to_numpy(), rows["length"].to_numpy()
    own_ids, own_labels, own_lengths = anchors["id"].to_numpy(), anchors["label"].to_numpy(), anchors["length"].to_numpy()
    targets = [[(t["id"], t["low"], t["high"]) for t in ts] for ts in anchors["targets"]]
    best = {(a, t[0]): (np.zeros(0, np.int64), np.zeros(0, np.int64)) for a, ts in enumerate(targets) for t in ts}
    least = np.array([min(t[1] for t in ts) for ts in targets], np.int64)
    for at in range(0, len(rows), BUCKET):
        part = slice(at, at + BUCKET)
        bucket = LengthBucket(vectors[part], lengths[part])
        for asked, among in bucket.candidates(questions, own_lengths, least):
            scores, near_ids, near_labels = bucket.scores(questions[asked], among), ids[part][among], labels[part][among]
            for a, line in zip(asked, scores):
                fits = ((near_labels == own_labels[a]) == same_label) & (near_ids != own_ids[a]) & (line >= least[a])
                line, line_ids = line[fits], near_ids[fits]
                if not len(line):
                    continue
                floor = []
                for target, low, high in targets[a]:
                    inside = (line >= low) & (line <= high)
                    known = best[a, target]
                    value, row = np.concatenate([known[0], line[inside]]), np.concatenate([known[1], line_ids[inside]])
                    chosen = _best(value, row, count)
                    best[a, target] = value[chosen], row[chosen]
                    floor.append(max(low, value[chosen[-1]]) if len(chosen) == count else low)
                least[a] = min(floor)
    found = [(own_ids[a], target, row, value) for (a, target), (values, hits) in best.items() for value, row in zip(values, hits)]
    return pd.DataFrame(found, columns=names)


def _ranked(found: DataFrame, count: int) -> DataFrame:
    order = Window.partitionBy("anchor_id", "target").orderBy(F.desc("score"), F.asc("row_id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def hard_negatives(rows: DataFrame, is_anchor: Callable[[Column], Column], positives: int = POSITIVES, negatives: int = NEGATIVES,
                   lowest: int = LOWEST, highest: int = HIGHEST) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) over ``rows``: id, label, vector.

    Vectors hold whole numbers, whose products must fit 64 bits; shorter vectors count as filled up with
    zeros. ``is_anchor`` picks the anchors by id. An anchor's positives are the rows of its label that score
    highest with it; negatives are the highest-scoring rows of other labels at ``lowest`` to ``highest`` per cent
    of the positive's score. Equal scores go by the smaller id. Rows with a NULL anywhere take no part; of
    rows with one id only the least (label, vector) counts. An empty table gives an empty table.
    """
    spark = rows.sparkSession
    known = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & ~F.exists("vector", F.isnull))
    single = known.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.label", "row.vector")
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x))
    placed = stored(ordered_ids(single.withColumn("length", length), [F.desc("length"), F.asc("id")], "place", "vectors-by-length"))
    count, chosen = placed.agg(F.count(F.lit(1)), F.count_if(is_anchor(F.col("id")))).first()
    size = min(max(CELL_ROWS[0], count // (4 * spark.sparkContext.defaultParallelism)), CELL_ROWS[1])
    cells, sections = -(-count // size), -(-chosen // CELL_ROWS[1])

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(max(n, 1) - 1)))

    in_cells = placed.select("id", "label", "vector", "length", F.floor((F.col("place") - 1) / size).cast("int").alias("cell"), every(sections).alias("section"))
    anchors = placed.where(is_anchor(F.col("id"))).select("id", "label", "vector", "length")
    section = F.pmod(F.xxhash64("id"), F.lit(max(sections, 1))).cast("int").alias("section")

    def search(asked: DataFrame, most: int, same_label: bool) -> DataFrame:
        def run(own_rows: pd.DataFrame, own_anchors: pd.DataFrame) -> pd.DataFrame:
            return _search(own_rows, own_anchors, most, same_label)

        renewed = [F.col(c).alias(c) for c in ("id", "label", "vector", "length", "targets")]  # both sides come from one table
        by_cell = asked.select(*renewed, section, every(cells).alias("cell")).groupBy("cell", "section")
        found = in_cells.groupBy("cell", "section").cogroup(by_cell).applyInPandas(run, "anchor_id bigint, target bigint, row_id bigint, score bigint")
        return stored(_ranked(found, most))

    def target(id_: Column, low: Column, high: Column) -> Column:
        return F.struct(id_.cast("long").alias("id"), low.cast("long").alias("low"), high.cast("long").alias("high"))

    any_score = F.array(target(F.lit(0), F.lit(-(1 << 63) + 1), F.lit((1 << 63) - 1)))
    best = search(anchors.withColumn("targets", any_score), positives, True)
    score = F.col("score").cast("decimal(20,0)")
    wanted = best.where("score >= 0").groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(target(
        F.col("row_id"), F.ceil(score * lowest / 100), F.floor(score * highest / 100))).alias("targets"))
    hard = search(anchors.join(wanted, "id"), negatives, False)
    return hard.join(best.select("anchor_id", F.col("row_id").alias("target"), F.col("score").alias("positive_score")), ["anchor_id", "target"]).select(
        "anchor_id", F.col("target").alias("positive_id"), "rank", F.col("row_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))


def embedding_negatives(embeddings: DataFrame) -> DataFrame:
    """Hard negatives for every hundredth row of ``embeddings`` (vec_id, embedding, label).

    Components count in 256ths, rounded down. Rows with a component that is not a number take no part.
    """
    finite = ~F.exists("embedding", lambda x: F.isnull(x) | F.isnan(x) | (F.abs(x) == float("inf")))
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    rows = embeddings.where(finite).select(F.col("vec_id").alias("id"), F.col("label").cast("int").alias("label"), vector.alias("vector"))
    return hard_negatives(rows, lambda id_: id_ % 100 == 0)
