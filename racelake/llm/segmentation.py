"""SentencePiece encoding: the model's own pieces, the N best segmentations by probability, and decoding.

A forward Viterbi pass gives the best score from the start of a text to every position. Those scores
are exact heuristics for a backward A* search over the piece lattice, which therefore yields
segmentations in order of score and visits hardly more than they need. Characters that the model lacks
are written as bytes, so decoding gives back the text.

A model made by merging pairs keeps the order of its merges in place of probabilities. Earlier merges
were more frequent, so a piece gets the probability that the Zipf-Mandelbrot law gives to its rank.
"""

from __future__ import annotations

import os
import re
from bisect import bisect
from collections.abc import Iterator
from heapq import heappop, heappush, nsmallest
from itertools import chain
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from racelake.llm.frames import read_documents

MODEL_FILE = "piece_bpe_32k.model"
BEST = 3
RANK_SHIFT = 30  # of the Zipf-Mandelbrot law; with it the best segmentations are about as long as the model's own
MOST_KNOWN_PARTS = 400_000
LONGEST_TOGETHER = 40  # characters; the few longer parts are searched one by one
_RANKING = "score double, alternatives array<struct<score:double,changes:array<struct<position:int,removed:int,ids:array<int>>>>>"
_ARROW = pa.list_(pa.struct([("score", pa.float64()), ("changes", pa.list_(pa.struct(
    [("position", pa.int32()), ("removed", pa.int32()), ("ids", pa.list_(pa.int32()))])))]))


_NO_CHARACTER = (1 << 21) - 1
_NEVER = -1e8  # the model never merges into pieces below this score


class PieceLattice:
    """The pieces of a SentencePiece model, with a space for the model's own space mark."""

    def __init__(self, model: bytes, best: int = BEST):
        import sentencepiece

        sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.best = best
        self.arcs: dict[str, tuple[int, float] | None] = {}  # None: only the start of a piece
        self.surface: list[bytes] = []
        self.byte_ids = {}
        for i in range(sp.get_piece_size()):
            piece = sp.id_to_piece(i)
            if sp.is_byte(i):
                self.byte_ids[int(piece[3:5], 16)] = i
                self.surface.append(bytes([int(piece[3:5], 16)]))
            elif sp.is_control(i) or sp.is_unknown(i) or sp.is_unused(i):
                self.surface.append(b"")
            else:
                piece = piece.replace("▁", " ")
                if sp.get_score(i) > _NEVER or len(piece) == 1:
                    self.arcs[piece] = (i, sp.get_score(i))
                self.surface.append(piece.encode())
        if len(self.byte_ids) < 256:
            raise ValueError("the model has no pieces for single bytes, so it cannot encode every text")
        pieces = list(self.arcs)
        scores = {i: s for i, s in self.arcs.values()}
        if all(s <= 0 and s == int(s) for s in scores.values()):  # ranks of merges, not probabilities
            most = log(log(1 + len(scores) / RANK_SHIFT))
            self.arcs = {p: (i, -log(RANK_SHIFT + min(-s, len(scores))) - most) for p, (i, s) in self.arcs.items()}
        self.byte_score = min(s for _, s in self.arcs.values()) - 10
        for piece in pieces:
            for end in range(1, len(piece)):
                self.arcs.setdefault(piece[:end], None)
        self._number_starts()
        # Where no piece crosses a border, both sides can be segmented on their own: before a space
        # that follows another character, around a line break, and between a letter and a mark.
        if any(re.search(r"[^ ] |\n", p) for p in pieces):
            self.parts = re.compile(r"(?s).+")
        else:
            marks = "".join(c for c in ".,;:!?|" if not any(re.search(rf"[^\W\d_]{re.escape(c)}", p) for p in pieces))
            inner = rf"[^ \n]*?[^\W\d_](?=[{marks}])|[^ \n]+" if marks else r"[^ \n]+"
            self.parts = re.compile(rf"\n| *(?:{inner})| +")
        self.known: dict[str, tuple[tuple[int, ...], float, float]] = {}

    def _number_starts(self) -> None:
        """Numbers every start of a piece, for walks along many texts at once.

        ``steps`` holds, in order, the number of a start and the character that follows it. The place of such a
        step plus one is the number of the longer start; zero is the empty one.
        """
        layers: dict[int, list[str]] = {}
        for start in self.arcs:
            layers.setdefault(len(start), []).append(start)
        number, steps, names = {"": 0}, [], []
        for size in sorted(layers):  # steps from lower numbers come first, so the numbers follow the order of the steps
            for start in sorted(layers[size], key=lambda s: (number[s[:-1]], s[-1])):
                steps.append((number[start[:-1]] << 21) | ord(start[-1]))
                names.append(start)
                number[start] = len(names)
        self.steps = np.array(steps, np.int64)
        self.piece_of = np.array([-1, *(arc[0] if (arc := self.arcs[name]) else -1 for name in names)], np.int32)
        self.scores = np.zeros(len(self.surface))
        for arc in filter(None, self.arcs.values()):
            self.scores[arc[0]] = arc[1]

    def segmentations(self, text: str, best: int) -> list[tuple[float, tuple[int, ...]]]:
        """The ``best`` highest-scoring segmentations, in order of score."""
        n, arcs = len(text), self.arcs
        forward = [float("-inf")] * (n + 1)
        forward[0] = 0.0
        ending: list[list] = [[] for _ in range(n + 1)]
        for start in range(n):
            base, end, single = forward[start], start + 1, False
            while end <= n and (piece := text[start:end]) in arcs:
                if arc := arcs[piece]:
                    single = single or end == start + 1
                    ending[end].append((start, arc[1], (arc[0],)))
                    if base + arc[1] > forward[end]:
                        forward[end] = base + arc[1]
                end += 1
            if not single:
                raw = text[start].encode()
                score = self.byte_score * len(raw)
                ending[start + 1].append((start, score, tuple(self.byte_ids[b] for b in raw)))
                forward[start + 1] = max(forward[start + 1], base + score)
        found, tie = [], 0
        open_paths = [(-forward[n], 0, n, 0.0, None)]
        while open_paths and len(found) < best:
            _, _, at, behind, path = heappop(open_paths)
            if not at:
                ids: list[int] = []
                while path:
                    ids += path[0]
                    path = path[1]
                found.append((behind, tuple(ids)))
                continue
            for start, score, ids_ in ending[at]:
                tie -= 1  # among equal scores the deepest path goes first
                heappush(open_paths, (-(forward[start] + behind + score), tie, start, behind + score, (ids_, path)))
        return found

    def _best_two(self, text: str) -> tuple[tuple[int, ...], float, float]:
        """The best segmentation, its score, and what the second best loses: the forward pass alone."""
        n, arcs, low = len(text), self.arcs, float("-inf")
        first, second = [0.0] + [low] * n, [low] * (n + 1)
        back: list[tuple] = [()] * (n + 1)
        for start in range(n):
            one, two, end, single = first[start], second[start], start + 1, False
            while end <= n and (piece := text[start:end]) in arcs:
                if arc := arcs[piece]:
                    single = single or end == start + 1
                    score = one + arc[1]
                    if score > first[end]:
                        second[end] = max(first[end], two + arc[1])
                        first[end], back[end] = score, (start, (arc[0],))
                    elif score > second[end]:
                        second[end] = score
                end += 1
            if not single:
                raw, end = text[start].encode(), start + 1
                score = one + self.byte_score * len(raw)
                if score > first[end]:
                    second[end] = max(first[end], two + self.byte_score * len(raw))
                    first[end], back[end] = score, (start, tuple(self.byte_ids[b] for b in raw))
                elif score > second[end]:
                    second[end] = score
        path, at = [], n
        while at:
            at, ids = back[at]
            path.append(ids)
        return tuple(chain.from_iterable(reversed(path))), first[n], first[n] - second[n]

    def _learn(self, parts: set[str]) -> None:
        """Remembers, for each part, the best segmentation, its score, and what the second best loses."""
        fresh = sorted(parts, key=len)
        short = bisect(fresh, LONGEST_TOGETHER, key=len)
        for at in range(0, short, 20_000):
            self._best_two_of_each(fresh[at:min(at + 20_000, short)])
        for part in fresh[short:]:
            self.known[part] = self._best_two(part)

    def _pieces_at(self, codes: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each length from 1 on, the places in ``codes`` where a piece of that length starts, and its id."""
        places, node, found = np.arange(len(codes)), np.zeros(len(codes), np.int64), []
        while len(places):
            keys = (node << 21) | codes[places + len(found)]
            at = np.minimum(np.searchsorted(self.steps, keys), len(self.steps) - 1)
            on = self.steps[at] == keys
            places, node = places[on], at[on] + 1
            whole = self.piece_of[node] >= 0
            found.append((places[whole], self.piece_of[node[whole]]))
            inside = places + len(found) < len(codes)
            places, node = places[inside], node[inside]
        return found

    def _best_two_of_each(self, parts: list[str]) -> None:
        """Learns many parts, given in order of length, as ``_best_two`` does one: all go on to their next character at once."""
        sizes = np.array(list(map(len, parts)))
        starts = np.cumsum(sizes + 1) - sizes - 1  # a character that no piece holds ends each part
        codes = np.frombuffer(("\0".join(parts) + "\0").encode("utf-32-le"), "<u4").astype(np.int64)
        codes[starts + sizes] = _NO_CHARACTER
        arcs = self._pieces_at(codes)
        piece = np.full((len(arcs), len(codes)), -1, np.int32)  # by length and start
        for row, (places, ids) in zip(piece, arcs):
            row[places] = ids
        bytes_of = np.select([codes < 0x80, codes < 0x800, codes < 0x10000], [1, 2, 3], 4)
        first, second = np.full(len(codes), -np.inf), np.full(len(codes), -np.inf)
        first[starts] = 0.0
        length = np.zeros(len(codes), np.int32)  # of the last piece on the best way to a place
        for end in range(1, sizes[-1] + 1):
            here = starts[np.searchsorted(sizes, end):] + end
            best, next_best, last = np.full(len(here), -np.inf), np.full(len(here), -np.inf), np.ones(len(here), np.int32)
            for size in range(min(end, len(arcs)), 0, -1):  # among equal scores the longest last piece wins
                own = piece[size - 1, here - size]
                usable = np.flatnonzero((own >= 0) | (size == 1))
                if not len(usable):
                    continue
                start, own = here[usable] - size, own[usable]
                gain = np.where(own >= 0, self.scores[own], self.byte_score * bytes_of[start])
                score, old = first[start] + gain, best[usable]
                better = score > old
                next_best[usable] = np.where(better, np.maximum(old, second[start] + gain), np.maximum(next_best[usable], score))
                best[usable] = np.where(better, score, old)
                last[usable[better]] = size
            first[here], second[here], length[here] = best, next_best, last
        ends = starts + sizes
        total, loss = first[ends].tolist(), (first[ends] - second[ends]).tolist()
        # Back from the ends: mark where the pieces of the best ways start.
        chosen, at, begin = np.zeros(len(codes), bool), ends, starts
        picked = np.full(len(codes), -1, np.int32)
        while len(at):
            size = length[at]
            at = at - size
            chosen[at], picked[at] = True, piece[size - 1, at]
            on = at > begin
            at, begin = at[on], begin[on]
        where = np.flatnonzero(chosen)
        ids, borders = picked[where].tolist(), np.searchsorted(where, np.append(starts, len(codes))).tolist()
        for part, low, high, score, lost in zip(parts, borders, borders[1:], total, loss):
            own = tuple(ids[low:high])
            if -1 in own:  # characters that the model lacks
                own = tuple(chain.from_iterable([
                    (i,) if i >= 0 else [self.byte_ids[b] for b in chr(codes[w]).encode()] for i, w in zip(own, where[low:high].tolist())]))
            self.known[part] = own, score, lost

    def encode(self, text: str) -> tuple[list[int], float, list[dict]]:
        """Piece ids and score of the best segmentation, and the next best ones as changes to it."""
        return self.encode_all([text])[0]

    def encode_all(self, texts: list[str]) -> list[tuple[list[int], float, list[dict]]]:
        """``encode`` for each text; many together take less time."""
        if len(self.known) >= MOST_KNOWN_PARTS:
            self.known.clear()
        named = [self.parts.findall(" " + text) for text in texts]
        self._learn({name for names in named for name in names if name not in self.known})
        return [self._rank(names) for names in named]

    def _rank(self, names: list[str]) -> tuple[list[int], float, list[dict]]:
        """The best segmentations of a text from those of its parts.

        The second best to the N-th best change only the N - 1 parts that lose least by a change, so only
        these are searched for more than their best.
        """
        parts = list(map(self.known.__getitem__, names))
        pieces, scores, losses = zip(*parts)
        ids, total = list(chain.from_iterable(pieces)), sum(scores)
        combined: list[tuple[float, tuple]] = [(0.0, ())]
        for at in sorted(sorted(range(len(parts)), key=losses.__getitem__)[:self.best - 1]):
            others = [(parts[at][1] - score, other) for score, other in self.segmentations(names[at], self.best) if other != parts[at][0]]
            combined = nsmallest(self.best, combined + [
                (loss + extra, (*changed, (at, other))) for loss, changed in combined for extra, other in others])
        place = {at: sum(map(len, pieces[:at])) for at in {at for _, changed in combined for at, _ in changed}}
        return ids, total, [{"score": total - loss, "changes": [
            {"position": place[at], "removed": len(pieces[at]), "ids": other} for at, other in changed]}
            for loss, changed in combined[1:]]

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.surface.__getitem__, ids)).decode()[1:]


_loaded: dict[int, PieceLattice] = {}


def _lattice(model: bytes, best: int) -> PieceLattice:
    """One lattice for each model in a Python worker, so its memory of words serves many tasks."""
    key = hash((model, best))
    if key not in _loaded:
        _loaded.clear()
        _loaded[key] = PieceLattice(model, best)
    return _loaded[key]


def _ranking(rows: list[tuple[list[int], float, list[dict]]]) -> list[pa.Array]:
    """Ids and score of the best segmentations, and the alternatives, as columns."""
    return [pa.array([r[i] for r in rows], kind) for i, kind in enumerate((pa.list_(pa.int32()), pa.float64(), _ARROW))]


def segment(docs: DataFrame, model_path: str, best: int = BEST, doc: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc, ids, score, alternatives, round_trip) for every row of ``docs``.

    ``ids`` is the best segmentation of the whole text and ``alternatives`` holds the next ones, as
    pieces of ``ids`` to replace. Equal scores come in a fixed order. NULL counts as an empty text,
    which is one space piece. ``round_trip`` tells whether decoding ``ids`` gives the text again.
    """
    with open(model_path, "rb") as file:
        model = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = _lattice(model, best)
        for whole in batches:
            for at in range(0, whole.num_rows, 256):
                batch = whole.slice(at, 256)
                texts = [t or "" for t in batch.column(1).to_pylist()]
                rows = lattice.encode_all(texts)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0), *_ranking(rows), pa.array([lattice.decode(r[0]) == t for r, t in zip(rows, texts)])],
                    names=[doc, "ids", "score", "alternatives", "round_trip"])

    source = docs.select(doc, text)
    return source.mapInArrow(run, f"`{doc}` {source.schema[doc].dataType.simpleString()}, ids array<int>, {_RANKING}, round_trip boolean")


def encode(docs: DataFrame, model_path: str, best: int = BEST, doc: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc, ids, round_trip, ranked_ids, score, alternatives) for every row of ``docs``.

    ``ids`` are the pieces that the model itself chooses. The other columns rank the ``best`` segmentations, as
    ``segment`` does, so that training can draw other ways to cut a text: ``ranked_ids`` is the most probable
    one and ``alternatives`` holds the next ones as changes to it. NULL counts as an empty text, for which the
    model has no pieces. ``round_trip`` tells whether decoding ``ids`` gives the text again, which a model
    that changes characters may prevent.
    """
    with open(model_path, "rb") as file:
        model = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import sentencepiece

        processor, lattice = sentencepiece.SentencePieceProcessor(model_proto=model), _lattice(model, best)
        for whole in batches:
            for at in range(0, whole.num_rows, 256):
                batch = whole.slice(at, 256)
                texts = [t or "" for t in batch.column(1).to_pylist()]
                ids = [processor.encode(t) for t in texts]
                yield pa.RecordBatch.from_arrays([
                    batch.column(0), pa.array(ids, pa.list_(pa.int32())), pa.array([processor.decode(i) == t for i, t in zip(ids, texts)]),
                    *_ranking(lattice.encode_all(texts))], names=[doc, "ids", "round_trip", "ranked_ids", "score", "alternatives"])

    source = docs.select(doc, text)
    return source.mapInArrow(run, f"`{doc}` {source.schema[doc].dataType.simpleString()}, ids array<int>, round_trip boolean, ranked_ids array<int>, {_RANKING}")


def segmented_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Every document in pieces, with the next best segmentations; ``tokenizers`` is the folder of
    the model file, by default the one that TOKENIZER_DIR names."""
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], MODEL_FILE)
    return segment(read_documents(spark, folder), path).withColumn("n_pieces", F.size("ids").cast("long"))
