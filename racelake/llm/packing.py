"""Packs documents into training sequences of 2,048 tokens, by the sum-of-squares rule.

Documents are placed as they come. Of all fill levels that leave room for a piece, it goes to the one that
makes the sum of squared counts of partly filled sequences smallest, which keeps sequences of many
levels open, so that a fitting one is usually there. An array with the number of sequences at each level
decides this; nothing is sorted and no document waits.

A document longer than a sequence fills whole ones first. Few sequences may be open at a time: when
their number is reached, a piece is cut to complete the fullest one. At the end the pieces in open
sequences are laid one behind the other, and what is left is cut into powers of two, which need no padding.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from racelake.llm.frames import read_documents

LENGTH = 2048
OPEN = 64
END_ID = 1
RANKS_FILE = "byte_bpe_50k.tiktoken"
END_OF_TEXT = {"<|endoftext|>": 50256}
# How the vocabulary's own tokenizer parts a text before it looks for tokens.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_PIECE = pa.schema([("doc", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()), ("doc_tokens", pa.int64()),
                    ("sequence_id", pa.int64()), ("offset", pa.int64())])
_PIECE_DDL = "doc bigint, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"


class SumOfSquares:
    """The number of open sequences at each fill level, and the choice of a level for a piece."""

    def __init__(self, length: int):
        self.length, self.open = length, 0
        self.counts = np.zeros(length + 1, np.int64)
        # what the sum of squares changes by when a sequence leaves a level, or reaches it
        self.leave = np.full(length + 1, np.inf)
        self.reach = np.ones(length + 1)
        self.leave[0] = self.reach[length] = 0

    def choose(self, size: int) -> int:
        """The fill level to put a piece of ``size`` tokens on; 0 opens a sequence. Ties: the fullest."""
        change = self.leave[:self.length - size + 1] + self.reach[size:]
        return self.length - size - int(np.argmin(change[::-1]))

    def move(self, old: int, new: int) -> None:
        for level, by in ((old, -1), (new, 1)):
            if 0 < level < self.length:
                n = self.counts[level] = self.counts[level] + by
                self.leave[level], self.reach[level] = 1 - 2 * n if n else np.inf, 2 * n + 1
                self.open += by


class Packer:
    """Deals documents, given as id arrays, to sequences; gives each sequence back once it is full."""

    def __init__(self, length: int = LENGTH, most_open: int = OPEN):
        self.length, self.most_open = length, most_open
        self.levels = SumOfSquares(length)
        self.sequences: dict[int, list[list[tuple]]] = {}  # by fill level, the pieces of each open sequence

    def add(self, doc: int | None, ids: np.ndarray) -> Iterator[list[tuple]]:
        start, total = 0, len(ids)
        while total - start >= self.length:
            yield [(doc, start, ids[start:start + self.length], total)]
            start += self.length
        while start < total:
            size = total - start
            level = self.levels.choose(size)
            if not level and self.levels.open >= self.most_open:  # cut the piece to complete the fullest sequence
                level = max(self.sequences)
                size = min(size, self.length - level)
            pieces = self.sequences[level].pop() if level else []
            if level and not self.sequences[level]:
                del self.sequences[level]
            pieces.append((doc, start, ids[start:start + size], total))
            self.levels.move(level, level + size)
            start += size
            if level + size == self.length:
                yield pieces
            else:
                self.sequences.setdefault(level + size, []).append(pieces)

    def close(self) -> Iterator[list[tuple]]:
        """What is still open, refilled to whole sequences and to ones that are a power of two long."""
        pieces = [p for level in sorted(self.sequences, reverse=True) for sequence in self.sequences[level] for p in sequence]
        left = sum(len(p[2]) for p in pieces)
        self.sequences, self.levels, at = {}, SumOfSquares(self.length), 0
        while left:
            room = size = self.length if left >= self.length else 1 << (left.bit_length() - 1)
            sequence = []
            while room:
                doc, start, ids, total = pieces[at]
                sequence.append((doc, start, ids[:room], total))
                if len(ids) > room:
                    pieces[at] = (doc, start + room, ids[room:], total)
                else:
                    at += 1
                room -= len(sequence[-1][2])
            left -= size
            yield sequence


def read_ranks(path: str) -> dict[bytes, int]:
    """A vocabulary file: a token in base 64 and its rank on each line."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


def pack_documents(docs: DataFrame, ranks_path: str, length: int = LENGTH, doc: str = "doc_id", text: str = "text",
                   end_id: int = END_ID) -> DataFrame:
    """Every document's token ids, in pieces that lie in sequences of at most ``length`` tokens.

    Gives (doc, start, length, ids, doc_tokens, sequence_id, offset) per piece: ``start`` is its place in
    its document, ``offset`` that in its sequence, ``ids`` its ids as unsigned 32-bit integers, lowest byte
    first. ``end_id`` closes each document. NULL counts as an empty text, which is an end id alone. Repeated
    rows are packed each on its own. Each task packs its part of the table; the shorter sequences at its
    end are powers of two long. An empty table gives an empty table.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))  # as large as the vocabulary file

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken
        from pyspark import TaskContext

        encoding = tiktoken.Encoding("documents", pat_str=WORDS, mergeable_ranks=ranks.value, special_tokens=END_OF_TEXT)
        packer, sequence = Packer(length), TaskContext.get().partitionId() << 33
        rows: list[tuple] = []

        def flush() -> pa.RecordBatch:
            columns = list(zip(*rows)) or [[]] * len(_PIECE)
            rows.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _PIECE)], schema=_PIECE)

        def write(sequences: Iterator[list[tuple]]) -> None:
            nonlocal sequence
            for pieces in sequences:
                offset = 0
                for doc_id, start, ids, total in pieces:
                    rows.append((doc_id, start, len(ids), ids.tobytes(), total, sequence, offset))
                    offset += len(ids)
                sequence += 1

        for batch in batches:
            for doc_id, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encoding.encode_to_numpy(content.as_py() or "", allowed_special="all")
                write(packer.add(doc_id, np.append(ids, end_id).astype("<u4")))
                if len(rows) >= 1000:
                    yield flush()
        write(packer.close())
        yield flush()

    return docs.select(F.col(doc).cast("long"), F.col(text)).mapInArrow(run, _PIECE_DDL).withColumnRenamed("doc", doc)


def packed_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Where each piece of every document lies, with a checksum of its ids; ``tokenizers`` is the folder of
    the vocabulary file, by default the one that TOKENIZER_DIR names."""
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], RANKS_FILE)
    return pack_documents(read_documents(spark, folder), path).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
