"""Token ids in compact binary files, as patched frame-of-reference blocks.

Ids are cut into blocks of 128. A block stores its minimum, and what exceeds the minimum in as few bits
as hold nine values in ten. The high bits of the others stand in a list of exceptions. An index of
block starts gives access to any block. One payload holds whole documents, and payloads are the binary
column of Parquet files, so they can be written to any store that Spark writes to.
"""

from __future__ import annotations

import json
import os
import re
import struct
import sys
import unicodedata
import zlib
from collections.abc import Iterator
from functools import cache, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from racelake.llm.frames import read_documents, small_batches
from racelake.session import fresh_folder

BLOCK = 128
FITTING = 0.9
END_ID = 1
PAYLOAD_IDS = 1 << 18
TOKENIZER_FILE = "word_bpe_49k.json"
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_ENDINGS = re.compile("'(?:s|t|re|ve|m|ll|d)")
_HEAD = struct.Struct("<II")
_FILE_SCHEMA = "bucket int, first bigint, n_ids bigint, docs array<bigint>, lengths array<bigint>, payload binary"


def pack(ids: np.ndarray) -> bytes:
    """One payload: counts, then per block the minimum, width and start, the exceptions, the bits."""
    n, blocks = len(ids), -(-len(ids) // BLOCK)
    padded = np.full(blocks * BLOCK, ids[-1] if n else 0, np.uint32)
    padded[:n] = ids
    table = padded.reshape(blocks, BLOCK)
    least = table.min(axis=1) if blocks else np.zeros(0, np.uint32)
    above = table - least[:, None]
    fitting = np.partition(above, int(BLOCK * FITTING), axis=1)[:, int(BLOCK * FITTING)] if blocks else least
    widths = np.ceil(np.log2(fitting.astype(np.float64) + 1)).astype(np.uint8)
    starts = np.concatenate([[0], np.cumsum(widths.astype(np.uint32) * (BLOCK // 8))]).astype(np.uint32)
    high = (above.astype(np.uint64) >> widths[:, None]).astype(np.uint32)
    at = np.flatnonzero(high).astype(np.uint32)
    body = np.zeros(int(starts[-1]), np.uint8)
    for bit in range(int(widths.max(initial=0))):  # bit by bit over all blocks that are wide enough
        wide = np.flatnonzero(widths > bit)
        planes = np.packbits((above[wide] >> np.uint32(bit)).astype(np.uint8) & 1, axis=1)
        body[starts[wide][:, None] + np.arange(bit * 16, bit * 16 + 16)] = planes
    return b"".join([_HEAD.pack(n, len(at)), least.astype("<u4").tobytes(), widths.tobytes(), starts.astype("<u4").tobytes(),
                     at.astype("<u4").tobytes(), high.ravel()[at].astype("<u4").tobytes(), body.tobytes()])


def unpack(payload: bytes, first_block: int = 0, last_block: int | None = None) -> np.ndarray:
    """The ids of a payload, or of its blocks from ``first_block`` up to ``last_block``."""
    n, exceptions = _HEAD.unpack_from(payload)
    blocks, at = -(-n // BLOCK), _HEAD.size

    def take(kind: str, count: int) -> np.ndarray:
        nonlocal at
        out = np.frombuffer(payload, kind, count, at)
        at += out.nbytes
        return out

    least, widths, starts = take("<u4", blocks), take("u1", blocks), take("<u4", blocks + 1)
    places, high, body = take("<u4", exceptions), take("<u4", exceptions), take("u1", len(payload) - at)
    last_block = blocks if last_block is None else min(last_block, blocks)
    least, widths, starts = least[first_block:last_block], widths[first_block:last_block], starts[first_block:last_block]
    table = np.zeros((len(least), BLOCK), np.uint32)
    for bit in range(int(widths.max(initial=0))):
        wide = np.flatnonzero(widths > bit)
        planes = np.unpackbits(body[starts[wide][:, None] + np.arange(bit * 16, bit * 16 + 16)], axis=1)
        table[wide] |= planes.astype(np.uint32) << np.uint32(bit)
    own = (places >= first_block * BLOCK) & (places < last_block * BLOCK)
    inside = places[own] - first_block * BLOCK
    table.ravel()[inside] |= high[own] << widths[inside // BLOCK].astype(np.uint32)
    return (table + least[:, None]).ravel()[:n - first_block * BLOCK]


def _byte_alphabet() -> dict[str, int]:
    """The characters that stand for bytes in byte-level vocabularies: printable Latin-1 characters for
    themselves, the other bytes in order from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in plain]
    return {chr(byte): byte for byte in plain} | {chr(0x100 + i): byte for i, byte in enumerate(others)}


@cache
def _kinds() -> np.ndarray:
    """Of every code point: 1 for white space, 2 for letters, 3 for digits and other numbers, 0 for the rest."""
    import regex

    every, kinds = "".join(map(chr, range(sys.maxunicode + 1))), np.zeros(sys.maxunicode + 1, np.uint8)
    for kind, pattern in enumerate((r"\s+", r"\p{L}+", r"\p{N}+"), 1):
        for run in regex.finditer(pattern, every):
            kinds[run.start():run.end()] = kind
    return kinds


def mark_words(text: str, mark: str) -> str:
    """All matches of ``WORDS`` in ``text``, each followed by ``mark``; far faster than matching one by one."""
    codes = np.frombuffer(text.encode("utf-32-le"), "<u4")
    kinds = _kinds()[codes]
    starts = np.ones(len(codes) + 1, bool)
    starts[1:-1] = (kinds[1:] != kinds[:-1]) | (kinds[1:] == 3)
    if "'" in text:
        for ending in _ENDINGS.finditer(text):
            at = ending.start()
            if not at or kinds[at - 1]:  # among other marks an apostrophe is one of them
                starts[at + 1:ending.end()] = False
                starts[ending.end()] = True
    kept = np.flatnonzero(kinds != 1)
    word = np.cumsum(starts[kept])
    out = np.full(len(kept) + (word[-1] if len(kept) else 0), ord(mark), "<u4")
    out[np.arange(len(kept)) + word - 1] = codes[kept]
    return out.tobytes().decode("utf-32-le")


class TextEncoder:
    """Encodes texts with a tokenizer file, several times as fast as the tokenizer does by itself.

    The file describes merges of bytes within words, whose last byte carries an end mark. With the mark as a
    byte of its own, which joins the last byte first, that is plain merging of bytes by rank, for which there
    is a faster encoder. Texts that it may read differently go to the tokenizer: those with special
    tokens, with the byte used as the mark, or with characters that are newer than Python's tables. So do
    all texts if the file describes anything else.
    """

    _MARK = "\x01"
    _PROBES = ("a b", "The end. Of", "x\ny  z", "don't STOP", "1 23", "é Ée ß", "中文, ok", "")

    def __init__(self, tokenizer: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer)
        try:
            self._read(json.loads(tokenizer))
            self.fast = all(self._by_rank(p).tolist() == self._ids(p) for p in self._PROBES)
        except (KeyError, IndexError, TypeError, ValueError):  # another kind of tokenizer
            self.fast = False

    def _read(self, described: dict) -> None:
        import tiktoken

        model, alphabet = described["model"], _byte_alphabet()
        special = {token["content"] for token in described["added_tokens"]}
        suffix, mark = model["end_of_word_suffix"], self._MARK.encode()
        merges = {}
        for token, number in model["vocab"].items():
            if token not in special:
                body = token.removesuffix(suffix)
                merges[bytes(map(alphabet.__getitem__, body)) + (mark if body != token else b"")] = number
        # bytes first, then pairs of a byte and the mark, then the merges in their own order
        order = sorted(merges, key=lambda t: (len(t) > 1, len(t) != 2 or not t.endswith(mark), merges[t]))
        self.ids = np.array([merges[t] for t in order], "<u4")
        if described["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"] != WORDS:
            raise ValueError("words are cut in another way")
        self.encoding = tiktoken.Encoding("words", pat_str=f"[^{self._MARK}]+{self._MARK}", special_tokens={},
                                          mergeable_ranks={token: rank for rank, token in enumerate(order)})

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _by_rank(self, text: str) -> np.ndarray:
        # The tokenizer lowers character by character, so a sigma at a word's end is like any other.
        marked = mark_words(unicodedata.normalize("NFC", text).replace("Σ", "σ").lower(), self._MARK)
        return self.ids[self.encoding.encode_to_numpy(marked)] if marked else np.zeros(0, "<u4")

    def encode(self, text: str) -> np.ndarray:
        known = text.isascii() or all(unicodedata.category(c) != "Cn" for c in set(text))
        if self.fast and known and self._MARK not in text and "<|" not in text:
            return self._by_rank(text)
        return np.array(self._ids(text), "<u4")


@lru_cache(1)
def _encoder(tokenizer: str) -> TextEncoder:
    """One encoder in a Python worker, so that it serves many tasks and is not built beside an older one."""
    return TextEncoder(tokenizer)


def _payloads(batches: Iterator[pa.RecordBatch], kind: str) -> Iterator[pa.RecordBatch]:
    """Packs documents, whose ids are of that kind, sorted by bucket and id; a payload ends with a document."""
    bucket, first, docs, parts, held = None, 0, [], [], 0

    def flush() -> Iterator[pa.RecordBatch]:
        nonlocal first, docs, parts, held
        if docs:
            ids = np.concatenate(parts, dtype=np.uint32)
            row = {"bucket": bucket, "first": first, "n_ids": len(ids), "docs": docs, "lengths": list(map(len, parts)), "payload": pack(ids)}
            yield pa.RecordBatch.from_pylist([row], pa.schema([
                ("bucket", pa.int32()), ("first", pa.int64()), ("n_ids", pa.int64()), ("docs", pa.list_(pa.int64())),
                ("lengths", pa.list_(pa.int64())), ("payload", pa.binary())]))
            first += len(ids)
            docs, parts, held = [], [], 0

    for batch in batches:
        own, named = batch.column(0).to_pylist(), batch.column(1).to_pylist()
        for row, ids in enumerate(batch.column(2)):  # one by one, so that a batch is not held twice
            if own[row] != bucket or held >= PAYLOAD_IDS:
                yield from flush()
                if own[row] != bucket:
                    bucket, first = own[row], 0
            docs.append(named[row])
            parts.append(np.frombuffer(ids.as_py(), kind))
            held += len(parts[-1])
    yield from flush()


def write_token_files(docs: DataFrame, tokenizer_path: str, target: str, doc: str = "doc_id", text: str = "text",
                      end_id: int = END_ID) -> None:
    """Encodes every text, adds ``end_id`` and writes the ids to ``target`` in ascending id order.

    Ids are integers; rows without one come first, and rows with equal ids follow one another. NULL
    counts as an empty text, which leaves the end id alone.
    """
    from tokenizers import Tokenizer

    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer = file.read()
    # Two bytes hold the ids of most vocabularies, which halves what is shuffled and held at once.
    kind = "<u2" if max(end_id, *Tokenizer.from_str(tokenizer).get_vocab().values()) < 1 << 16 else "<u4"
    source = docs.select(F.col(doc).cast("long").alias("doc"), F.col(text).alias("text"))
    count = max(1, source.rdd.getNumPartitions())  # grows with the data, as do the bounds
    bounds = np.array(sorted(set(source.approxQuantile("doc", [i / count for i in range(1, count)], 0.1 / count))) if count > 1 else [])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use every core
        encoder = _encoder(tokenizer)
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                coded = [encoder.encode(t or "") for t in batch.column(1).to_pylist()]
                buckets = [0 if d is None else 1 + int(np.searchsorted(bounds, d)) for d in batch.column(0).to_pylist()]
                yield pa.RecordBatch.from_arrays([
                    pa.array(buckets, pa.int32()), batch.column(0),
                    pa.array([np.append(ids, end_id).astype(kind).tobytes() for ids in coded], pa.binary())], names=["bucket", "doc", "ids"])

    coded = source.mapInArrow(encode, "bucket int, doc bigint, ids binary")
    # Each range of ids has a partition of its own; dealt by hash, several of them would meet in one task.
    dealt = coded.repartitionById(count, "bucket").sortWithinPartitions("bucket", "doc", "ids")
    with small_batches(docs.sparkSession):
        dealt.mapInArrow(lambda batches: _payloads(batches, kind), _FILE_SCHEMA).write.parquet(target)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document in the files at ``path``.

    ``start`` counts the ids of all documents before it; the checksum covers the ids as unsigned
    32-bit integers, lowest byte first.
    """
    files = spark.read.parquet(path)
    # one row per range of ids, so this window is over as many rows as there were partitions
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (files.groupBy("bucket").agg(F.sum("n_ids").alias("n"))
               .select("bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset")))
    placed = files.join(F.broadcast(offsets), "bucket").select((F.col("first") + F.col("offset")).alias("first"), "docs", "lengths", "payload")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                first, docs, lengths, payload = (batch.column(i)[row].as_py() for i in range(4))
                raw = memoryview(unpack(payload).astype("<u4").tobytes())
                ends = np.cumsum(lengths)
                starts = ends - lengths
                sums = [zlib.crc32(raw[4 * a:4 * b]) for a, b in zip(starts.tolist(), ends.tolist())]
                yield pa.RecordBatch.from_arrays([pa.array(docs, pa.int64()), pa.array(starts + first), pa.array(lengths, pa.int64()),
                                                  pa.array(sums, pa.int64())], names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return placed.mapInArrow(run, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def token_file_contents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Writes all documents to token files and reports what the files hold; ``tokenizers`` is the
    folder of the tokenizer file, by default the one that TOKENIZER_DIR names."""
    target = fresh_folder(spark, "token-files")
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    write_token_files(read_documents(spark, folder), path, target)
    return read_token_files(spark, target)
