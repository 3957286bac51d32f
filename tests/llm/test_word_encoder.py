"""The fast encoder of words gives the tokenizer's own ids for any text."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
import regex

from racelake.llm.frames import small_batches
from racelake.llm.token_files import TOKENIZER_FILE, WORDS, TextEncoder, mark_words, read_token_files, write_token_files

PARTS = ["Σ", "ς", "İ", "ß", "é", "é", "中", "ａ", "ﬁ", "'S", "'ll", "1", "½", " ", "\n", " ", "‍", "🎈", ".", "<|endoftext|>", "<|", "don't",
         "THE", "\x00", "\x01", "\x02", "ǅ", "ͅ", "Ⅷ", "՘", "Ᲊ", "running", "ofthe"]


def test_ids_are_those_of_the_tokenizer():
    from tokenizers import Tokenizer

    with open(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        text = file.read()
    encoder, tokenizer = TextEncoder(text), Tokenizer.from_str(text)
    assert encoder.fast
    rng = np.random.default_rng(4)
    texts = ["".join(rng.choice(PARTS, rng.integers(0, 15))) for _ in range(5000)] + ["", "x" * 50_000, "a b " * 20_000]
    texts += [f"a{chr(c)}b {chr(c)}" for c in range(0x3000) if c != 1]
    different = [t for t in texts if encoder.encode(t).tolist() != tokenizer.encode(t, add_special_tokens=False).ids]
    assert not different, ascii(different[:3])
    # a tokenizer of another kind encodes by itself
    other = open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8").read()
    plain = TextEncoder(other)
    assert not plain.fast and plain.encode("Hello there").tolist() == Tokenizer.from_str(other).encode("Hello there").ids


def test_marked_words_are_those_of_the_pattern():
    rng = np.random.default_rng(5)
    parts = ["'s", "'", "t", "'re", "'l", "ll", " ", ".", "1", "²", "é", "\n", "中", "\x1c", "\xa0"]
    for text in ["", " ", *("".join(rng.choice(parts, rng.integers(1, 15))) for _ in range(5000))]:
        assert mark_words(text, "\x01") == "".join(word + "\x01" for word in regex.findall(WORDS, text)), ascii(text)


def test_end_ids_beyond_two_bytes_are_kept(spark, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    write_token_files(spark.createDataFrame([(1, ""), (2, None)], "doc_id long, text string"), path, f"{tmp_path}/ids", end_id=1 << 16)
    want = zlib.crc32(np.array([1 << 16], "<u4").tobytes())
    assert {(r.n_tokens, r.ids_crc32) for r in read_token_files(spark, f"{tmp_path}/ids").collect()} == {(1, want)}


def test_token_files_are_written_range_by_range_in_small_batches(spark, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    docs = spark.range(3200).selectExpr("id AS doc_id", "repeat('word ', 20) AS text").repartition(16)
    write_token_files(docs, path, f"{tmp_path}/ids")
    files = spark.read.parquet(f"{tmp_path}/ids").selectExpr("input_file_name() AS file", "bucket", "n_ids")
    held = files.groupBy("file").agg({"bucket": "count", "n_ids": "sum"}).collect()
    assert len(held) == 16 and max(r["count(bucket)"] for r in held) == 1 and sum(r["sum(n_ids)"] for r in held) == 3200 * 21

    long = spark.range(400).selectExpr("id", "repeat('x', 50000) AS text").coalesce(1)
    count_rows = lambda batches: (pa.RecordBatch.from_pydict({"n": [b.num_rows]}) for b in batches)
    before = spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")
    with small_batches(spark):
        sizes = [r.n for r in long.mapInArrow(count_rows, "n long").collect()]
    assert sum(sizes) == 400 and max(sizes) < 60 and spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch") == before
