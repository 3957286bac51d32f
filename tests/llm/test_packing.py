"""Packing into sequences: whole ids, no gaps, hardly any padding."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import numpy as np

from racelake.llm import packing

FOLDER = os.environ["TOKENIZER_DIR"]
RANKS = os.path.join(FOLDER, packing.RANKS_FILE)


def test_levels_follow_the_sum_of_squares():
    rng = np.random.default_rng(5)
    levels = packing.SumOfSquares(20)
    counts = Counter()
    for size in rng.integers(1, 20, 400).tolist():
        def squares(level: int) -> int:
            after = counts.copy()
            after[level] -= level > 0
            after[level + size] += level + size < 20
            return sum(n * n for n in after.values())

        open_levels = [level for level in range(20 - size + 1) if not level or counts[level]]
        least = min(map(squares, open_levels))
        want = max(level for level in open_levels if squares(level) == least)
        assert levels.choose(size) == want
        levels.move(want, want + size)
        counts[want] -= want > 0
        counts[want + size] += want + size < 20
        assert levels.open == sum(counts.values())


def check(pieces: list, texts: dict, length: int) -> None:
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
    for doc, text in texts.items():
        own = sorted(by_doc[doc], key=lambda p: p.start)
        ids = [int(i) for p in own for i in np.frombuffer(p.ids, "<u4")]
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert [p.start for p in own] == np.cumsum([0] + [p.length for p in own])[:-1].tolist()
        assert {p.doc_tokens for p in own} == {len(ids)}
    for own in by_sequence.values():
        own.sort(key=lambda p: p.offset)
        ends = np.cumsum([p.length for p in own]).tolist()
        assert [p.offset for p in own] == [0] + ends[:-1]
        assert ends[-1] <= length and (ends[-1] == length or ends[-1].bit_count() == 1)


def test_documents_keep_their_ids_and_sequences_need_no_padding(spark):
    rng = np.random.default_rng(6)
    words = ["run", " the", "é", "中文", "\n\n", "  ", "12", "'s", "<|endoftext|>", "!?", "\t", "Straße"]
    texts = {i: "".join(rng.choice(words, rng.integers(0, 60))) for i in range(300)}
    texts |= {1000: None, 1001: "", 1002: "x" * 20_000, 1003: "again and " * 3000}
    table = spark.createDataFrame([(i, t, "x", 0) for i, t in texts.items()], "doc_id long, text string, ids string, start int")
    for parts, length in ((1, 2048), (5, 128)):
        check(packing.pack_documents(table.repartition(parts), RANKS, length).collect(), texts, length)


def test_repeated_rows_rows_without_an_id_and_empty_tables(spark):
    table = spark.createDataFrame([(1, "same text"), (1, "same text"), (None, "no id")], "doc_id long, text string")
    got = packing.pack_documents(table, RANKS).collect()
    assert sum(p.length for p in got) == 2 * 3 + 3 and {p.doc_id for p in got} == {1, None}
    assert packing.pack_documents(table.limit(0), RANKS).count() == 0
