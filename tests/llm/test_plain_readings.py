"""The queries over documents against plain readings of their rules, on rows made up for these tests."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

from racelake.llm import decontamination, rule_cascade, sanitising, segmentation, sharding, simhash

RNG = np.random.default_rng(11)
WORDS = ["the", "Race", "über", "run", "a1", "don't", "x", "finish.", "#7", "ÄB", "12", "and", "λόγος", "(km)", "*", "—"]
SPACES = [" ", " ", " ", "  ", "\n", "\n\n", "\t", " ", "\x0b"]
# Made-up addresses and numbers, some of them malformed.
PERSONAL = ["ann@mail.example", "a.b+c@x-y.example.org.", "me@host", "10.0.0.255", "1.2.3.4.5", "300.1.1.1", "4111 1111 1111 1111", "4111-1111-1111-1112",
            "+44 20 7946 0958", "+1 (555) 010-9999", "+12", "@@", "5500005555555559", "+46 8 123 456 78 9"]


def words_of(n: int, words: list[str] = WORDS) -> str:
    return "".join(str(w) + str(s) for w, s in zip(RNG.choice(words, n), RNG.choice(SPACES, n)))


def make_rows() -> list[tuple[int, str | None]]:
    texts = [words_of(int(n)) for n in RNG.integers(0, 220, 150)] + [words_of(60, WORDS + PERSONAL) for _ in range(80)]
    texts += [None, "", " \n ", "one two", "one two", "a b c " * 900, words_of(30_000), "line one\nline one\n\n\nline two\nline one"]
    unique = [" ".join(f"u{RNG.integers(1 << 30)}" for _ in range(400)) for _ in range(6)]
    texts += unique + unique[:3] + [unique[3] + " end", "start " + unique[4]]
    benchmark = BENCHMARK[0][1].split()
    texts += [" ".join(benchmark[a:b]) + " " + words_of(n) for a, b, n in ((0, 13, 0), (0, 12, 3), (3, 20, 200), (3, 20, 600), (0, 30, 5))] + ["it says Tiny Item here"]
    return list(enumerate(texts, start=3))


BENCHMARK = [("b10", " ".join(f"q{i}" for i in range(30))), ("b9", " ".join(f"Q{i}," for i in range(5, 40))), ("s", "tiny item"), ("n", None), ("e", "")]
ROWS = make_rows()


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("texts"))
    docs = [(i, text, "en", "src", len(text or "")) for i, text in ROWS]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").repartition(3).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(BENCHMARK, "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_contamination(spark, folder):
    split = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = defaultdict(set)
    for item, text in BENCHMARK:
        words = split.findall(lower(text))
        for i in range(max(1, len(words) - 12) if words else 0):
            windows[tuple(words[i:i + 13])].add(item)
    got = {r.doc_id: r for r in decontamination.contaminated_documents(spark, folder).collect()}
    assert len(got) == len(ROWS) and sum(r.contaminated for r in got.values()) >= 3
    for doc, text in ROWS:
        words, hit, items = split.findall(lower(text)), set(), set()
        for length in {len(w) for w in windows}:
            for i in range(len(words) - length + 1):
                if found := windows.get(tuple(words[i:i + length])):
                    hit |= set(range(i, i + length))
                    items |= found
        want = (len(words), len(hit), len(items), hashlib.sha256(",".join(sorted(items)).encode()).hexdigest(), bool(hit) and 20 * len(hit) >= len(words))
        r = got[doc]
        assert (r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) == want, text


def test_fingerprints_and_groups(spark, folder):
    prints = {}
    for doc, text in ROWS:
        words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
        shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
        prints[doc] = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    group = {doc: doc for doc in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            least = min(group[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 4)
            changed |= least < group[a]
            group[a] = min(least, group[a])
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.simhash_groups(spark, folder).collect()}
    assert got == {doc: (f"{prints[doc]:016x}", group[doc]) for doc in prints}
    assert sum(group[doc] != doc for doc in prints) >= 6


def test_shards(spark, folder):
    rows = {r.doc_id: r for r in sharding.balanced_shards(spark, folder).collect()}
    texts, slots = defaultdict(set), defaultdict(list)
    for doc, text in ROWS:
        data, r = (text or "").encode(), rows[doc]
        assert (r["size"], r.text_crc32) == (len(data) + 16, zlib.crc32(data)) and 0 <= r.shard < 40
        texts[text or ""].add(r.shard)
        slots[r.shard].append(r.slot)
    assert len(rows) == len(ROWS) and all(len(shards) == 1 for shards in texts.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_quality_measures(spark, folder):
    space = re.compile(r"[^\x20\x09-\x0D]+")
    got = {r.doc_id: r for r in rule_cascade.quality_measures(spark, folder).collect()}
    assert len(got) == len(ROWS)
    for doc, text in ROWS:
        text = text or ""
        words, lines = space.findall(text), [line for line in text.split("\n") if space.search(line)]
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        seen = Counter(windows)
        repeated = len({i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(3)})
        failed = len(words) < 50 or 100 * repeated > 50 * len(words)
        r = got[doc]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), repeated, failed), text[:200]
        assert r.kept == (r.failed_rule is None) and not (failed and r.kept)
    again = {r.doc_id: r.failed_rule for r in rule_cascade.quality_measures(spark, folder).collect()}
    assert again == {doc: r.failed_rule for doc, r in got.items()}


def luhn(digits: str) -> bool:
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


KINDS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(part) <= 255 for part in m.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(re.sub("[^0-9]", "", m)) <= 19 and luhn(re.sub("[^0-9]", "", m))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(re.sub("[^0-9]", "", m)) <= 15),
}


def test_personal_data(spark, folder):
    got = {r.doc_id: r for r in sanitising.personal_data_report(spark, folder).collect()}
    assert len(got) == len(ROWS)
    for doc, text in ROWS:
        spans = [(m.start(), k, kind, m.end()) for k, (kind, (pattern, valid)) in enumerate(KINDS.items())
                 for m in re.finditer(pattern, text or "") if valid(m[0])]
        listed = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in sorted(spans))
        counts, r = Counter(kind for _, _, kind, _ in spans), got[doc]
        assert [r[f"n_{kind}"] for kind in KINDS] == [counts[kind] for kind in KINDS], text
        assert r.base_sha256 == hashlib.sha256(listed.encode()).hexdigest() and set(filter(None, listed.split(","))) <= set(r.spans.split(","))


def test_whole_chain_from_documents_to_pieces(spark, tmp_path):
    import corpus_pipeline
    import sentencepiece

    prose = [" ".join(RNG.choice([f"{a}{b}en" for a in "bdfgklmnprst" for b in "aeiouy"], 90)) for _ in range(5)]
    passage = " ".join(f"question{i}" for i in range(40))
    rows = [(1, prose[0]), (2, prose[0]), (3, "Too short."), (4, f"{prose[1]} {passage}"), (5, f"Mail ann@mail.example now. {prose[2]}"), (6, None), (7, prose[3])]
    docs = [(i, text, "en", "src", len(text or "")) for i, text in rows]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([("b", passage)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    got = {r.doc_id: r.ids for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], segmentation.MODEL_FILE))
    want = {1: prose[0], 5: f"Mail [EMAIL] now. {prose[2]}", 7: prose[3]}
    assert {i: list(ids) for i, ids in got.items()} == {i: model.encode(text) for i, text in want.items()}
