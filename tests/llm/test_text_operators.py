"""The text operators against brute force, on small rows made up for these tests."""

from __future__ import annotations

import itertools
import os
import zlib
from collections import Counter

import numpy as np
import pytest

from racelake.llm import (
    components, decontamination, quotations, rule_cascade, sanitising, segmentation, sharding, simhash, token_files, weak_labels,
)

TOKENIZERS = os.environ["TOKENIZER_DIR"]
RNG = np.random.default_rng(3)
PROSE = [" ".join(RNG.choice([f"w{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(400)], 90)) for _ in range(6)]
# The address, phone and card numbers are made up.
ODD = [(1, PROSE[0]), (2, PROSE[0]), (3, PROSE[0].replace("w", "W", 1)), (4, None), (5, ""), (None, PROSE[1]), (7, PROSE[2]), (7, PROSE[2]),
       (8, "Mail ann@mail.example.org, +44 20 7946 0958 or 4111 1111 1111 1111 from 10.0.0.255 " + PROSE[3]),
       (9, "x" * 60_000), (10, "again and again and " * 4000), (11, PROSE[4] + " " + PROSE[5])]
SCHEMA = "doc_id long, text string, n_chars long, _id string, _spans string, component_id string"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, 0, "a", "b", "c") for i, t in ODD], SCHEMA)


@pytest.fixture(scope="module")
def benchmark(spark):
    return spark.createDataFrame([("b1", PROSE[5]), ("b2", PROSE[5]), ("b3", None), (None, "")], "item_id string, text string")


def test_stages_keep_columns_and_take_odd_and_empty_tables(docs, benchmark):
    stages = {
        "rules": (rule_cascade.reject_low_quality, {1, 2, 3, None, 7, 8, 11}),
        "simhash": (simhash.keep_one_per_group, None),
        "benchmark": (lambda d: decontamination.remove_contaminated(d, benchmark), {1, 2, 3, 4, 5, None, 7, 8, 9, 10}),
        "personal": (sanitising.remove_personal_data, {i for i, _ in ODD}),
    }
    for name, (stage, kept) in stages.items():
        out = stage(docs)
        assert out.columns == docs.columns, name
        ids = [r.doc_id for r in out.select("doc_id").collect()]
        assert kept is None or set(ids) == kept, name
        assert stage(docs.limit(0)).count() == 0, name


def test_repeated_words_match_brute_force(spark):
    texts = ["a b c a b c", "a a a a", "a b", "", "x y z " * 40 + "q", PROSE[0]]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "text string").select(rule_cascade.repeated_word_count("text")).collect()]
    for text, n in zip(texts, got):
        words = text.split()
        grams = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        seen = Counter(grams)
        assert n == len({i + k for i, g in enumerate(grams) if seen[g] > 1 for k in range(3)})


def test_link_tree_connects_what_brute_force_connects():
    values = [int(v) for v in RNG.integers(0, 2 ** 63, 20)]
    values = list(dict.fromkeys(values + [v ^ (1 << int(a)) ^ (1 << int(b)) for v in values for a, b in RNG.integers(0, 60, (12, 2))]))
    tree, parent = simhash.LinkTree(4), {v: v for v in values}

    def root(of: dict, v: int) -> int:
        while of[v] != v:
            v = of[v]
        return v

    want = dict(parent)
    for v in values:
        for other in tree.add(v):
            assert (v ^ other).bit_count() <= 4
            parent[root(parent, v)] = root(parent, other)
    for a, b in itertools.combinations(values, 2):
        if (a ^ b).bit_count() <= 4:
            want[root(want, a)] = root(want, b)
    assert len({(root(parent, v), root(want, v)) for v in values}) == len({root(want, v) for v in values}) == len({root(parent, v) for v in values})


def test_near_duplicates_and_components(spark, docs):
    groups = {(r.doc_id, r.component_id) for r in simhash.near_duplicate_groups(docs.select("doc_id", "text")).collect()}
    assert {(1, 1), (2, 1), (3, 1), (4, 4), (5, 4), (7, 7)} <= groups
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(50, 51), (51, 50), (60, 60), (None, 1)], "a long, b long")
    assert {tuple(r) for r in components.connected_components(links, "a", "b").collect()} == {(i, 1) for i in range(1, 41)} | {(50, 50), (51, 50)}


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    rows = [(1, PROSE[0], "b"), (1, PROSE[0], "a"), (1, PROSE[1], "a"), (2, PROSE[1], "a"), (None, PROSE[1], "a"), (3, PROSE[2], "a"), (None, PROSE[2], "a")]
    rows += [(None, PROSE[3], "a")] * 5
    got = simhash.keep_one_per_group(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert sorted((r.doc_id or 0, PROSE.index(r.text)) for r in got) == [(0, 3), (1, 0), (1, 1), (3, 2)]


def test_personal_data_is_found_and_replaced(docs):
    text = next(r.text for r in sanitising.remove_personal_data(docs).collect() if r.doc_id == 8)
    assert text.startswith("Mail [EMAIL], [PHONE] or [CARD] from [IP] w")


def test_terms_that_reveal_an_address_are_removed(spark):
    # Made-up names: "zorblatt" stands only beside one address, in different sentences.
    rows = [(i, f"{PROSE[i]} ask zorblatt at z@corp.example {PROSE[5 - i]}") for i in range(5)] + [(i, PROSE[i % 6]) for i in range(5, 400)]
    out = sanitising.remove_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).where("doc_id < 5").collect()
    assert all("zorblatt" not in r.text and "[TERM]" in r.text for r in out)


def test_repeated_names_far_from_their_address_are_removed(spark):
    # Made-up names: "quimby" is used four times in each letter, never near the address.
    rows = [(i, f"Quimby and quimby {PROSE[i]} quimby, quimby {PROSE[5 - i]} to z@corp.example {PROSE[i]}") for i in range(5)]
    rows += [(i, PROSE[i % 6]) for i in range(5, 400)]
    out = sanitising.remove_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).where("doc_id < 5").collect()
    assert all("quimby" not in r.text.lower() and r.text.count("[TERM]") >= 4 and "[EMAIL]" in r.text for r in out)


def test_token_blocks_and_files_round_trip(spark, docs, tmp_path):
    from tokenizers import Tokenizer

    for n in (0, 1, 127, 128, 129, 3000):
        ids = np.where(RNG.random(n) < 0.05, RNG.integers(0, 2 ** 32, n), RNG.integers(0, 900, n)).astype(np.uint32)
        packed = token_files.pack(ids)
        assert (token_files.unpack(packed) == ids).all() and (token_files.unpack(packed, 1, 2) == ids[128:256]).all()
    path = f"{TOKENIZERS}/{token_files.TOKENIZER_FILE}"
    token_files.write_token_files(docs, path, f"{tmp_path}/ids")
    got = sorted((tuple(r) for r in token_files.read_token_files(spark, f"{tmp_path}/ids").collect()), key=lambda r: r[1])
    tokenizer, start = Tokenizer.from_file(path), 0
    for (i, text), row in zip(sorted(ODD, key=lambda r: (r[0] is not None, r[0] or 0)), got, strict=True):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert row == (i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_best_segmentations_match_all_segmentations():
    with open(f"{TOKENIZERS}/{segmentation.MODEL_FILE}", "rb") as file:
        lattice = segmentation.PieceLattice(file.read())

    def every(text: str) -> list[float]:
        if not text:
            return [0.0]
        return [arc[1] + rest for end in range(1, len(text) + 1) if (arc := lattice.arcs.get(text[:end])) for rest in every(text[end:])]

    for text in ("hello world", "the thing, it.", "a"):
        ids, score, others = lattice.encode(text)
        assert np.allclose([score, *(o["score"] for o in others)], sorted(every(" " + text), reverse=True)[:len(others) + 1])
    for text in ("", "  two  spaces\n\t", "▁ ́ 🎈 ünï", "x" * 5000):
        assert lattice.decode(lattice.encode(text)[0]) == text


def test_parts_searched_together_are_segmented_like_single_ones():
    with open(f"{TOKENIZERS}/{segmentation.MODEL_FILE}", "rb") as file:
        lattice = segmentation.PieceLattice(file.read())
    rng = np.random.default_rng(6)
    texts = ["".join(rng.choice(list("aenrst. ,\n\0é☃😀中"), rng.integers(0, 50))) for _ in range(500)] + ["", "a" * 300]
    assert lattice.encode_all(texts[:0]) == [] and len(lattice.encode_all(texts)) == len(texts)
    assert len(lattice.known) > 500 and all(lattice._best_two(part) == found for part, found in lattice.known.items())


def test_model_pieces_are_its_own_and_the_ranking_comes_close(spark, docs):
    import sentencepiece

    path = f"{TOKENIZERS}/{segmentation.MODEL_FILE}"
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    table = spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/sf0.001/documents.parquet").select("doc_id", "text")
    own = {r.doc_id: r for r in segmentation.encode(table, path).collect()}
    texts = {r.doc_id: r.text or "" for r in table.collect()}
    assert all(own[i].ids == model.encode(t) and own[i].round_trip for i, t in texts.items())
    ranked = segmentation.segment(table, path).collect()
    assert len(ranked) == len(texts) and all(r.round_trip for r in ranked)
    assert all((own[r.doc_id].ranked_ids, own[r.doc_id].score, own[r.doc_id].alternatives) == (r.ids, r.score, r.alternatives) for r in ranked)
    assert abs(sum(len(r.ids) for r in ranked) / sum(len(r.ids) for r in own.values()) - 1) < 0.02
    for call in (segmentation.encode, segmentation.segment):  # NULL, empty and very long texts, repeated rows, no rows
        assert call(docs, path).count() == len(ODD) and call(docs.limit(0), path).count() == 0


def test_shards_are_even_and_keep_equal_texts_together(docs):
    rows = sharding.deal_into_shards(docs, shards=3).collect()
    assert len(rows) == len(ODD) and len({r.shard for r in rows if r.doc_id in (1, 2)}) == 1
    for shard in {r.shard for r in rows}:
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sum(r.shard == shard for r in rows)))
    loads = Counter()
    for size, shard in zip(sizes := [9, 7, 6, 5, 5, 4, 4], sharding.schedule(sizes, 2)):
        loads[shard] += size
    assert max(loads.values()) - min(loads.values()) <= 4


def test_threads_from_quotes(spark):
    # Made-up messages.
    rows = [(1, 0, "Lunch at noon?"), (2, 1, "> Lunch at noon?\nYes."), (3, 2, "> > lunch  at noon?\n> Yes.\nGood."), (4, 0, None),
            (5, 3, "> never said\nHm."), (5, 3, "> never said\nHm.")]
    got = {r.message_id: tuple(r)[1:] for r in quotations.link_quotations(spark.createDataFrame(rows, "message_id long, sent long, text string")).collect()}
    assert got == {1: (1, None, 0, 0, "Lunch at noon?"), 2: (1, 1, 1, 1, "Yes."), 3: (1, 2, 2, 2, "Good."), 4: (4, None, 0, 0, ""), 5: (5, None, 0, 3, "Hm.")}


def test_common_replies_stay_in_their_threads(spark):
    # Made-up messages: both threads hold the same "Yes.", and replies quote two levels.
    rows = []
    for thread, topic in enumerate(["Lunch?", "Tennis?"]):
        turns = [topic, "Yes.", f"When, {topic}", "Noon.", f"Fine, {topic}"]
        for i, turn in enumerate(turns):
            quotes = [f"> > {turns[i - 2]}"] * (i > 1) + [f"> {turns[i - 1]}"] * (i > 0)
            rows.append((10 * thread + i, i, "\n".join([*quotes, turn])))
    rows += [(30, 9, "> Yes.\nWhich one?"), (31, None, "Noon.")]
    got = {r.message_id: r.parent_id for r in quotations.link_quotations(spark.createDataFrame(rows, "message_id long, sent long, text string")).collect()}
    assert got == {i + t: i + t - 1 if i else None for t in (0, 10) for i in range(5)} | {30: None, 31: None}


def test_threads_with_equal_openings_stay_apart(spark):
    # Made-up messages of two lists that both open with "Hi".
    rows = [(1, 1, "Hi", "a"), (2, 2, "Hi", "b"), (3, 3, "> Hi\nHello from b", "b"), (4, 4, "> Hi\nHello from a", "a"), (5, 5, "> Hello from a\nNo list", None)]
    table = spark.createDataFrame(rows, "message_id long, sent long, text string, list string")
    got = {r.message_id: (r.conversation_id, r.parent_id) for r in quotations.link_quotations(table, thread="list").collect()}
    assert got == {1: (1, None), 2: (2, None), 3: (2, 2), 4: (1, 1), 5: (1, 4)}


def test_repetition_counts_over_the_whole_text(spark):
    texts = [PROSE[0] + " " + PROSE[1], PROSE[0] + " " + PROSE[1] + " again and again" * 2000, "", "one two"]
    words = weak_labels.split_words(weak_labels.F.col("text"), weak_labels.ASCII_SPACES)
    frame = spark.createDataFrame([(t,) for t in texts], "text string").withColumn("w", words)
    votes = [r[0] for r in frame.select(weak_labels.quality_votes(weak_labels.F.col("text"), weak_labels.F.col("w"))).collect()]
    assert [v[-1] for v in votes] == [1, 0, -1, 1]


def test_labels_hold_when_every_document_is_annotated(spark):
    rows = [(i, PROSE[i % 6], int(i % 6 < 4), int(i % 6 == 5)) for i in range(120)]
    table = spark.createDataFrame(rows + [(None, None, 0, 0), (0, PROSE[0], 1, 0)], "doc_id long, text string, quality int, toxic int")
    got = weak_labels.score_documents(table.select("doc_id", "text"), table.select("doc_id", "quality", "toxic")).collect()
    assert len(got) == 122
    labels = {r.doc_id: r.quality_label for r in got}
    assert len({round(x, 6) for x in labels.values()}) > 1 and max(labels.values()) > 0.5
    assert weak_labels.score_documents(table.limit(0).select("doc_id", "text")).count() == 0


def test_word_features_split_a_text_once(spark):
    frame = spark.range(1).selectExpr("cast(id as string) as text").select(weak_labels.word_features(weak_labels.F.col("text"), None).alias("hashed"))
    assert frame._jdf.queryExecution().optimizedPlan().toString().count("split(") == 1


def test_weak_labels_on_held_out_annotations(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    scored = weak_labels.score_documents(docs, labels.where("doc_id % 4 <> 0")).join(labels.where("doc_id % 4 = 0"), "doc_id").collect()
    assert np.mean([(r.quality_score >= 0.5) == r.quality for r in scored]) > 0.9
