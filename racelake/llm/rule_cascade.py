"""Quality rules that run as a short-circuit cascade, the most rejections per second first.

Each rule is a Boolean column. A sample of the documents shows how long each rule takes and how
many documents it rejects; the rules then run in the order of rejections per unit of cost. A
document leaves at the first rule it fails, so costly rules see only what cheap ones let through.
The order changes the time, never the verdict.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from racelake.llm.frames import let, read_documents, space_words, stored

SYMBOLS = "#*$%&|<>"


@dataclass(frozen=True)
class Rule:
    """``fails`` is true for documents to reject; NULL counts as passed."""

    name: str
    fails: Column


def symbol_count(text: Column) -> Column:
    return F.length(F.regexp_replace(text, f"[^{SYMBOLS}]+", ""))


def duplicate_line_count(text: Column) -> Column:
    """Lines that hold a word and equal an earlier line of the text."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return let(lines, lambda kept: F.size(kept) - F.size(F.array_distinct(kept)))


def word_count(text: Column) -> Column:
    return F.size(space_words(text))


def word_length_sum(text: Column) -> Column:
    return F.length(F.array_join(space_words(text), ""))


def repeated_word_count(text: Column, window: int = 3) -> Column:
    """Words inside a window of ``window`` words that the text holds at least twice."""
    return let(space_words(text), lambda words: _repeated(words, window))


def word_measures(text: Column, window: int = 3) -> Column:
    """(n_words, word_chars, n_repeat_words) from one split of the text."""
    return let(space_words(text), lambda words: F.struct(
        F.size(words).alias("n_words"), F.length(F.array_join(words, "")).alias("word_chars"),
        _repeated(words, window).alias("n_repeat_words")))


def _repeated(words: Column, window: int) -> Column:
    # A sort key holds upper bits of a window's hash above the window's place. Sorting plain numbers
    # brings equal windows together in n log n; comparing the words themselves then decides.
    most = (1 << 26) - 1
    place, high = F.lit(most).cast("long"), F.lit((1 << 63) - 1 - most)
    keys = F.transform(words, lambda word, i: F.xxhash64(word, *[F.get(words, i + k) for k in range(1, window)])
                       .bitwiseAND(high).bitwiseOR(i))

    def twins(near: Column) -> Column:
        cut = lambda key: F.slice(words, key.bitwiseAND(place).cast("int") + 1, window)
        same = lambda x, k: F.coalesce(cut(x) == cut(F.get(near, k)), F.lit(False))
        return F.sort_array(F.transform(
            F.filter(near, lambda x, k: same(x, k + 1) | same(x, k - 1) | same(x, k + 2) | same(x, k - 2)),
            lambda x: x.bitwiseAND(place).cast("int")))

    def starts(ordered: Column) -> Column:
        near = F.filter(ordered, lambda x, k: (F.get(ordered, k + 1) <= x.bitwiseOR(place))
                        | (F.get(ordered, k - 1) >= x.bitwiseAND(high)))
        return let(near, twins)

    covered = F.aggregate(
        let(F.sort_array(F.slice(keys, 1, F.size(words) - window + 1)), starts),
        F.struct(F.lit(-window).alias("last"), F.lit(0).alias("total")),
        lambda acc, i: F.struct(i.alias("last"), (acc["total"] + F.least(F.lit(window), i - acc["last"])).alias("total")),
        lambda acc: acc["total"])
    return F.when(F.size(words) >= window, covered).otherwise(0)


def standard_rules(text: Column, n_words: Column | None = None, word_chars: Column | None = None) -> list[Rule]:
    """The rules for running prose in any language that puts spaces between words.

    The number of words and of their characters can be given where they are known already.
    """
    n = word_count(text) if n_words is None else n_words
    chars = word_length_sum(text) if word_chars is None else word_chars
    letters = F.length(text) - F.regexp_count(text, F.lit(r"\P{L}"))
    capitals = F.length(F.regexp_replace(text, r"\P{Lu}++", ""))
    mean_length = chars / F.nullif(n, F.lit(0))
    return [
        Rule("too_short", n < 50),
        Rule("repeated_words", let(word_measures(text), lambda c: 100 * c["n_repeat_words"] > 50 * c["n_words"])),
        Rule("symbols", 10 * symbol_count(text) > n),
        Rule("duplicate_lines", 2 * duplicate_line_count(text) > F.size(F.split(text, "\n"))),
        Rule("word_length", ~mean_length.between(2, 16)),
        Rule("capitals", 2 * capitals > letters),
        Rule("few_letters", 2 * letters < chars),
    ]


def order_rules(df: DataFrame, rules: list[Rule], sample_rows: int = 500) -> list[Rule]:
    """``rules`` by rejections per second, measured on about ``sample_rows`` random rows.

    Each rule is timed on the stored sample, after one run of all of them that also counts the
    rejections. An empty table leaves the order as given.
    """
    total = df.count()
    if not total:
        return list(rules)
    sample = stored(df.sample(fraction=min(1.0, sample_rows / total), seed=7))

    def run(*columns: Column) -> tuple[float, list]:
        began = time.perf_counter()
        row = sample.agg(*[F.count_if(c) for c in columns]).first()
        return time.perf_counter() - began, list(row)

    _, rejected = run(*[r.fails for r in rules])
    cost = [run(r.fails)[0] for r in rules]
    ranked = sorted(range(len(rules)), key=lambda i: (-rejected[i] / cost[i], cost[i]))
    return [rules[i] for i in ranked]


def first_failed(rules: list[Rule]) -> Column:
    """Name of the first rule that fails, NULL when all pass; later rules are not evaluated."""
    chain = F.when(rules[0].fails, rules[0].name)
    for rule in rules[1:]:
        chain = chain.when(rule.fails, rule.name)
    return chain


def reject_low_quality(docs: DataFrame, text: str = "text", sample_rows: int = 500) -> DataFrame:
    """The rows of ``docs`` that pass every standard rule, with their columns unchanged.

    A NULL or empty text has no words and is rejected as too short. Repeated rows are judged
    alike. Extra columns pass through, whatever their names.
    """
    rules = order_rules(docs.select(text), standard_rules(F.coalesce(F.col(text), F.lit(""))), sample_rows)
    for rule in rules:  # Spark tests the conditions of a filter in this order and stops at the first that fails
        docs = docs.where(~F.coalesce(rule.fails, F.lit(False)))
    return docs


def quality_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether the rules keep it.

    The counts are wanted for every document, so only the rules beyond the two basic ones
    (length and repeated words) profit from the cascade here.
    """
    text = F.col("text")
    docs = read_documents(spark, folder).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    counts = {"n_words": F.col("words.n_words"), "word_chars": F.col("words.word_chars"), "n_symbols": symbol_count(text),
              "n_dup_lines": duplicate_line_count(text), "n_repeat_words": F.col("words.n_repeat_words")}
    further = lambda *known: [r for r in standard_rules(text, *known) if r.name not in ("too_short", "repeated_words")]
    order = [r.name for r in order_rules(docs.select("text"), further())]
    rules = further(F.col("n_words"), F.col("word_chars"))
    # The cascade runs in the measured order. Rejected documents are then asked again in the fixed order of the rules,
    # so that the reported rule does not depend on how long the rules took.
    rejected = first_failed(sorted(rules, key=lambda r: order.index(r.name))).isNotNull()
    measured = (docs.withColumn("words", word_measures(text))
                .select("doc_id", *[c.cast("long").alias(name) for name, c in counts.items()], "text"))
    failed = F.expr("n_words < 50 OR 100 * n_repeat_words > 50 * n_words")
    return (measured.withColumn("base_failed", failed)
            .withColumn("failed_rule", F.when(F.col("base_failed"), "basic").when(rejected, first_failed(rules)))
            .withColumn("kept", F.col("failed_rule").isNull())
            .select("doc_id", *counts, "base_failed", "kept", "failed_rule"))
