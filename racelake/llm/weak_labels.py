"""Quality and toxicity scores from weak labels.

Several cheap heuristics vote on every document or abstain; annotations, where there are any, are one
more voter that knows some documents only. Expectation-maximisation over all votes
estimates how accurate each heuristic is, and from that how likely each document is positive. These
posterior labels train a linear scorer on hashed features, which then judges every document, also those
on which the heuristics abstain.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from racelake.llm.frames import ASCII_SPACES, ascii_lower, let, read_documents, split_words, stored
from racelake.llm.rule_cascade import symbol_count

BUCKETS = 1 << 17
TRAINING_ROWS = 8000
# Common English words of contempt for a person, and adjectives and nouns of contempt for anything.
INSULTS = ["bastard", "clown", "coward", "cretin", "dumbass", "fool", "idiot", "imbecile", "jerk", "loser", "moron", "scum"]
CONTEMPT = ["disgusting", "dumb", "filthy", "garbage", "hate", "pathetic", "shut up", "stupid", "trash", "ugly", "vile", "worthless"]

ENGLISH = ["and", "are", "for", "is", "of", "that", "the", "this", "to", "was", "with"]


def _vote(yes: Column, no: Column) -> Column:
    """1, 0, or -1 for an abstention."""
    return F.when(yes, 1).when(no, 0).otherwise(-1)


def distinct_by_block(words: Column, block: int = 120) -> Column:
    """Distinct words of each block of ``block`` words, summed over the whole text."""
    starts = F.when(F.size(words) > 0, F.sequence(F.lit(1), F.size(words), F.lit(block))).otherwise(F.array().cast("array<int>"))
    return F.aggregate(starts, F.lit(0), lambda acc, at: acc + F.size(F.array_distinct(F.slice(words, at, block))))


def quality_votes(text: Column, words: Column) -> Column:
    n = F.size(words)
    # Counting matches keeps a string for each, so letters are counted as what is left of the text.
    letters, capitals = F.length(F.regexp_replace(text, r"\P{L}++", "")), F.regexp_count(text, F.lit(r"\p{Lu}"))
    plain = F.regexp_count(text, F.lit(r"(?<![^\x20\x09-\x0D])\p{L}++[.,;:!?]?(?![^\x20\x09-\x0D])"))
    ends = F.regexp_count(text, F.lit(r"\p{L}[.!?](?![^\x20\x09-\x0D])"))
    distinct = distinct_by_block(words)
    return F.array(
        _vote(50 * symbol_count(text) < n, 10 * symbol_count(text) > n),
        _vote(5 * capitals < letters, 2 * capitals > letters),
        _vote(10 * plain > 9 * n, 10 * plain < 7 * n),
        _vote((100 * ends > 3 * n) & (3 * ends < n), (100 * ends < n) | (2 * ends > n)),
        _vote(n >= 80, n < 30),
        _vote(2 * distinct > n, 4 * distinct < n))


def toxicity_votes(text: Column, words: Column) -> Column:
    lower = ascii_lower(text)
    # The first letter is looked at before anything else, which rules out most places at once.
    count = lambda terms: F.regexp_count(lower, F.lit(rf"(?=[{''.join(sorted({t[0] for t in terms}))}])\b(?:{'|'.join(terms)})s?\b"))
    people, things = count(INSULTS), count(CONTEMPT)
    english = F.size(F.array_intersect(words, F.array(*map(F.lit, ENGLISH)))) >= 4  # the word lists know no other language
    return F.array(
        _vote(people >= 2, english & (people == 0)), _vote(things >= 2, english & (things == 0)),
        _vote(people + things >= 3, english & (people + things == 0)))


def shape_features(text: Column, words: Column) -> Column:
    """Hashed outlines of the words, such as ``Aa.`` or ``a***``: how a text is set, not what it says."""
    outline = F.regexp_replace(F.regexp_replace(F.regexp_replace(text, r"\p{Lu}++", "A"), r"[\p{L}&&[^A]]++", "a"), "[0-9]++", "0")
    return F.transform(split_words(outline, ASCII_SPACES), lambda w: F.pmod(F.xxhash64(w), F.lit(BUCKETS)).cast("int"))


def word_features(text: Column, words: Column) -> Column:
    """Hashed distinct words in lower case without the marks around them, and their first letters."""
    bare = F.array_distinct(split_words(ascii_lower(text), r"[^\p{L}]+"))
    starts = lambda of, n: F.array_distinct(F.transform(F.filter(of, lambda w: F.length(w) > n), lambda w: F.concat(F.substring(w, 1, n), F.lit("-"))))
    return let(bare, lambda own: F.transform(
        F.concat(own, starts(own, 4), starts(own, 6)), lambda w: F.pmod(F.xxhash64(w), F.lit(BUCKETS)).cast("int")))


def estimate_labels(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> tuple[np.ndarray, np.ndarray]:
    """(posterior of each vote pattern, accuracy of each labeller), by expectation-maximisation.

    ``patterns`` holds 1, 0 or -1 for each labeller. The first guess is the majority of the votes.
    """
    voted = patterns >= 0
    posterior = np.clip((patterns * voted).sum(1) / np.maximum(voted.sum(1), 1), 0.05, 0.95)
    posterior[~voted.any(1)] = 0.5
    for _ in range(rounds):
        positive, negative = posterior * counts, (1 - posterior) * counts
        prior = np.clip(positive.sum() / counts.sum(), 0.01, 0.99)
        right_1 = ((positive[:, None] * (patterns == 1)).sum(0) + 2) / ((positive[:, None] * voted).sum(0) + 3)
        right_0 = ((negative[:, None] * (patterns == 0)).sum(0) + 2) / ((negative[:, None] * voted).sum(0) + 3)
        odds = np.log(prior / (1 - prior)) + np.where(patterns == 1, np.log(right_1 / (1 - right_0)), 0).sum(1) \
            + np.where(patterns == 0, np.log((1 - right_1) / right_0), 0).sum(1)
        posterior = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return posterior, (right_1 * prior + right_0 * (1 - prior))


def train_scorer(features: pa.Array, target: np.ndarray, informed: np.ndarray, steps: int = 150,
                 rare: int = 5) -> tuple[np.ndarray, np.ndarray, float]:
    """(value of each feature, its weight, bias) of a logistic scorer for soft labels.

    A feature's value is the log ratio of its frequency in positive and negative rows, and rows are
    scaled to length one, so long texts count like short ones. Both classes weigh the same. Only
    ``informed`` rows, on which somebody voted, count; features of fewer than ``rare`` rows do not.
    """
    lengths = np.asarray(features.value_lengths())
    flat, row = features.flatten().to_numpy(zero_copy_only=False), np.repeat(np.arange(len(lengths)), lengths)
    pairs, times = np.unique((row * BUCKETS + flat)[informed[row]], return_counts=True)
    row, flat = pairs // BUCKETS, pairs % BUCKETS
    positive, total = np.bincount(flat, target[row], BUCKETS), np.bincount(flat, minlength=BUCKETS)
    sums = (target * informed).sum(), ((1 - target) * informed).sum()
    value = np.where(total >= rare, np.log((positive + 1) / (sums[0] + 2)) - np.log((total - positive + 1) / (sums[1] + 2)), 0)
    used = value[flat] != 0
    row, flat, times = row[used], flat[used], times[used]
    length = np.sqrt(np.bincount(row, times * value[flat] ** 2, len(lengths)) + 1e-9)
    share = times * value[flat] / length[row]
    balance = informed * (target / max(sums[0], 1) + (1 - target) / max(sums[1], 1)) / 2
    weight, bias, speed_w, speed_b = np.zeros(BUCKETS), 0.0, np.full(BUCKETS, 1e-8), 1e-8
    for _ in range(steps):  # AdaGrad over the whole sample
        score = np.bincount(row, weight[flat] * share, len(lengths)) + bias
        error = (1 / (1 + np.exp(-np.clip(score, -30, 30))) - target) * balance
        slope = np.bincount(flat, error[row] * share, BUCKETS) + 1e-5 * weight
        speed_w += slope ** 2
        speed_b += error.sum() ** 2
        weight -= 0.1 * slope / np.sqrt(speed_w)
        bias -= 0.1 * error.sum() / np.sqrt(speed_b)
    return value, weight, float(bias)


def apply_scorer(features: pa.Array, scorer: tuple[np.ndarray, np.ndarray, float]) -> np.ndarray:
    """Scores from 0 to 1."""
    value, weight, bias = scorer
    lengths = np.asarray(features.value_lengths().fill_null(0))
    flat, row = features.flatten().to_numpy(zero_copy_only=False), np.repeat(np.arange(len(lengths)), lengths)
    sums = lambda of: np.bincount(row, of[flat], len(lengths)) if len(flat) else np.zeros(len(lengths))
    return 1 / (1 + np.exp(-np.clip(sums(value * weight) / np.sqrt(sums(value ** 2) + 1e-9) + bias, -30, 30)))


TASKS = {"quality": (quality_votes, shape_features), "toxic": (toxicity_votes, word_features)}


def score_documents(docs: DataFrame, annotations: DataFrame | None = None, doc: str = "doc_id", text: str = "text",
                    training_rows: int = TRAINING_ROWS) -> DataFrame:
    """(doc, quality_label, quality_score, toxic_label, toxic_score, kept) for every row.

    Labels are posteriors of all votes on a document, its annotation included; scores are those of the
    trained scorers. All are from 0 to 1.
    A document is kept if its quality score is at least and its toxicity score below one half.
    ``annotations`` may hold (doc, quality, toxic) with 0 or 1 for some documents. The votes of all
    documents count; only the scorers are fitted on about ``training_rows`` of them. NULL counts as an
    empty text. An empty table gives an empty table.
    """
    source = docs.select(F.col(doc).alias("_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    text_column, words, key = F.col("text"), F.col("w"), F.xxhash64("_id", "text").alias("_key")

    def with_words(rows: DataFrame) -> DataFrame:
        return rows.withColumn("w", split_words(text_column, ASCII_SPACES))

    features = [f(text_column, words).alias(f"{name}_features") for name, (_, f) in TASKS.items()]
    voted = with_words(source).select(key, "_id", *[v(text_column, words).alias(name) for name, (v, _) in TASKS.items()])
    if annotations is not None:
        known = annotations.groupBy(F.col(doc).alias("_id")).agg(*[F.max(name).alias(f"own_{name}") for name in TASKS])
        voted = voted.join(known, "_id", "left")
    own = lambda name: F.coalesce(F.col(f"own_{name}").cast("int"), F.lit(-1)) if annotations is not None else F.lit(-1)
    voted = stored(voted.select("_key", *[F.concat(name, F.array(own(name))).alias(name) for name in TASKS]))
    total = voted.count()
    schema = f"`{doc}` {docs.schema[doc].dataType.simpleString()}, quality_label double, quality_score double, toxic_label double, toxic_score double, kept boolean"
    if not total:
        return docs.sparkSession.createDataFrame([], schema)
    single = voted.dropDuplicates(["_key"])  # repeated rows have equal votes
    chosen = single.sample(fraction=min(1.0, training_rows / total), seed=11)
    # The few chosen rows are found before anything is computed from their texts.
    sampled = stored(source.withColumn("_key", key).join(F.broadcast(chosen), "_key").dropDuplicates(["_key"]))
    sample = with_words(sampled).select(*TASKS, *features).toArrow().combine_chunks()
    scorers, labels = {}, []
    for name in TASKS:
        found = voted.groupBy(name).count().orderBy(name).collect()  # at most 3 ** labellers rows
        patterns = np.array([r[0] for r in found])
        posterior, _ = estimate_labels(patterns, np.array([r[1] for r in found], float))
        known_labels = {tuple(p): float(x) for p, x in zip(patterns.tolist(), posterior)}
        labels.append(docs.sparkSession.createDataFrame([(list(p), x) for p, x in known_labels.items()], f"{name} array<int>, {name}_label double"))
        rows = [tuple(v) for v in sample[name].to_pylist()]
        listed = pa.concat_arrays(sample[f"{name}_features"].chunks)
        scorers[name] = train_scorer(listed, np.array([known_labels[v] for v in rows]), np.array([max(v) >= 0 for v in rows]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [pa.array(apply_scorer(batch.column(2 + at), scorers[name])) for at, name in enumerate(TASKS)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *scores], names=["_key", doc, *(f"{name}_score" for name in TASKS)])

    id_type = docs.schema[doc].dataType.simpleString()
    scored = with_words(source).select(key, "_id", *features).mapInArrow(run, f"_key bigint, `{doc}` {id_type}, quality_score double, toxic_score double")
    for table in labels:
        single = single.join(F.broadcast(table), table.columns[0])
    kept = (F.col("quality_score") >= 0.5) & (F.col("toxic_score") < 0.5)
    return scored.join(single, "_key").select(doc, "quality_label", "quality_score", "toxic_label", "toxic_score", kept.alias("kept"))


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality and toxicity of every document, with the labels table as one of the voters."""
    return score_documents(read_documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet"))
