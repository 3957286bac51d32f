"""Finds benchmark passages in training documents, so that evaluation stays honest.

Benchmark texts are cut into windows of consecutive words. The hashes of those windows, a small
table, are broadcast; every window of every document is looked up there. Each hit is then verified
word by word in its document before it counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from racelake.llm.frames import ascii_lower, broadcast_if_small, let, read_documents, split_words, stored

WINDOW_WORDS = 13
# Everything in ASCII but digits and letters separates words; all other characters belong to words.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
MOST_BROADCAST_WINDOWS = 2_000_000


def normalised_words(text: Column) -> Column:
    return split_words(ascii_lower(text), SEPARATORS)


def _window_hashes(hashes: Column, length: int) -> Column:
    """For each word the hash of the ``length`` words from there on, or of those that are left."""
    return F.transform(hashes, lambda _, i: F.xxhash64(F.slice(hashes, i + 1, length)))


def benchmark_windows(benchmark: DataFrame, item: str = "item_id", text: str = "text") -> DataFrame:
    """(hash, words, window, items): each distinct window with the sorted ids of its items.

    An item of fewer words than a window is one window; an item without words has none.
    """
    listed = benchmark.select(F.col(item).cast("string").alias("item"), normalised_words(F.col(text)).alias("w"))
    length = F.least(F.size("w"), F.lit(WINDOW_WORDS))
    starts = F.when(length > 0, F.sequence(F.lit(1), F.size("w") - length + 1))
    windows = listed.select("item", "w", length.alias("words"), F.explode_outer(starts).alias("at")).where("at IS NOT NULL")
    cut = windows.select("item", "words", F.slice("w", F.col("at"), F.col("words")).alias("cut"))
    return (cut.select("item", "words", F.array_join("cut", " ").alias("window"),
                       F.xxhash64(F.transform("cut", lambda w: F.xxhash64(w))).alias("hash"))
            .groupBy("hash", "words", "window").agg(F.collect_set("item").alias("items")))


def contamination(docs: DataFrame, benchmark: DataFrame, doc: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with n_words, n_hit, n_items, items_sha256 and contaminated.

    A word is hit if it lies inside any verified window. A document is contaminated if at least
    one word in twenty is hit. NULL texts have no words. Documents that share an id are judged
    each by its own text. An empty benchmark hits nothing. ``docs`` must not have these columns
    already.
    """
    windows = stored(benchmark_windows(benchmark))
    count = windows.count()
    lengths = [r[0] for r in windows.select("words").distinct().collect()]  # 13 values at most

    hashes = F.transform(normalised_words(F.col(text)), lambda w: F.xxhash64(w))
    # One array of plain numbers: the windows of the first length, then as many of the next. A lookup by
    # one number is the fastest join there is.
    looked_up = let(hashes, lambda h: F.struct(F.size(h).alias("n"), F.concat(*[_window_hashes(h, n) for n in lengths or [1]]).alias("hashes")))
    # the outer form, since the other would add a filter that computes the whole array a second time
    spread = docs.select(F.col(doc).alias("_id"), looked_up.alias("x")).select("_id", "x.n", F.posexplode_outer("x.hashes").alias("at", "hash"))
    found = (spread.join(broadcast_if_small(windows, count, MOST_BROADCAST_WINDOWS), "hash")
             .select("_id", F.expr("at % n").alias("start"), "words", "window", "items")
             .groupBy("_id").agg(F.collect_set(F.struct("start", "words", "window", "items")).alias("_found")))

    def verified(words: Column) -> Column:
        same = lambda x: F.array_join(F.slice(words, x["start"] + 1, x["words"]), " ") == x["window"]
        return F.sort_array(F.filter("_found", same))

    hits = F.when(F.col("_found").isNotNull(), let(normalised_words(F.col(text)), verified))
    joined = docs.join(stored(found), docs[doc].eqNullSafe(F.col("_id")), "left").withColumn("_hits", hits)
    covered = F.aggregate(
        "_hits", F.struct(F.lit(0).alias("end"), F.lit(0).alias("total")),
        lambda acc, x: F.struct(
            F.greatest(acc["end"], x["start"] + x["words"]).alias("end"),
            (acc["total"] + F.greatest(F.lit(0), x["start"] + x["words"] - F.greatest(acc["end"], x["start"]))).alias("total")),
        lambda acc: acc["total"])
    items = F.coalesce(F.array_sort(F.array_distinct(F.flatten(F.transform("_hits", lambda x: x["items"])))),
                       F.array().cast("array<string>"))
    return (joined
            .withColumn("n_words", F.size(normalised_words(F.col(text))).cast("long"))
            .withColumn("n_hit", F.coalesce(covered, F.lit(0)).cast("long"))
            .withColumn("_items", items)
            .withColumn("n_items", F.size("_items").cast("long"))
            .withColumn("items_sha256", F.sha2(F.array_join("_items", ","), 256))
            .withColumn("contaminated", F.expr("n_hit > 0 AND 20 * n_hit >= n_words"))
            .select(*[docs[c] for c in docs.columns], "n_words", "n_hit", "n_items", "items_sha256", "contaminated"))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold too much of the benchmark; other rows and all
    columns stay as they are."""
    renamed = docs.select(F.col("doc_id").alias("_doc"), F.col("text").alias("_text"), F.struct("*").alias("_row"))
    judged = contamination(renamed, benchmark, doc="_doc", text="_text")
    return judged.where("NOT contaminated").select("_row.*")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the number of its words that lie in benchmark passages."""
    docs = read_documents(spark, folder).select("doc_id", "text")
    return contamination(docs, spark.read.parquet(f"{folder}/benchmark.parquet")).drop("text")
