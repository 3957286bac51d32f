"""Finds and removes personal data: identifiers by pattern, and terms that give them away.

E-mail addresses, network addresses, card numbers and phone numbers are the protected entities. A term
that shares its documents with an entity again and again, and is hardly in any other, reveals it even
after the entity is gone. For entity c and term t, the disclosure is PMI(c, t) / IC(c): the share of the information in c
that t gives away, 1 if t is in no document without c. Counts are of documents, over whole texts
and the whole corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from racelake.llm.frames import ascii_lower, broadcast_if_small, let, read_documents, stored

KINDS = ["email", "ip", "card", "phone", "term"]
# Possessive runs never give characters back, so a long run of letters or digits takes linear time.
# A match starts where a run starts or where the last match ended.
_EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
_CARD = r"[0-9](?:[\x20-]?[0-9])++"
_PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_TERM = r"\p{L}{3,}+"
_SPAN = "struct<start:int,kind:int,end:int,value:string>"
_AROUND = 1000
MOST_BROADCAST_ROWS = 1_000_000


def _matches(text: Column, pattern: Column, kind: int) -> Column:
    """Spans of the leftmost matches that do not overlap, in characters from 0, end exclusive."""
    def placed(pieces: Column) -> Column:
        found = F.regexp_extract_all(text, pattern, F.lit(0))
        gaps = F.zip_with(F.slice(pieces, 1, F.size(pieces) - 1), found, lambda gap, value: F.struct(
            F.length(gap).alias("gap"), value.alias("value")))
        end = lambda acc, x: acc["end"] + x["gap"] + F.length(x["value"])
        return F.aggregate(
            gaps, F.struct(F.lit(0).alias("end"), F.array().cast(f"array<{_SPAN}>").alias("spans")),
            lambda acc, x: F.struct(end(acc, x).alias("end"), F.concat(acc["spans"], F.array(F.struct(
                (acc["end"] + x["gap"]).alias("start"), F.lit(kind).alias("kind"), end(acc, x).alias("end"),
                x["value"].alias("value")))).alias("spans")),
            lambda acc: acc["spans"])

    return let(F.split(text, pattern), lambda pieces: F.when(F.size(pieces) > 1, placed(pieces))
               .otherwise(F.array().cast(f"array<{_SPAN}>")))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def identifier_spans(text: Column) -> Column:
    """Array of (start, kind, end, value) for all identifiers, by start and then kind."""
    valid_card = lambda x: let(_digits(x["value"]), lambda d: F.length(d).between(12, 19) & F.call_function("luhn_check", d))
    return F.sort_array(F.concat(
        _matches(text, F.lit(_EMAIL), 0),
        F.filter(_matches(text, F.lit(_IP), 1), lambda x: x["value"].rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$")),
        F.filter(_matches(text, F.lit(_CARD), 2), valid_card),
        F.filter(_matches(text, F.lit(_PHONE), 3), lambda x: F.length(_digits(x["value"])).between(9, 15))))


def _entity(span: Column) -> Column:
    """One form for all spellings of an identifier."""
    return F.concat(span["kind"].cast("string"), F.lit(":"),
                    F.when(span["kind"] == 0, ascii_lower(span["value"])).otherwise(_digits(span["value"])))


def _terms(text: Column) -> Column:
    return F.regexp_extract_all(ascii_lower(text), F.lit(_TERM), F.lit(0))


def disclosing_terms(found: DataFrame, corpus: DataFrame, threshold: float = 0.9, contexts: int = 3,
                     reach: int = 5) -> DataFrame:
    """(entity, terms): the terms that give away at least ``threshold`` of an entity's information.

    ``found`` has text and _spans. A term may stand anywhere in a text. It counts for an entity if both
    are in at least ``contexts`` documents where the ``reach`` words around the entity differ, so copies
    of one text prove nothing, or if it is itself among these words in as many different surroundings.
    In fewer documents, any rare word would look like a name.
    """
    total = max(corpus.count(), 2)
    text, x, key = F.col("text"), F.col("x"), F.xxhash64("text").alias("key")
    # far enough for the nearest words to be whole
    before = _terms(F.substring(text, F.greatest(F.lit(1), x["start"] - _AROUND + 1), F.least(F.lit(_AROUND), x["start"])))
    after = _terms(F.substring(text, x["end"] + 1, F.lit(_AROUND)))
    near = F.array_distinct(F.concat(F.slice(F.reverse(before), 1, reach), F.slice(after, 1, reach)))
    seen = stored(found.where(F.size("_spans") > 0).select(key, "text", F.explode_outer("_spans").alias("x"))
                  .select("key", _entity(x).alias("entity"), near.alias("near")).distinct())
    around = F.xxhash64("near").alias("around")
    often = seen.select("entity", around).distinct().groupBy("entity").count().where(f"count >= {contexts}").select("entity")
    seen = stored(seen.join(often, "entity").select("key", "entity", "near", around))
    if seen.isEmpty():
        return seen.select("entity", F.array("entity").alias("terms"))
    holders = seen.groupBy("key", "entity").agg(F.min("around").alias("around"))
    held = (corpus.select(key, "text").join(broadcast_if_small(holders, seen.count(), MOST_BROADCAST_ROWS), "key")
            .select("entity", "around", F.array_distinct(_terms(text)).alias("terms")))
    beside = (seen.select("entity", "around", F.explode("near").alias("term")).distinct()
              .groupBy("entity", "term").agg(F.count(F.lit(1)).alias("beside")))
    together = stored(held.select("entity", "around", F.explode_outer("terms").alias("term"))
                      .groupBy("entity", "term", "around").agg(F.count(F.lit(1)).alias("times"))
                      .groupBy("entity", "term").agg(F.sum("times").alias("both"), F.count(F.lit(1)).alias("apart"))
                      .join(beside, ["entity", "term"], "left")
                      .where(f"term IS NOT NULL AND (apart >= {contexts} OR beside >= {contexts})"))
    # Terms are counted before they are joined, so common ones meet the candidates as one row each.
    alone = corpus.select(F.explode_outer(F.array_distinct(_terms(text))).alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("all"))
    entities = held.groupBy("entity").agg(F.count(F.lit(1)).alias("times"))
    information = F.log(F.lit(float(total)) / F.least("times", F.lit(total - 1)))
    disclosure = 1 + F.log(F.least(F.lit(1.0), F.col("both") / F.col("all"))) / information
    return stored(together.join(alone, "term").join(entities, "entity").where(disclosure >= threshold)
                  .groupBy("entity").agg(F.sort_array(F.collect_set("term")).alias("terms")))


def _term_spans(text: Column, terms: Column) -> Column:
    """Whole words of ``text`` that are among ``terms``, in any ASCII case."""
    pattern = F.concat(F.lit(r"(?i)(?<!\p{L})(?:"), F.array_join(terms, "|"), F.lit(r")(?!\p{L})"))
    return F.when(F.size(terms) > 0, _matches(text, pattern, 4)).otherwise(F.array().cast(f"array<{_SPAN}>"))


def find_personal_data(docs: DataFrame, threshold: float = 0.9) -> DataFrame:
    """``docs`` with text "" for NULL and ``_spans``: identifiers, and the terms that reveal them.

    Terms are marked in the documents that hold their entity. Repeated rows get the same spans.
    """
    found = docs.withColumn("text", F.coalesce("text", F.lit(""))).withColumn("_spans", identifier_spans(F.col("text")))
    revealing = disclosing_terms(found.select("text", "_spans"), found.select("text"), threshold)
    if revealing.isEmpty():
        return found
    key = F.xxhash64("text")
    marked = stored(found.where(F.size("_spans") > 0).select(key.alias("_key"), F.explode_outer("_spans").alias("x"))
                    .select("_key", _entity(F.col("x")).alias("entity")).distinct().join(revealing, "entity")
                    .groupBy("_key").agg(F.array_distinct(F.flatten(F.collect_set("terms"))).alias("_terms")))
    joined = found.withColumn("_key", key).join(broadcast_if_small(marked, marked.count(), MOST_BROADCAST_ROWS), "_key", "left")
    apart = lambda x: ~F.exists("_spans", lambda y: (y["start"] <= x["start"]) & (x["end"] <= y["end"]))  # not a part of an identifier
    spans = F.when(F.col("_terms").isNotNull(), F.sort_array(F.concat("_spans", F.filter(_term_spans(F.col("text"), F.col("_terms")), apart))))
    return joined.withColumn("_spans", F.coalesce(spans, "_spans")).select(*docs.columns, "_spans")


def redact(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its kind in brackets; overlapping spans become one."""
    label = lambda x: F.concat(F.lit("["), F.get(F.array(*[F.lit(k.upper()) for k in KINDS]), x["kind"]), F.lit("]"))
    cut = F.aggregate(
        spans, F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out")),
        lambda acc, x: F.struct(
            F.greatest(acc["at"], x["end"]).alias("at"),
            F.when(x["start"] >= acc["at"], F.concat(acc["out"], F.array(
                F.substring(text, acc["at"] + 1, x["start"] - acc["at"]), label(x)))).otherwise(acc["out"]).alias("out")),
        lambda acc: F.concat(F.array_join(acc["out"], ""), F.substring(text, acc["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, cut).otherwise(text)


def remove_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data replaced in ``text``, and ``n_chars``, if there is one, brought up
    to date. All rows and other columns stay; a NULL text becomes empty."""
    found = find_personal_data(docs.select("text", F.struct("*").alias("_row")))
    clean = found.select("_row", redact(F.col("text"), F.col("_spans")).alias("_clean"))
    new = {"text": F.col("_clean"), "n_chars": F.length("_clean").cast("long")}
    return clean.select(*[new.get(c, F.col("_row").getField(c)).alias(c) for c in docs.columns])


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its identifiers counted by kind and the places of all that is to go."""
    found = find_personal_data(read_documents(spark, folder).select("doc_id", "text"))
    names = F.array(*map(F.lit, KINDS))
    place = lambda x: F.concat_ws(":", F.get(names, x["kind"]), x["start"].cast("string"), x["end"].cast("string"))
    listed = lambda spans: F.array_join(F.transform(spans, place), ",")
    count = lambda kind: F.size(F.filter("_spans", lambda x: x["kind"] == kind)).cast("long")
    return found.select(
        "doc_id", *[count(k).alias(f"n_{KINDS[k]}") for k in range(4)],
        F.sha2(listed(F.filter("_spans", lambda x: x["kind"] < 4)), 256).alias("base_sha256"),
        listed(F.col("_spans")).alias("spans"), count(4).alias("n_term"))
