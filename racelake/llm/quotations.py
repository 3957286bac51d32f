"""Threads from messages that quote one another, as in mail archives.

Quote marks at line starts give each line a level. What a message quotes is hashed in normal form,
together with the quotes below it, and looked up among the messages that said it, cut equally deep.
Common messages such as "Yes." are told apart by what they answer. The links form conversations in reply order, and the
quotes themselves, now redundant, are dropped.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from racelake.llm.frames import stored

_MARKS = re.compile(r"(?:[ \t]?>)*")


def parse_quotes(text: str) -> list[tuple[int, str]]:
    """(level, passage) for each run of lines with equally many quote marks; blank passages go."""
    passages: list[tuple[int, list[str]]] = []
    for line in text.split("\n"):
        marks = _MARKS.match(line)[0]
        level = marks.count(">")
        if not passages or passages[-1][0] != level:
            passages.append((level, []))
        passages[-1][1].append(line[len(marks):].removeprefix(" ") if level else line)
    return [(level, body) for level, lines in passages if (body := "\n".join(lines)).strip()]


def _hash(passages: list[tuple[int, str]], outer: int) -> int:
    """Signed hash of passages in lower case with single spaces, levels counted from ``outer``."""
    normal = "\n".join(f"{level - outer}\t{' '.join(' '.join(body for _, body in run).lower().split())}"
                       for level, run in groupby(passages, lambda p: p[0]))
    return xxhash.xxh64_intdigest(normal.encode(), 0) - (1 << 63)


def _with_quotes(passages: list[tuple[int, str]], at: int) -> list[tuple[int, str]]:
    """The passage at ``at`` after the deeper ones right before it, which it answers."""
    first = at
    while first and passages[first - 1][0] > passages[at][0]:
        first -= 1
    return passages[first:at + 1]


def _said(passages: list[tuple[int, str]]) -> dict[int, int]:
    """What others may quote of a message: hashes of the whole and of each own passage, cut at each
    depth, with the hash of the same uncut."""
    said: dict[int, int] = {}
    for part in [passages, *(_with_quotes(passages, i) for i, (level, _) in enumerate(passages) if not level)]:
        whole = _hash(part, 0)
        for depth in sorted({level for level, _ in part}, reverse=True):
            said.setdefault(_hash([p for p in part if p[0] <= depth], 0), whole)
    return said


def _quoted(passages: list[tuple[int, str]]) -> list[int]:
    """Hashes of what a message quotes: all of it, then each passage with the quotes below it."""
    inner = [p for p in passages if p[0]]
    places = sorted(range(len(inner)), key=lambda i: inner[i][0])
    return list(dict.fromkeys([_hash(inner, 1), *(_hash(_with_quotes(inner, i), inner[i][0]) for i in places)])) if inner else []


def link_quotations(messages: DataFrame, thread: str | None = None) -> DataFrame:
    """(message_id, conversation_id, parent_id, depth, sent, text) for each row of ``messages``.

    ``messages`` has message_id, sent (any order of time) and text. A message replies to the first
    message whose whole content it quotes, as deep as it quotes it, or else to the first one that wrote
    a quoted passage. Only earlier messages count, and where these wrote the same in answer to different
    messages, and the quote does not show which, there is no link. Messages without a time have no known
    order and start threads. ``conversation_id`` is the first message of the thread, ``depth``
    the number of replies down from it, and (conversation_id, depth, sent) is reply order. ``text``
    is what the message adds itself. Messages without quotes, or with unknown ones, start threads.
    NULL texts are empty; rows without an id are left out, and repeated ids count once.

    ``thread`` names a column that tells where a message was sent, such as a mailing list or a subject. What
    a message quotes is then looked for there first, so that threads with equal openings stay apart.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, said, whole, quoted = [], [], [], []
            for text in batch.column(2).to_pylist():
                passages = parse_quotes(text or "")
                own.append("\n".join(body for level, body in passages if not level))
                parts = _said(passages) if passages else {}
                said.append(list(parts))
                whole.append(list(parts.values()))
                quoted.append(_quoted(passages))
            kind = pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(own, pa.string()), pa.array(said, kind), pa.array(whole, kind), pa.array(quoted, kind),
                                              batch.column(3)], names=["message_id", "sent", "text", "said", "whole", "quoted", "place"])

    source = (messages.where("message_id IS NOT NULL").groupBy("message_id")
              .agg(F.min(F.struct("sent", "text", (F.col(thread) if thread else F.lit(None)).cast("string").alias("place"))).alias("m"))
              .select("message_id", "m.sent", "m.text", "m.place"))
    types = {f.name: f.dataType.simpleString() for f in source.schema}
    parsed = stored(source.mapInArrow(run, f"message_id {types['message_id']}, sent {types['sent']}, text string, said array<bigint>, whole array<bigint>, quoted array<bigint>, place string"))
    if thread:  # the same passages once more, as said and quoted in their thread alone
        here = lambda hashes: F.when(F.col("place").isNotNull(), F.transform(hashes, lambda x: F.xxhash64("place", x))).otherwise(F.array().cast("array<bigint>"))
        parsed = parsed.withColumns({
            "said": F.concat(here("said"), "said"), "quoted": F.concat(here("quoted"), "quoted"),
            "whole": F.concat(F.when(F.col("place").isNotNull(), F.col("whole")).otherwise(F.array().cast("array<bigint>")), "whole")})
    # A passage that thousands of messages wrote has one first writer, so the join never multiplies rows.
    written = stored(parsed.where("sent IS NOT NULL").select(F.struct("sent", "message_id").alias("by"), F.explode(F.arrays_zip("said", "whole")).alias("x"))
                     .groupBy(F.col("x.said").alias("hash"), F.col("x.whole").alias("whole")).agg(F.min("by").alias("by")))
    first = stored(written.groupBy("hash").agg(F.min("by").alias("by")))
    # From the second context on, the passage alone does not tell who is quoted.
    second = written.select("hash", F.col("by").alias("other")).join(first, "hash").where("other > by").groupBy("hash").agg(F.min("other").alias("unclear"))
    first = first.join(second, "hash", "left")
    asked = parsed.select("message_id", F.struct("sent", "message_id").alias("me"), F.posexplode_outer("quoted").alias("rank", "hash"))
    parents = (asked.join(first, "hash").where("by < me AND (unclear IS NULL OR unclear >= me)").groupBy("message_id")
               .agg(F.min(F.struct("rank", F.col("by.message_id").alias("parent_id"))).alias("p")).select("message_id", "p.parent_id"))
    linked = stored(parsed.select("message_id").join(parents, "message_id", "left"))
    up = linked.select("message_id", F.coalesce("parent_id", "message_id").alias("top"),
                       F.when(F.col("parent_id").isNull(), 0).otherwise(1).cast("long").alias("depth"))
    before = None
    while (state := (up := stored(up)).agg(F.sum("depth")).first()[0]) != before:  # each round doubles the distance covered
        before = state
        higher = up.select(F.col("message_id").alias("top"), F.col("top").alias("next"), F.col("depth").alias("more"))
        up = up.join(higher, "top").select("message_id", F.col("next").alias("top"), (F.col("depth") + F.col("more")).alias("depth"))
    return (parsed.select("message_id", "sent", "text").join(linked, "message_id").join(up, "message_id")
            .select("message_id", F.col("top").alias("conversation_id"), "parent_id", "depth", "sent", "text"))
