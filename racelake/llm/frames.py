"""Small helpers that the text operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from racelake.session import checkpoint_root

ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Runs of the six ASCII white-space characters, for split().
ASCII_SPACES = r"[\x20\x09-\x0D]+"


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the cluster's shared checkpoint folder.

    It survives lost executors, and Spark's cleaner can remove it once nothing refers to it.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


@contextmanager
def small_batches(spark: SparkSession, size: str = "2m") -> Iterator[None]:
    """Jobs started inside hand rows to Python in batches of about ``size``.

    By default a batch takes up to 10,000 rows. For long texts that is tens of megabytes, held several
    times at once on both sides.
    """
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(key)
    spark.conf.set(key, size)
    try:
        yield
    finally:
        spark.conf.set(key, before)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def ascii_lower(text: Column) -> Column:
    """Lower-cases A-Z alone; accented and other letters stay as they are."""
    return F.translate(text, ASCII_UPPER, ASCII_UPPER.lower())


def split_words(text: Column, separators: str) -> Column:
    """The non-empty pieces of ``text`` between runs of ``separators``; none for NULL."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), separators), "")


def space_words(text: Column) -> Column:
    """Words between ASCII white space; none for NULL.

    A split at one plain character needs no regular expression, which makes it far faster.
    """
    text = F.coalesce(text, F.lit(""))
    for space in "\t\n\v\f\r":
        text = F.replace(text, F.lit(space), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def broadcast_if_small(df: DataFrame, rows: int, most: int) -> DataFrame:
    """Hint a broadcast only while the counted ``rows`` stay within ``most``; beyond it Spark
    shuffles both sides."""
    return F.broadcast(df) if rows <= most else df
