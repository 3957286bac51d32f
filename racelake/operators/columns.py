"""Column helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def evaluate_once(df: DataFrame, names: list[str]) -> DataFrame:
    """Pin computed columns so that later filters read their values instead of re-deriving them.

    The optimizer pushes a filter below the projections that define its columns by inlining
    their expressions; for the speed rule that repeats the distance-unit regex dozens of
    times per row. Passing the columns through a one-row ``inline`` (a generator, which
    filters are not pushed through) keeps one evaluation per row, in the same codegen stage.
    """
    others = [c for c in df.columns if c not in names]
    return df.select(*others, F.inline(F.array(F.struct(*names))))
