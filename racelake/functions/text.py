"""Header-name normalisation, as a Python helper for schemas and as a column expression for
headers held in data."""

from __future__ import annotations

import sys
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F


# The steps of the header rule: separators first, then the ends, then what is left inside. The white
# space is Unicode's, no-break spaces included.
_SPACE = r"[\s\x1c-\x1f\x85\p{Z}]"
_STEPS = ((rf"(?:{_SPACE}|[/\\])+", " "), ("^ | $", ""), (" ", "_"))


@cache
def _folds() -> dict[str, str]:
    """Lower-case characters that case folding still changes, such as the sharp s, ligatures and the final sigma."""
    lower = (c for c in map(chr, range(0x80, sys.maxunicode + 1)) if c.lower() == c)
    return {c: c.casefold() for c in lower if c.casefold() != c}


def _fold_case(text: Column) -> Column:
    """``str.casefold`` for a column."""
    folds = F.create_map(*[F.lit(x) for pair in _folds().items() for x in pair])
    return F.array_join(F.transform(F.split(F.lower(text), ""), lambda c: F.coalesce(F.try_element_at(folds, c), c)), "")


def snake_case_column(header: Column) -> Column:
    """Header text in snake case: 'Event distance/length' gives 'event_distance_length'.

    White space and slashes separate words. Letters are case-folded, so a sharp s becomes 'ss'.
    Other punctuation stays, and camelCase is not split.
    """
    folded = F.when(header.rlike(r"[^\x00-\x7F]"), _fold_case(header)).otherwise(
        F.translate(header, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))
    for pattern, by in _STEPS:
        folded = F.regexp_replace(folded, pattern, by)
    return folded


def to_snake_case(name: str) -> str:
    """The rule of :func:`snake_case_column` for one name."""
    return "_".join(name.casefold().replace("/", " ").replace("\\", " ").split())


def snake_case_names(names: list[str]) -> list[str]:
    """Normalise a list of headers, refusing two headers that normalise to the same name."""
    out = [to_snake_case(n) for n in names]
    seen: dict[str, str] = {}
    for original, new in zip(names, out):
        if new in seen:
            raise ValueError(f"headers {seen[new]!r} and {original!r} both normalise to {new!r}")
        seen[new] = original
    return out
