"""CSV field handling for landed lines held as text.

Lines are split by Spark's own CSV reader through ``from_csv``: comma separator,
double-quote quoting with doubled inner quotes, text kept exactly (no trimming). An empty
field is NULL. Numbers are read by the helpers below, which accept only plain numeric text,
so a malformed field becomes NULL instead of failing the row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from racelake.functions.parsing import DECIMAL_TEXT

CSV_OPTIONS = {"sep": ",", "quote": '"', "escape": '"', "mode": "PERMISSIVE"}

_INTEGER_TEXT = r"^[+-]?[0-9]+$"
# Quoted fields (a quote opening a field up to its closing quote, or the end of the line when
# it never closes) are blanked before commas are counted.
# Possessive runs keep the matcher from recursing once per character of a long field.
_QUOTED_FIELD = r'(^|,)"[^"]*+(?:""[^"]*+)*+("|$)'


def split_fields(line: Column, count: int) -> Column:
    """The first ``count`` fields of a CSV line as an array of strings (missing ones NULL)."""
    schema = ", ".join(f"f{i} STRING" for i in range(1, count + 1))
    parsed = F.from_csv(line, schema, CSV_OPTIONS)
    return F.array(*[parsed[f"f{i}"] for i in range(1, count + 1)])


def field_count(line: Column) -> Column:
    """Number of fields of a CSV line: one more than its commas outside quoted fields."""
    unquoted = F.regexp_replace(line, _QUOTED_FIELD, "$1")
    return F.length(F.regexp_replace(unquoted, "[^,]", "")) + 1


def is_int32_text(text: Column) -> Column:
    return text.rlike(_INTEGER_TEXT) & text.try_cast("int").isNotNull()


def is_int64_text(text: Column) -> Column:
    return text.rlike(_INTEGER_TEXT) & text.try_cast("bigint").isNotNull()


def is_decimal_text(text: Column) -> Column:
    return text.rlike(DECIMAL_TEXT)


def typed_field(text: Column, data_type: str) -> Column:
    """A field read as ``data_type`` ('int', 'bigint', 'double' or 'string'); text that is not
    a valid number of that type gives NULL."""
    if data_type == "int":
        return F.when(is_int32_text(text), text.try_cast("int"))
    if data_type == "bigint":
        return F.when(is_int64_text(text), text.try_cast("bigint"))
    if data_type == "double":
        return F.when(is_decimal_text(text), text.try_cast("double"))
    return text


# A comma that has an even number of quotes after it lies outside any quoted field.
_OUTSIDE_QUOTES_COMMA = r',(?=(?:[^"]*+"[^"]*+")*+[^"]*+$)'


def split_csv_line(line: Column) -> Column:
    """All fields of a well-quoted CSV line, however many, as an array of strings.

    For lines of unknown width such as headers. Quoted fields lose their outer quotes and
    doubled inner quotes become one; nothing is trimmed. A quote left open by a line cut
    short runs to the end of the line, as in Spark's CSV reader.
    """
    quotes = F.length(line) - F.length(F.regexp_replace(line, '"', ""))
    closed = F.when(quotes % 2 == 1, F.concat(line, F.lit('"'))).otherwise(line)
    raw = F.split(closed, _OUTSIDE_QUOTES_COMMA, -1)

    def unquote(field: Column) -> Column:
        inner = F.regexp_replace(F.regexp_extract(field, r'^"(.*)"$', 1), '""', '"')
        return F.when(field.rlike(r'^".*"$'), inner).otherwise(field)

    return F.transform(raw, unquote)
