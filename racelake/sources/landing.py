"""Landed result files, held as a table of lines (file name, landing time, line number, text).

Everything here is a DataFrame operator over that table. Header checks work on the one
header line per file; record parsing is a narrow per-line projection through Spark's CSV
reader; per-file figures are aggregates, so no file's lines are ever gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from racelake.functions import csv_fields as csv
from racelake.functions.text import snake_case_column
from racelake.operators.columns import evaluate_once
from racelake.sources.schemas import RAW_RESULT_COLUMNS, RESULT_HEADERS, RESULT_TYPES, spark_type

FILE = "file_name"
# A file's fingerprint, see ``file_prints``.
PRINT = ["_lines", "_h1", "_h2"]


def header_lines(lines: DataFrame) -> DataFrame:
    """Line 1 of every file."""
    return lines.filter(F.col("line_no") == 1).select(FILE, "landed_at", F.col("line").alias("header_line"))


def record_lines(lines: DataFrame) -> DataFrame:
    """Lines after line 1 that are not empty: the records of each file."""
    return lines.filter((F.col("line_no") > 1) & (F.col("line") != ""))


def header_fields(lines: DataFrame) -> DataFrame:
    """One row per field of each file's header: file, position (1-based) and text."""
    heads = header_lines(lines)
    return heads.select(FILE, "landed_at", F.posexplode(csv.split_csv_line(F.col("header_line")))) \
        .select(FILE, "landed_at", (F.col("pos") + 1).cast("int").alias("position"), F.col("col").alias("header"))


def snake_case_headers(lines: DataFrame) -> DataFrame:
    """Each header field normalised to snake case, flagging names that collide in one file."""
    fields = header_fields(lines).withColumn("column_name", snake_case_column(F.col("header")))
    same = Window.partitionBy(FILE, "column_name")
    return fields.select(FILE, "position", "header", "column_name",
                         (F.count(F.lit(1)).over(same) > 1).alias("collides"))


def schema_drift(lines: DataFrame, expected: list[str] = RAW_RESULT_COLUMNS) -> DataFrame:
    """Per file: number of header fields, and whether the normalised names are the expected
    ones in the expected order, or at least in some order, each once. A file without a line 1
    gets NULLs."""
    per_file = lines.groupBy(FILE).agg(
        F.min("landed_at").alias("landed_at"),
        F.max(F.when(F.col("line_no") == 1, F.col("line"))).alias("header_line"),
    )
    names = F.transform(csv.split_csv_line(F.col("header_line")), snake_case_column)
    want = F.array(*[F.lit(n) for n in expected])
    has_header = F.col("header_line").isNotNull()
    return per_file.select(
        FILE, "landed_at",
        F.when(has_header, F.size(names)).cast("int").alias("fields"),
        F.when(has_header, F.array_sort(names) == F.array_sort(want)).alias("same_names"),
        F.when(has_header, names == want).alias("same_order"),
    )


def file_inventory(lines: DataFrame) -> DataFrame:
    """Per file: landing time, lines (empty ones included), records and size in bytes."""
    is_record = (F.col("line_no") > 1) & (F.col("line") != "")
    return lines.groupBy(FILE).agg(
        F.min("landed_at").alias("landed_at"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if(is_record).alias("records"),
        F.sum(F.octet_length("line") + 1).cast("bigint").alias("bytes"),
    )


def _record_fields(records: DataFrame, width: int) -> DataFrame:
    return records.withColumn("_fields", csv.split_fields(F.col("line"), width))


def parse_record_lines(records: DataFrame, types: list[str] = RESULT_TYPES,
                       columns: list[str] = RAW_RESULT_COLUMNS) -> DataFrame:
    """Every line of ``records`` as a typed row, fields assigned by position whatever the header says.

    Missing trailing fields are NULL, extra ones are dropped, empty fields are NULL and a field
    that is not a valid number of its column's type is NULL; text is kept exactly. Adds
    ``source_file`` and ``landed_at``.
    """
    parsed = _record_fields(records, len(types))
    values = [csv.typed_field(F.col("_fields")[i], t).alias(n) for i, (n, t) in enumerate(zip(columns, types))]
    return parsed.select(*values, F.col(FILE).alias("source_file"), "landed_at")


def parse_records(lines: DataFrame, types: list[str] = RESULT_TYPES,
                  columns: list[str] = RAW_RESULT_COLUMNS) -> DataFrame:
    """The records of whole files, headers and empty lines left out, as typed rows."""
    return parse_record_lines(record_lines(lines), types, columns)


def _with_reason(parsed: DataFrame, types: list[str]) -> DataFrame:
    """Adds the ``reason`` why a line split into ``_fields`` is no complete, well-typed record, or NULL."""
    width = len(types)
    parsed = evaluate_once(parsed.withColumn("_count", csv.field_count(F.col("line"))), ["_fields", "_count"])
    bad_number = F.lit(False)
    for i, t in enumerate(types):
        if t == "string":
            continue
        field = F.col("_fields")[i]
        check = {"int": csv.is_int32_text, "bigint": csv.is_int64_text, "double": csv.is_decimal_text}[t]
        bad_number = bad_number | (field.isNotNull() & ~check(field))
    reason = (F.when(F.col("_count") < width, F.lit("too_few_fields"))
              .when(F.col("_count") > width, F.lit("too_many_fields"))
              .when(bad_number, F.lit("bad_number")))
    return evaluate_once(parsed.withColumn("reason", reason), ["reason"])


def quarantine(lines: DataFrame, types: list[str] = RESULT_TYPES) -> DataFrame:
    """Record lines that cannot be read as a complete, well-typed record, with the reason:
    'too_few_fields', 'too_many_fields' or 'bad_number'."""
    flagged = _with_reason(_record_fields(record_lines(lines), len(types)), types)
    return flagged.filter(F.col("reason").isNotNull()).select(FILE, "line_no", "line", "reason")


def sample_file(lines: DataFrame) -> DataFrame:
    """The file chosen as the feed's sample: the earliest landed, ties to the smallest name."""
    files = lines.groupBy(FILE).agg(F.min("landed_at").alias("landed_at"))
    return files.orderBy(F.asc("landed_at"), F.asc(FILE)).limit(1).select(FILE)


def infer_field_types(lines: DataFrame) -> DataFrame:
    """Column types of the sample file: per header field, the narrowest of int, bigint, double
    and string that holds every non-empty value at that position in its other lines.

    The sample's name is found first and compared as a value, so that Parquet skips the lines of other files.
    """
    sample = lines.filter(F.col(FILE) == sample_file(lines).scalar())
    fields = header_fields(sample).select("position", F.col("header").alias("column_name"))
    values = (record_lines(sample)
              .select(F.posexplode(csv.split_csv_line(F.col("line"))))
              .select((F.col("pos") + 1).cast("int").alias("position"), F.col("col").alias("value"))
              .filter(F.col("value").isNotNull() & (F.col("value") != "")))
    per_position = values.groupBy("position").agg(
        F.count(F.lit(1)).alias("_values"),
        F.bool_and(csv.is_int32_text(F.col("value"))).alias("_int"),
        F.bool_and(csv.is_int64_text(F.col("value"))).alias("_bigint"),
        F.bool_and(csv.is_decimal_text(F.col("value"))).alias("_double"),
    )
    data_type = (F.when(F.col("_values").isNull(), F.lit("string"))
                 .when(F.col("_int"), F.lit("int"))
                 .when(F.col("_bigint"), F.lit("bigint"))
                 .when(F.col("_double"), F.lit("double"))
                 .otherwise(F.lit("string")))
    return fields.join(per_position, "position", "left").select("position", "column_name",
                                                                 data_type.alias("data_type"))


def fix_feed_schema(inferred: list[tuple[int, str, str]], declared_types: list[str] | None = RESULT_TYPES,
                    headers: list[str] | None = RESULT_HEADERS) -> T.StructType:
    """The feed schema fixed once from the sample's inferred (position, header, type) rows.

    With declared types (the raw table's) every position keeps its declared type: a narrower
    sample ('int' ids) never narrows the table, and values that do not fit the declared type
    become NULL and are quarantined. Without declared types the inferred ones are used, and
    without headers the sample's own header names.
    """
    rows = sorted(inferred)
    names = headers or [name for _, name, _ in rows]
    types = declared_types or [kind for _, _, kind in rows]
    return T.StructType([T.StructField(n, spark_type(t), True) for n, t in zip(names, types)])


def file_prints(lines: DataFrame) -> DataFrame:
    """Each file's landing time and a fingerprint of its content.

    The fingerprint is the line count and two independent 64-bit sums of per-line hashes of line number
    and text, so order matters.
    """
    h1 = F.xxhash64(F.col("line_no"), F.col("line")).cast("decimal(38,0)")
    h2 = F.xxhash64(F.col("line"), F.col("line_no"), F.lit("second")).cast("decimal(38,0)")
    return lines.groupBy(FILE).agg(F.min("landed_at").alias("landed_at"), F.count(F.lit(1)).alias("_lines"),
                                   F.sum(h1).alias("_h1"), F.sum(h2).alias("_h2"))


def repeated_files(prints: DataFrame, *preferred: str) -> DataFrame:
    """``prints`` with the original of each file's content and its number of copies.

    The original is the first by the columns ``preferred``, then the earliest landed, then the smallest name.
    """
    group = Window.partitionBy(*PRINT)
    first = group.orderBy(*preferred, "landed_at", FILE).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return prints.withColumns({"original": F.first(FILE).over(first), "copies": F.count(F.lit(1)).over(group)})


def duplicate_files(lines: DataFrame) -> DataFrame:
    """Files whose content (lines in line-number order) equals that of another file."""
    return repeated_files(file_prints(lines)).where(F.col("copies") >= 2).select(FILE, "landed_at", "original", "copies")


def judge_files(lines: DataFrame, known: DataFrame) -> DataFrame:
    """What to do with each file of ``lines``, as ``status`` and ``reason``, with its fingerprint.

    A file is 'skipped' if its content repeats another file's, those of the table ``known`` included; known
    files count as the originals. It is 'rejected' if its header does not name each expected column once,
    and otherwise 'loaded'.
    """
    prints = file_prints(lines).withColumn("_new", F.lit(True)).unionByName(known.select(FILE, "landed_at", *PRINT).withColumn("_new", F.lit(False)))
    new = repeated_files(prints, "_new").where("_new").join(schema_drift(lines).select(FILE, "same_names"), FILE)
    repeats, named = F.col("original") != F.col(FILE), F.coalesce("same_names", F.lit(False))
    return new.select(FILE, "landed_at", F.when(repeats, "skipped").when(~named, "rejected").otherwise("loaded").alias("status"),
                      F.when(repeats, F.concat(F.lit("repeats "), "original")).when(~named, "header lacks the expected columns").alias("reason"), *PRINT)


def parse_by_header(lines: DataFrame, types: list[str] = RESULT_TYPES, columns: list[str] = RAW_RESULT_COLUMNS) -> DataFrame:
    """Record lines as typed rows, each field in the column that its file's header names at its position.

    The headers must name each of ``columns`` once, in any order. Adds ``source_file``, ``line_no``, ``landed_at``,
    the ``line`` itself and a ``reason`` if it is no complete, well-typed record.
    """
    heads = lines.groupBy(FILE).agg(F.max(F.when(F.col("line_no") == 1, F.col("line"))).alias("header_line"))
    heads = heads.withColumn("_names", F.transform(csv.split_csv_line(F.col("header_line")), snake_case_column))
    places = heads.select(FILE, F.array(*[F.array_position("_names", c).cast("int") for c in columns]).alias("_places"))
    parsed = _record_fields(record_lines(lines), len(types)).join(places, FILE)
    ordered = parsed.withColumn("_fields", F.transform("_places", lambda place: F.get("_fields", place - 1)))
    values = [csv.typed_field(F.col("_fields")[i], t).alias(n) for i, (n, t) in enumerate(zip(columns, types))]
    return _with_reason(ordered, types).select(*values, F.col(FILE).alias("source_file"), "line_no", "landed_at", "line", "reason")
