"""Parsing headed CSV transaction files given as lines, with bad lines quarantined.

Input rows are ``(file_name, line_number, line)``. Records split on commas
outside double quotes; a quoted field drops its quotes and a doubled quote
inside it stands for one quote; an empty field is NULL. Everything runs as
built-in string functions on the executors, one line at a time, so files of
any number and size parse in parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardlake.functions.parsing import PLAIN_INTEGER, PLAIN_NUMBER
from cardlake.schemas import TRANSACTION_SCHEMA

# A field after its comma, read from left to right; commas between two quotes belong to it, and a last quote
# without a partner is an ordinary character.
FIELD = r',((?:[^,"]++|"[^"]*+"|"(?=[^"]*+\z))*+)'
QUOTED = r'(?s)^"(.*)"\z'
COLUMNS = tuple(f.name for f in TRANSACTION_SCHEMA.fields)
HEADER = ",".join(COLUMNS)
INTEGER_COLUMNS = ("client_id", "card_id", "merchant_id", "mcc")

# Quarantine reasons, in the order the checks apply.
REASONS = ("blank_line", "field_count", "bad_id", "bad_integer", "bad_zip")


def _unquote(field: Column) -> Column:
    inner = F.regexp_extract(field, QUOTED, 1)
    return F.when(field.rlike(QUOTED), F.replace(inner, F.lit('""'), F.lit('"'))).when(field != "", field)


def _integer_ok(text: Column, kind: str) -> Column:
    return text.isNull() | (text.rlike(PLAIN_INTEGER) & text.try_cast(kind).isNotNull())


def parse_lines(lines: DataFrame) -> DataFrame:
    """Every input line with its parsed fields and a quarantine reason.

    Adds ``is_header`` (the header line, wherever it occurs), ``reason``
    (NULL for a valid record) and the twelve typed transaction columns.
    """
    raw = F.regexp_extract_all(F.concat(F.lit(","), F.col("line")), F.lit(FIELD), 1)
    fields = F.transform(raw, _unquote)
    # Exploded from an array of one, filters stay behind the split; moved before it, they would split the line for each check.
    staged = lines.select("file_name", "line_number", "line", F.explode(F.array(fields)).alias("__f"))
    f = [F.col("__f")[i] for i in range(len(COLUMNS))]
    n = F.size("__f")
    blank = F.trim(F.col("line")) == ""
    is_header = F.col("line") == HEADER
    id_ok = f[0].isNotNull() & f[0].rlike(PLAIN_INTEGER) & f[0].try_cast("bigint").isNotNull()
    ints_ok = F.lit(True)
    for name in INTEGER_COLUMNS:
        ints_ok = ints_ok & _integer_ok(f[COLUMNS.index(name)], "int" if name == "mcc" else "bigint")
    zip_field = f[COLUMNS.index("zip")]
    zip_ok = zip_field.isNull() | zip_field.rlike(PLAIN_NUMBER)
    reason = (
        F.when(is_header, F.lit(None).cast("string"))
        .when(blank, "blank_line")
        .when(n != len(COLUMNS), "field_count")
        .when(~id_ok, "bad_id")
        .when(~ints_ok, "bad_integer")
        .when(~zip_ok, "bad_zip")
    )
    typed = [
        (f[i].try_cast(field.dataType) if field.dataType.simpleString() != "string" else f[i]).alias(field.name)
        for i, field in enumerate(TRANSACTION_SCHEMA.fields)
    ]
    return staged.select("file_name", "line_number", "line", is_header.alias("is_header"), reason.alias("reason"), *typed)


def valid_records(parsed: DataFrame) -> DataFrame:
    """The typed transaction rows of valid records."""
    return parsed.filter(~F.col("is_header") & F.col("reason").isNull()).select(*COLUMNS)


def quarantined_lines(parsed: DataFrame) -> DataFrame:
    """Invalid lines with their file, line number and reason."""
    return parsed.filter(F.col("reason").isNotNull()).select("file_name", "line_number", "line", "reason")


def load_csv_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid typed records, quarantined lines) from a table of CSV lines."""
    parsed = parse_lines(lines)
    return valid_records(parsed), quarantined_lines(parsed)


def number_lines(text: DataFrame) -> DataFrame:
    """``(file_name, line_number, line)`` of rows ``(path, part, value)``, numbered from 1 in each file.

    ``part`` is where in its file a task began to read. Rows must come as they were read: those of a part follow each other in
    one partition. So a file of any size is read by many tasks, and only a count of each part is brought together.
    """
    placed = text.withColumn("n", F.monotonically_increasing_id())
    parts = placed.groupBy("path", "part").agg(F.min("n").alias("first"), F.count(F.lit(1)).alias("lines"))
    before = Window.partitionBy("path").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("path", "part", "first", F.coalesce(F.sum("lines").over(before), F.lit(0)).alias("before"))
    number = F.col("before") + F.col("n") - F.col("first") + 1
    line = F.regexp_replace("value", r"\r\z", "")
    return placed.join(F.broadcast(parts), ["path", "part"]).select(F.col("path").alias("file_name"), number.alias("line_number"), line.alias("line"))
