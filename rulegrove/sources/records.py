"""Delimited record lines into positional string fields.

A line is split at commas, except that a field starting with a double quote
runs to the next double quote followed by a comma or the line end; those two
enclosing quotes are removed and the commas inside are kept.  Nothing is
trimmed and an empty field is NULL.  Lines that are NULL or do not give
exactly the expected number of fields are rejected, so short and long rows
never shift values into the wrong column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# One field and the comma after it; a trailing comma is appended to the line
# so every field, the last included, ends with one.
_FIELD_PATTERN = r'(?s)("(?:.*?)"|[^,]*),'


def split_record_line(line: str | Column) -> Column:
    """The fields of one line as ``array<string>``; NULL for a NULL line."""
    c = F.col(line) if isinstance(line, str) else line
    # Only a line with a quote needs the slow pattern.
    tokens = F.when(c.contains('"'), F.regexp_extract_all(F.concat(c, F.lit(",")), F.lit(_FIELD_PATTERN), 1)) \
        .otherwise(F.split(c, ",", -1))

    def unquote(t: Column) -> Column:
        quoted = t.startswith('"') & t.endswith('"') & (F.length(t) >= 2)
        inner = F.when(quoted, t.substr(F.lit(2), F.length(t) - 2)).otherwise(t)
        return F.when(inner == "", F.lit(None).cast("string")).otherwise(inner)

    return F.transform(tokens, unquote)


def split_lines(df: DataFrame, keep: list[str], line_col: str = "line") -> DataFrame:
    """``keep`` and the fields of each line as ``_fields``.

    The one-row ``explode`` makes Spark split a line once; without it, every
    later test of a field would split the line again.
    """
    return df.select(*keep, F.explode(F.array(split_record_line(line_col))).alias("_fields"))


def parse_record_lines(df: DataFrame, fields: list[str], *, line_col: str = "line",
                       keep: list[str] | None = None) -> DataFrame:
    """Keep the lines with exactly ``len(fields)`` fields, as string columns
    named ``fields``, after the ``keep`` columns."""
    keep = list(keep or [])
    return (split_lines(df, keep, line_col)
            .where(F.size("_fields") == len(fields))
            .select(*keep, *[F.col("_fields")[i].alias(name)
                             for i, name in enumerate(fields)]))


def record_line_width(line: str | Column) -> Column:
    """Number of fields a line gives; NULL for a NULL line."""
    return F.size(split_record_line(line))


def read_records(spark: SparkSession, path: str, fields: list[str]) -> DataFrame:
    """Scan text files of delimited records (no header) into ``fields``."""
    lines = spark.read.text(path)
    return parse_record_lines(lines, fields, line_col="value")
