"""Jobs over delivered survey export lines: parsing, preparation,
quarantine and text output."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rulegrove.functions.spec import ColumnSpec
from rulegrove.operators import prepare as prep
from rulegrove.plans.tables import SURVEY_FIELDS, spec, table
from rulegrove.session import materialize, new_output_dir
from rulegrove.sources.records import parse_record_lines, split_lines
from rulegrove.sources.sinks import basket_text

_LINE_KEYS = ["line_id", "batch_no"]
REJECTED_KEYS = [*_LINE_KEYS, "file_name", "line_no"]


def _distinct_lines(lines: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Each line id once.  Copies of a line id are exact, so this is a
    whole-row distinct over the needed columns, collapsed on the map side."""
    return lines.select(*_LINE_KEYS, *(extra or []), "line").distinct()


def read_records_job(spark: SparkSession, base: str) -> DataFrame:
    """Lines with exactly eleven fields as positional string columns,
    redelivered copies and header lines included."""
    lines = table(spark, base, "record_lines")
    return parse_record_lines(lines, SURVEY_FIELDS, keep=_LINE_KEYS)


def parsed_record_lines(spark: SparkSession, base: str,
                        lines: DataFrame | None = None) -> DataFrame:
    """Eleven-field lines, each line id once."""
    src = lines if lines is not None else table(spark, base, "record_lines")
    return parse_record_lines(_distinct_lines(src), SURVEY_FIELDS, keep=_LINE_KEYS)


def line_rejection_reason(line: Column, parts: Column, s: ColumnSpec) -> Column:
    """``empty``, ``width`` or ``invalid`` for a rejected line with the fields ``parts``, else NULL."""
    fields = {name: parts[i] for i, name in enumerate(SURVEY_FIELDS)}
    valid = None
    for r in s.kept:
        ok = r.prepared_value(fields[r.field]).isNotNull()
        valid = ok if valid is None else (valid & ok)
    return (F.when(line.isNull() | (F.trim(line) == ""), F.lit("empty"))
            .when(F.size(parts) != len(SURVEY_FIELDS), F.lit("width"))
            .when(~valid, F.lit("invalid")))


def with_rejection_reason(lines: DataFrame, s: ColumnSpec, keep: list[str], line_col: str = "line") -> DataFrame:
    """``keep`` and the ``reason`` of those lines that are rejected."""
    return (split_lines(lines, list(dict.fromkeys([*keep, line_col])), line_col)
            .select(*keep, line_rejection_reason(F.col(line_col), F.col("_fields"), s).alias("reason"))
            .where(F.col("reason").isNotNull()))


def rejected_lines(lines: DataFrame, s: ColumnSpec) -> DataFrame:
    """Distinct line ids whose line is rejected, with the reason."""
    return with_rejection_reason(_distinct_lines(lines, ["file_name", "line_no"]), s, REJECTED_KEYS)


def prepared_record_lines(lines: DataFrame, s: ColumnSpec) -> DataFrame:
    """Distinct prepared rows per batch, with their text line."""
    fields = parse_record_lines(_distinct_lines(lines), SURVEY_FIELDS, keep=_LINE_KEYS)
    rows = prep.prepare(fields, s, batch_cols=["batch_no"])
    return rows.select("batch_no", "row_values", basket_text(rows, "row_values").alias("line"))


def prepare_record_files_job(spark: SparkSession, base: str) -> DataFrame:
    """Prepared rows under household_v1; rejected lines go to a quarantine
    table and each batch's lines to a text folder."""
    s = spec(spark, base, "household_v1")
    lines = table(spark, base, "record_lines")
    out = new_output_dir(spark, "prepared-record-files")
    rejected_lines(lines, s).write.parquet(f"{out}/quarantine")
    prepared = materialize(prepared_record_lines(lines, s), "prepared-lines")
    prepared.select("batch_no", F.col("line").alias("value")).write.partitionBy("batch_no") \
        .text(f"{out}/lines")
    return prepared


def write_baskets_job(spark: SparkSession, base: str) -> DataFrame:
    """Each batch's distinct prepared rows under household_v2 as text lines,
    one folder per batch."""
    s = spec(spark, base, "household_v2")
    rows = prep.prepare(table(spark, base, "survey_records"), s, batch_cols=["batch_no"])
    text = materialize(rows.select("batch_no", basket_text(rows, "row_values").alias("value")),
                       "basket-lines")
    text.write.partitionBy("batch_no").text(new_output_dir(spark, "prepared-baskets"))
    return text
