"""Load a column spec from a table of spec lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulegrove.functions.spec import ColumnSpec


def load_spec(spec_lines: DataFrame, spec_name: str, fields: list[str], *,
              name_col: str = "spec_name", position_col: str = "position",
              line_col: str = "spec_line") -> ColumnSpec:
    """Read the lines of ``spec_name`` (one per record field) into a spec.

    A spec has one line per field, so at most ``len(fields)`` distinct
    positions are brought to the driver; repeated copies of a line count
    once, and a spec with more positions than fields is an error.
    """
    rows = (spec_lines.where(F.col(name_col) == spec_name)
            .select(F.col(position_col).cast("int").alias("position"),
                    F.col(line_col).alias("line"))
            .distinct()
            .limit(len(fields) + 1)
            .collect())
    if not rows:
        raise ValueError(f"no spec lines named {spec_name!r}")
    if len(rows) > len(fields):
        raise ValueError(f"spec {spec_name!r} has more lines than the "
                         f"{len(fields)} record fields")
    return ColumnSpec.from_lines(spec_name, [(r.position, r.line) for r in rows], fields)
