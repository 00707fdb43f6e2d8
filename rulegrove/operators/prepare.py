"""Apply a column spec to records: quote removal, deleted columns, integer
binning, domain tests, whole-row rejection, deduplication and baskets.

All of it is one projection, one filter and, when rows are deduplicated,
one hash aggregate that combines on the map side.  Deduplication compares
the prepared values by position, after binning and column removal, so two
records that differ only in deleted or same-bin fields count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rulegrove.functions.expressions import canonical_items, strip_quotes as _strip
from rulegrove.functions.spec import ColumnRule, ColumnSpec


def strip_quotes(df: DataFrame, fields: list[str]) -> DataFrame:
    """Remove every double quote from each of ``fields``."""
    return df.withColumns({f: _strip(f) for f in fields})


def drop_columns(df: DataFrame, spec: ColumnSpec) -> DataFrame:
    """Drop the fields the spec marks ``Delete``, without looking at them."""
    return df.drop(*[r.field for r in spec.rules if not r.kept])


def discretize(df: DataFrame, column: str, rule: ColumnRule,
               output: str | None = None) -> DataFrame:
    """Add the label of the first matching bin of ``rule`` (NULL if none)."""
    return df.withColumn(output or f"{column}_label", rule.bin_label(F.col(column)))


def validate_domain(df: DataFrame, column: str, rule: ColumnRule,
                    output: str = "valid") -> DataFrame:
    """Add whether the quote-free value is exactly one of the domain values."""
    return df.withColumn(output, rule.in_domain(F.col(column)))


def prepared_values(spec: ColumnSpec, qualify: bool = False) -> Column:
    """The kept values in field order, as ``array<string>``; an element is
    NULL where its field is invalid.  With ``qualify`` each item is
    ``field=value`` so equal values of different fields stay apart."""
    values = []
    for r in spec.kept:
        v = r.prepared_value(F.col(r.field))
        values.append(F.concat(F.lit(f"{r.field}="), v) if qualify else v)
    return F.array(*values)


def _all_valid(values: str) -> Column:
    return F.forall(F.col(values), lambda v: v.isNotNull())


def drop_invalid(df: DataFrame, spec: ColumnSpec, keep: list[str],
                 qualify: bool = False) -> DataFrame:
    """The records whose every kept field passes, as ``keep + [row_values]``.

    The one-row ``explode`` makes Spark prepare a record once; without it, the
    test of the values would prepare them again.
    """
    return (df.select(*keep, F.explode(F.array(prepared_values(spec, qualify))).alias("row_values"))
            .where(_all_valid("row_values")))


def prepare(df: DataFrame, spec: ColumnSpec, *, batch_cols: list[str] | None = None,
            dedupe: bool = True, copies: bool = False) -> DataFrame:
    """Valid prepared rows, one copy of each per batch when ``dedupe``.

    ``batch_cols`` are the columns that delimit a batch (none for the whole
    table as one batch).  With ``copies`` the number of valid records giving
    each row is kept.
    """
    batch_cols = list(batch_cols or [])
    valid = drop_invalid(df, spec, batch_cols)
    if not dedupe:
        return valid
    if copies:
        return valid.groupBy(*batch_cols, "row_values").agg(F.count(F.lit(1)).alias("copies"))
    return valid.distinct()


def to_baskets(prepared: DataFrame, *, values_col: str = "row_values",
               keep: list[str] | None = None) -> DataFrame:
    """Each prepared row as the set of its values (``items``) and the number
    of kept values before repeats are removed (``width``)."""
    keep = list(keep if keep is not None else [c for c in prepared.columns])
    return prepared.select(*keep, canonical_items(values_col).alias("items"),
                           F.size(values_col).alias("width"))


def rejections(df: DataFrame, spec: ColumnSpec, keep: list[str]) -> DataFrame:
    """One row per record with an invalid kept field: the lowest failing
    ``position``, its ``field``, the ``reason`` and the ``raw`` stored value."""
    checks = [F.struct(F.lit(r.position).alias("position"), F.lit(r.field).alias("field"),
                       r.rejection_reason(F.col(r.field)).alias("reason"),
                       F.col(r.field).alias("raw"))
              for r in spec.kept]
    failures = F.filter(F.array(*checks), lambda c: c["reason"].isNotNull())
    return (df.select(*keep, failures.alias("_failures"))
            .where(F.size("_failures") > 0)
            .select(*keep, F.col("_failures")[0].alias("_first"))
            .select(*keep, "_first.position", "_first.field", "_first.reason", "_first.raw"))
