"""Basket lines: comma-separated item names, one basket per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rulegrove.functions.expressions import canonical_items, split_items


def parse_basket_lines(df: DataFrame, *, line_col: str = "line",
                       keep: list[str] | None = None) -> DataFrame:
    """Baskets of distinct items, sorted by code point.

    Empty tokens are skipped; items are neither trimmed nor case-folded, so
    ``' milk'`` and ``'Milk'`` differ from ``'milk'``.  Lines that are NULL or
    give no token yield no row.  ``n_tokens`` counts the non-empty tokens
    before repeats are removed.
    """
    keep = list(keep if keep is not None else [c for c in df.columns if c != line_col])
    tokens = split_items(line_col)
    return (df.select(*keep, tokens.alias("_tokens"))
            .where(F.size("_tokens") > 0)
            .select(*keep, canonical_items("_tokens").alias("items"),
                    F.size("_tokens").alias("n_tokens")))


def distinct_baskets(df: DataFrame) -> DataFrame:
    """One row per basket id, for rows whose redelivered copies are exact.

    With exact copies one row per id is a whole-row ``distinct``: a hash
    aggregate keyed by the row itself, which collapses copies on the map
    side and needs no sort (keeping "any row per id" of string columns
    would plan a sort-based aggregate instead).
    """
    return df.distinct()


def read_baskets(spark: SparkSession, path: str) -> DataFrame:
    """Scan text files of basket lines into ``items`` arrays."""
    return parse_basket_lines(spark.read.text(path), line_col="value", keep=[])
