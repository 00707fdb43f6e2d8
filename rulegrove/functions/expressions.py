"""Small column expressions: quote removal, integer tests, item arrays and
the text forms of itemsets and rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Digits after the point tried when writing a double as its shortest
# decimal; 17 significant digits always read back, 20 covers values down
# to about 1e-3 with room to spare.
_MAX_FRACTION_DIGITS = 20


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_quotes(c: str | Column) -> Column:
    """Remove every double quote (U+0022) wherever it stands."""
    return F.translate(_col(c), '"', "")


def is_plain_integer(c: str | Column) -> Column:
    """True when the text is an optional minus sign followed by ASCII digits."""
    return _col(c).rlike(r"^-?[0-9]+\z")


def split_items(c: str | Column) -> Column:
    """Comma-separated tokens with empty tokens removed, in input order."""
    return F.array_remove(F.split(_col(c), ",", -1), "")


def canonical_items(c: str | Column) -> Column:
    """The set of items as an array sorted ascending by code point.

    Spark compares strings by their UTF-8 bytes, which orders them by code
    point, so every ordering or repetition of one itemset maps to one key.
    """
    return F.array_sort(F.array_distinct(_col(c)))


def double_text(c: str | Column) -> Column:
    """The shortest fixed-point decimal that reads back as the same double,
    with at least one digit after the point (``1.0``, ``0.75``)."""
    value = _col(c)
    candidates = [
        F.when(F.format_string(f"%.{p}f", value).cast("double") == value,
               F.format_string(f"%.{p}f", value))
        for p in range(1, _MAX_FRACTION_DIGITS + 1)
    ]
    return F.coalesce(*candidates, value.cast("string"))


def itemset_text(items: str | Column, support: str | Column) -> Column:
    """``item,item<TAB>support``."""
    return F.concat(F.array_join(_col(items), ","), F.lit("\t"),
                    _col(support).cast("string"))


def rule_text(antecedent: str | Column, consequent: str | Column,
              confidence: str | Column) -> Column:
    """``{a,b}--->{c}<TAB>confidence`` with every space removed from the rule
    part; the confidence keeps its shortest decimal form."""
    rule = F.concat(F.lit("{"), F.array_join(_col(antecedent), ","),
                    F.lit("}--->{"), F.array_join(_col(consequent), ","),
                    F.lit("}"))
    return F.concat(F.translate(rule, " ", ""), F.lit("\t"),
                    double_text(confidence))
