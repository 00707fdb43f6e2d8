"""Column expressions shared by the operators; all of them are built-in
Spark SQL functions, so they stay inside whole-stage code generation."""

from rulegrove.functions.expressions import (
    canonical_items,
    double_text,
    is_plain_integer,
    itemset_text,
    rule_text,
    split_items,
    strip_quotes,
)
from rulegrove.functions.spec import Bin, ColumnRule, ColumnSpec, parse_spec_line

__all__ = [
    "Bin",
    "ColumnRule",
    "ColumnSpec",
    "canonical_items",
    "double_text",
    "is_plain_integer",
    "itemset_text",
    "parse_spec_line",
    "rule_text",
    "split_items",
    "strip_quotes",
]
