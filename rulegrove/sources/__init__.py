"""Scans and sinks: column specs, delimited record lines, basket lines,
stored itemset lines, and the text forms written back out."""

from rulegrove.sources.baskets import distinct_baskets, parse_basket_lines, read_baskets
from rulegrove.sources.itemsets import (
    itemset_line_status,
    parse_itemset_lines,
    quarantined_itemset_lines,
    read_itemsets,
)
from rulegrove.sources.records import parse_record_lines, read_records, split_record_line
from rulegrove.sources.sinks import write_baskets, write_itemsets, write_rules
from rulegrove.sources.specs import load_spec

__all__ = [
    "distinct_baskets",
    "itemset_line_status",
    "load_spec",
    "parse_basket_lines",
    "parse_itemset_lines",
    "parse_record_lines",
    "quarantined_itemset_lines",
    "read_baskets",
    "read_itemsets",
    "read_records",
    "split_record_line",
    "write_baskets",
    "write_itemsets",
    "write_rules",
]
