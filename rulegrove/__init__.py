"""rulegrove: incremental frequent-itemset and association-rule mining on Spark.

Records are cleaned, binned, validated and deduplicated by a column spec,
turned into baskets, mined level by level, merged into a carried state of
supports without rereading old records, and turned into rules whose
consequents may hold any number of items.  Every step is a DataFrame
transformation, so the same code runs in batch jobs and inside Structured
Streaming ``foreachBatch``.
"""

from rulegrove.operators.itemsets import frequent_itemsets, item_counts
from rulegrove.operators.prepare import prepare, to_baskets
from rulegrove.operators.rules import association_rules, enumerate_rules
from rulegrove.operators.incremental import merge_itemsets, update_itemsets

__all__ = [
    "association_rules",
    "enumerate_rules",
    "frequent_itemsets",
    "item_counts",
    "merge_itemsets",
    "prepare",
    "to_baskets",
    "update_itemsets",
]
