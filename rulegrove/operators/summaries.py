"""Summaries of a frequent-itemset table: counts per size, maximal and
closed itemsets, and subset-support checks of stored states.

Frequent itemsets are closed under subsets, so an itemset has a frequent
strict superset (of equal support) exactly when it has one with one more
item.  Each test therefore only needs the subsets that drop one item of each
itemset: linear in the table, never a pairing of itemsets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _drop_one(items: str = "items"):
    k = F.size(items)
    return F.transform(F.sequence(F.lit(1), k),
                       lambda i: F.concat(F.slice(items, 1, i - 1), F.slice(items, i + 1, k)))


def one_smaller_subsets(itemsets: DataFrame, group_cols: list[str] | None = None) -> DataFrame:
    """``group_cols, items, support, subset`` for every itemset of two or
    more items and every subset without one of its items."""
    g = list(group_cols or [])
    return (itemsets.where(F.size("items") >= 2)
            .select(*g, "items", "support", F.explode(_drop_one()).alias("subset")))


def itemsets_per_level(itemsets: DataFrame) -> DataFrame:
    return (itemsets.groupBy(F.size("items").alias("size"))
            .agg(F.count(F.lit(1)).alias("itemsets"),
                 F.max("support").alias("max_support"),
                 F.min("support").alias("min_support")))


def maximal_itemsets(itemsets: DataFrame, group_cols: list[str] | None = None) -> DataFrame:
    """Itemsets with no frequent strict superset."""
    g = list(group_cols or [])
    covered = one_smaller_subsets(itemsets, g).select(*g, F.col("subset").alias("items"))
    return itemsets.join(covered, [*g, "items"], "left_anti")


def closed_itemsets(itemsets: DataFrame, group_cols: list[str] | None = None) -> DataFrame:
    """Itemsets with no strict superset of the same support."""
    g = list(group_cols or [])
    covered = one_smaller_subsets(itemsets, g).select(*g, F.col("subset").alias("items"), "support")
    return itemsets.join(covered, [*g, "items", "support"], "left_anti")


def subset_violations(itemsets: DataFrame, group_cols: list[str] | None = None) -> DataFrame:
    """Pairs of an itemset and a one-smaller subset that is missing or has a
    smaller support; a state built by mining has none."""
    g = list(group_cols or [])
    subsets = one_smaller_subsets(itemsets, g)
    known = itemsets.select(*g, F.col("items").alias("subset"), F.col("support").alias("subset_support"))
    return (subsets.join(known, [*g, "subset"], "left")
            .where(F.col("subset_support").isNull() | (F.col("subset_support") < F.col("support")))
            .select(*g, "items", "support", "subset", "subset_support"))
