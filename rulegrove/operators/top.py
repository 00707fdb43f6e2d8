"""The most frequent itemsets, without a minimum support to choose.

The threshold starts at a floor and rises while mining: it is always the
support of the k-th best itemset found so far.  Pairs of the most frequent items
come first, so it is high before the many rare items are looked at.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rulegrove.operators.itemsets import item_counts, occurring_pairs
from rulegrove.operators.supports import count_itemsets, next_candidates
from rulegrove.session import materialize


def _raised(found: DataFrame, k: int, least: int) -> int:
    """The support of the k-th best itemset, or ``least`` while there are fewer."""
    row = found.orderBy(F.desc("support")).limit(k).agg(F.count("*"), F.min("support")).first()
    return max(least, row[1]) if row[0] == k else least


def top_itemsets(baskets: DataFrame, k: int = 100, floor: int = 5) -> DataFrame:
    """``items, support, rank`` of the ``k`` most frequent itemsets of two or more items.

    ``rank`` is 1 plus the number of itemsets with a higher support; tied ones
    share it and are all kept.  Itemsets in fewer than ``floor`` baskets never count.
    """
    singles = materialize(item_counts(baskets, min_support=floor), "item-supports")
    least, n_items = floor, 2 * math.ceil(math.sqrt(2 * k))
    while True:
        best = singles.where(F.col("support") >= least).orderBy(F.desc("support"), "item").limit(n_items)
        parts, pairs = occurring_pairs(baskets, materialize(best, "best-items"))
        level = materialize(pairs.where(F.col("support") >= least), "best-pairs")
        least = _raised(level, k, least)
        eligible = singles.where(F.col("support") >= least).count()
        if n_items >= eligible:
            break
        n_items = min(4 * n_items, eligible)
    found = level = level.where(F.col("support") >= least)
    while True:
        larger = materialize(next_candidates(level), "candidates")
        if larger.isEmpty():
            break
        level = materialize(count_itemsets(parts, larger).where(F.col("support") >= least), "best-larger")
        found = found.union(level)
        least = _raised(found, k, least)
        level = level.where(F.col("support") >= least)
    found = found.where(F.col("support") >= least)
    # At most k different supports are left.
    higher = Window.orderBy(F.desc("support")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = found.groupBy("support").count().select(
        "support", (F.coalesce(F.sum("count").over(higher), F.lit(0)) + 1).cast("int").alias("rank"))
    return found.join(ranks, "support").select("items", "support", "rank")
