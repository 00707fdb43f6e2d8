"""Exact frequent itemsets of all baskets received so far, after every batch.

Nothing is merged with loss: each itemset is counted once per batch, and running
sums over the batches give its support at any of them.  An itemset is frequent
at a batch only if its subsets are, so the levels are pruned batch by batch.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rulegrove.operators.candidates import count_support
from rulegrove.operators.itemsets import item_counts, min_support_column
from rulegrove.operators.supports import next_candidates
from rulegrove.session import materialize


def cumulative_itemsets(baskets: DataFrame, *, fraction: str, floor: int = 5,
                        batch_col: str = "batch_no") -> DataFrame:
    """``batch_col, items, support`` of the itemsets frequent after each batch.

    With N baskets up to a batch the minimum support is ``max(floor,
    ceil(fraction * N))``.  ``baskets`` is read once per level.
    """
    baskets = baskets.select(batch_col, F.array_distinct("items").alias("items"))
    n_so_far = F.sum("count").over(Window.orderBy(batch_col))  # one row per batch
    limits = baskets.groupBy(batch_col).count().select(
        batch_col, min_support_column(n_so_far, fraction, floor).alias("least")).collect()
    kind = dict(baskets.dtypes)[batch_col]

    def frequent(counts: DataFrame, size: int) -> DataFrame:
        """Running sums of per-batch counts, where they reach the minimum."""
        sums = [F.struct(F.lit(b).cast(kind).alias(batch_col), F.lit(least).alias("least"),
                         F.sum(F.when(F.col(batch_col) <= b, F.col("support"))).alias("support"))
                for b, least in limits]
        sums = F.array(*sums) if sums else F.array().cast(f"array<struct<{batch_col}:{kind},least:bigint,support:bigint>>")
        return materialize(
            counts.groupBy("items").agg(sums.alias("_sums")).select("items", F.explode("_sums").alias("_sum"))
            .where("_sum.support >= _sum.least").select(f"_sum.{batch_col}", "items", "_sum.support"),
            f"cumulative-{size}")

    levels = [frequent(item_counts(baskets, group_cols=[batch_col])
                       .select(batch_col, F.array("item").alias("items"), "support"), 1)]
    while not levels[-1].isEmpty():
        size = len(levels) + 1
        chosen = materialize(next_candidates(levels[-1], [batch_col]).select("items").distinct(), f"candidates-{size}")
        if chosen.isEmpty():
            break
        levels.append(frequent(count_support(baskets, chosen, by=[batch_col]), size))
    return reduce(DataFrame.unionByName, levels)
