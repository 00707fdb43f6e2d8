"""Approximate answers in bounded memory.

* ``heavy_items``: frequent items by lossy counting (Manku and Motwani, VLDB
  2002).  Each task lowers its counters as it reads on and keeps those above
  zero; Spark sums what is left per item.
* ``sampled_itemsets``: mine one sample, large enough for the threshold, and
  scale its counts up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulegrove.operators.itemsets import frequent_itemsets
from rulegrove.session import materialize


def lossy_counter(epsilon: float):
    """A ``mapInPandas`` function that counts the items of a task's baskets.

    After n baskets all counters together have been lowered by ``epsilon * n``
    at most, so no count falls short by more, and few items stay above zero.
    A row without an item gives the number of baskets.
    """

    def count(batches):
        import pandas as pd

        counters, seen, lowered = pd.Series(dtype="int64"), 0, 0
        for pdf in batches:
            counters = counters.add(pdf["items"].explode().value_counts(), fill_value=0).astype("int64")
            seen += len(pdf)
            step = int(epsilon * seen) - lowered
            counters, lowered = counters[counters > step] - step, lowered + step
        yield pd.DataFrame({"item": [None, *counters.index], "count": [seen, *counters]})

    return count


def heavy_items(baskets: DataFrame, *, min_fraction: float, epsilon: float) -> DataFrame:
    """Items whose estimated basket count reaches ``(min_fraction - epsilon) * N``.

    Every item with true support at least ``min_fraction * N`` is returned,
    none below ``(min_fraction - epsilon) * N``, and each estimate is within
    ``epsilon * N`` below the true support.  ``baskets`` is read once.
    """
    counts = baskets.select(F.array_distinct("items").alias("items")) \
        .mapInPandas(lossy_counter(epsilon), "item string, count bigint")
    estimates = materialize(counts.groupBy("item").agg(F.sum("count").alias("support_estimate")), "item-estimates")
    total = estimates.where("item is null").first()
    n = total.support_estimate if total else 0
    return estimates.where(F.col("item").isNotNull() & (F.col("support_estimate") >= (min_fraction - epsilon) * n))


def sampled_itemsets(baskets: DataFrame, min_support: int, *, seed: int = 17, error: float = 0.02,
                     least_support: int = 500) -> DataFrame:
    """Itemsets with an estimated support of at least ``min_support``.

    At the threshold, estimates stray by ``error`` (one standard deviation);
    this fixes the share of baskets to sample.  The cost of mining stops
    growing with the data.  Below ``least_support`` a few baskets more or less
    already matter, so such a table is mined whole and its counts are exact.
    """
    fraction = 1 / (1 + error**2 * min_support)
    if min_support < least_support:
        return frequent_itemsets(baskets, min_support).withColumnRenamed("support", "support_estimate")
    sample = materialize(baskets.sample(fraction=fraction, seed=seed), "basket-sample")
    found = frequent_itemsets(sample, round(min_support * fraction))
    return found.select("items", F.round(F.col("support") / F.lit(fraction)).cast("bigint").alias("support_estimate"))
