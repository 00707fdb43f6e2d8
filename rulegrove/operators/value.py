"""Groups of items by the value they bring together, not by how often they are bought.

A larger group can be worth more than the groups inside it, so value alone prunes
nothing.  What does is a bound: the group's value plus that of all later items in
the same baskets.  No group that extends it by later items can be worth more.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulegrove.session import materialize

# To write and read an occurrence takes about as long as to make this many.
WRITE_COST = 5


def valuable_groups(lines: DataFrame, min_share: float) -> DataFrame:
    """items, baskets, value of every group that brings ``min_share`` of the total value.

    ``lines`` has ``basket, item, value``.  A group's value is that of its own
    items in the baskets that hold all of them.
    """
    lines = lines.groupBy("basket", "item").agg(F.sum("value").alias("value"))
    baskets = lines.groupBy("basket").agg(F.array_sort(F.collect_list(F.struct("item", "value"))).alias("later"))
    baskets = materialize(baskets.select("later"), "basket-values")
    # An occurrence is a group in one basket, with what it is worth there and the items after its last.
    level = baskets.select(F.array().cast("array<string>").alias("items"), F.lit(0.0).alias("value"), "later")
    found, least, made = [], None, 0
    while True:
        longer = level.select("items", "value", "later", F.posexplode("later").alias("_i", "_next")).select(
            F.concat("items", F.array("_next.item")).alias("items"), (F.col("value") + F.col("_next.value")).alias("value"),
            F.slice("later", F.col("_i") + 2, F.size("later")).alias("later"))
        rest = F.aggregate("later", F.lit(0.0), lambda total, x: total + F.greatest(x["value"], F.lit(0.0)))
        sums = materialize(longer.groupBy("items").agg(
            F.count("*").alias("baskets"), F.sum("value").alias("value"), F.sum(F.col("value") + rest).alias("bound"),
            F.count_if(F.size("later") > 0).alias("unfinished")), "group-values")
        if least is None:  # the single items hold the total value
            least = min_share * (sums.agg(F.sum("value")).first()[0] or 0.0)
        found.append(sums.where(F.col("value") >= least).select("items", "baskets", "value"))
        # A little slack keeps rounded sums from cutting off a group at the limit.
        is_open = (F.col("unfinished") > 0) & (F.col("bound") >= least - abs(least) * 1e-9)
        unfinished, groups, occurrences = sums.agg(
            F.count_if(F.col("unfinished") > 0), F.count_if(is_open), F.sum(F.when(is_open, F.col("unfinished")))).first()
        if not groups:
            return reduce(DataFrame.union, found)
        level = longer.where(F.size("later") > 0)
        made += occurrences
        # The next passes make the occurrences again, unless some can be left out or that takes longer than to read them.
        if groups < unfinished or made > WRITE_COST * occurrences:
            level = materialize(level.join(sums.where(is_open).select("items"), "items", "left_semi"), "group-occurrences")
            made = 0
