"""Pairs of rare items that are mostly bought together, which any minimum support hides.

Each item keeps the smallest of several hashes of its baskets.  Two items agree on
one of them as often as their baskets overlap, so similar items agree somewhere
almost surely.  Agreement means that one basket holds both, so no group of items
that agree is larger than a basket.  The pairs found this way are then counted
exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulegrove.operators.supports import count_itemsets
from rulegrove.session import materialize

# With a similarity of 0.2, a pair is missed with a chance of 0.8^32, about 1 in 1,260.
HASHES = 32


def rare_pairs(baskets: DataFrame, min_support: int, min_similarity: float, floor: int = 5, id_col: str = "basket_id",
               hashes: int = HASHES) -> DataFrame:
    """first_item, second_item, support, similarity of the similar pairs below ``min_support``.

    An item is rare if at least ``floor`` and fewer than ``min_support`` baskets
    hold it.  The similarity is the number of baskets with both items over the
    number with at least one.  Values are exact; a pair at the lowest similarity
    is found with a chance of ``1 - (1 - min_similarity) ** hashes``.
    """
    smallest = [F.min(F.xxhash64(id_col, F.lit(i))) for i in range(hashes)]
    rare = materialize(
        baskets.select(id_col, F.explode("items").alias("item")).groupBy("item")
        .agg(F.count("*").alias("support"), F.array(*smallest).alias("hashes"))
        .where(F.col("support").between(floor, min_support - 1)), "rare-items")
    agreed = rare.select("item", F.posexplode("hashes").alias("_i", "_hash"))
    pairs = (agreed.join(agreed.withColumnRenamed("item", "_other"), ["_i", "_hash"]).where("item < _other")
             .select(F.array("item", "_other").alias("items")).distinct())
    both = count_itemsets(baskets, materialize(pairs, "likely-pairs"))

    def one(name: str) -> DataFrame:
        return rare.select(F.col("item").alias(name), F.col("support").alias(f"_{name}"))

    either = F.col("_first_item") + F.col("_second_item") - F.col("support")
    return (both.select(F.col("items")[0].alias("first_item"), F.col("items")[1].alias("second_item"), "support")
            .join(one("first_item"), "first_item").join(one("second_item"), "second_item")
            .select("first_item", "second_item", "support", (F.col("support") / either).alias("similarity"))
            .where(F.col("similarity") >= min_similarity))
