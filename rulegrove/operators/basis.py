"""The smallest set of rules from which all others follow.

Many itemsets are held by exactly the same baskets.  The largest of them is
their closure, the smallest are its generators.  Rules from a generator to its
closure (always true) and from there to the next larger closed itemsets are
enough: every other rule's confidence is a product of theirs.

All of it is read off one table of steps: a frequent itemset, one more item, and
the closure of both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulegrove.session import materialize


def _steps(frequent: DataFrame) -> DataFrame:
    """``items, support, item, larger, larger_support``: frequent itemsets and those with one item less."""
    larger = frequent.where(F.size("items") >= 2).select(
        F.col("items").alias("larger"), F.col("support").alias("larger_support"), F.explode("items").alias("item"))
    return larger.withColumn("items", F.array_remove("larger", F.col("item"))).join(frequent, "items")


def rule_basis(frequent: DataFrame, min_confidence: float) -> DataFrame:
    """antecedent, consequent, support, confidence of the rules in the basis.

    ``frequent`` holds every frequent itemset with its support.
    """
    steps = materialize(_steps(frequent), "itemset-steps")
    same = steps.where("larger_support = support")
    more = same.groupBy("items").agg(F.collect_set("item").alias("_more"))
    closures = materialize(frequent.join(more, "items", "left").select(
        "items", "support", F.array_sort(F.concat("items", F.coalesce("_more", F.array().cast("array<string>")))).alias("closure")), "closures")
    generators = closures.join(same.select(F.col("larger").alias("items")).distinct(), "items", "left_anti")

    # From a closed itemset, a closure is next if all items it adds lead there by themselves.
    closed = closures.where(F.size("items") == F.size("closure")).select("items")
    upward = (steps.join(closed, "items", "left_semi").select(F.col("items").alias("closure"), "item", F.col("larger").alias("_larger"))
              .join(closures.select(F.col("items").alias("_larger"), F.col("closure").alias("target"),
                                    F.col("support").alias("target_support")), "_larger"))
    covers = (upward.groupBy("closure", "target", "target_support").count()
              .where(F.col("count") == F.size("target") - F.size("closure")).drop("count"))

    exact = generators.where(F.size("closure") > F.size("items")).select(
        "items", "support", F.col("closure").alias("target"), F.col("support").alias("target_support"))
    partial = generators.join(covers, "closure").select("items", "support", "target", "target_support")
    return exact.union(partial).select(
        F.col("items").alias("antecedent"), F.array_except("target", "items").alias("consequent"),
        F.col("target_support").alias("support"), (F.col("target_support") / F.col("support")).alias("confidence")) \
        .where(F.col("confidence") >= min_confidence)
