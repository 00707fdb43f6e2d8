"""Rules that also need an item to be missing: who buys A without b buys C."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rulegrove.functions.expressions import canonical_items
from rulegrove.operators.rules import enumerate_rules, rule_confidence
from rulegrove.operators.supports import count_itemsets
from rulegrove.session import materialize


def _with(items: str | Column) -> Column:
    return canonical_items(F.concat(items, F.array("absent_item")))


def absence_rules(baskets: DataFrame, frequent: DataFrame, min_support: int, min_confidence: float) -> DataFrame:
    """antecedent, absent_item, consequent, support, confidence, base_confidence.

    ``frequent`` holds all itemsets with at least ``min_support`` baskets.  A
    rule stays if it holds in that many baskets without the absent item, reaches
    ``min_confidence`` among them and beats the same rule over all baskets.

    The baskets without an item are those of an itemset less those of the
    itemset with the item, so only unions of a frequent itemset and a frequent
    item are counted.
    """
    # A frequent item takes its share of the items in all baskets, so there are
    # at most (average basket size) / (minimum share) of them.
    names = [r[0] for r in frequent.where(F.size("items") == 1).select(F.col("items")[0]).collect()]
    if not names:
        names = [""]
    every = F.array(*map(F.lit, names))
    unions = frequent.select("items", F.explode(F.array_except(every, "items")).alias("absent_item")).select(_with("items").alias("items"))
    both = materialize(count_itemsets(baskets, materialize(unions.distinct(), "unions")).where("support > 0"), "union-supports")

    def held(items: str | Column, name: str) -> tuple[DataFrame, Column]:
        return both.select(F.col("items").alias(f"_{name}"), F.col("support").alias(name)), F.col(f"_{name}") == _with(items)

    whole = F.concat("antecedent", "consequent")
    rules = rule_confidence(enumerate_rules(frequent), frequent).select(
        "antecedent", "consequent", "antecedent_support", F.col("support").alias("rule_support"),
        F.col("confidence").alias("base_confidence"), F.explode(F.array_except(every, whole)).alias("absent_item"))
    support = F.col("rule_support") - F.coalesce("whole_and_item", F.lit(0))
    # Where no basket of the antecedent holds the item, its absence says nothing.
    return (rules.join(*held("antecedent", "antecedent_and_item")).join(*held(whole, "whole_and_item"), "left")
            .select("antecedent", "absent_item", "consequent", support.alias("support"),
                    F.try_divide(support, F.col("antecedent_support") - F.col("antecedent_and_item")).alias("confidence"), "base_confidence")
            .where((F.col("support") >= min_support) & (F.col("confidence") >= min_confidence)
                   & (F.col("confidence") > F.col("base_confidence"))))
