"""Association rules with consequents of any length.

Each frequent k-itemset X yields its 2^k - 2 splits into a non-empty
antecedent A and consequent X \\ A; the confidence is support(X) divided by
support(A), looked up by an equi-join on the sorted antecedent array (never
by substring matching).  Confidence is the only measure.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rulegrove.operators.candidates import holds_all, with_rarest_item
from rulegrove.operators.itemsets import item_counts
from rulegrove.session import materialize


# Masks are produced in two nested explodes of at most 2^_CHUNK_BITS values,
# so no single generated array grows with the itemset size.
_CHUNK_BITS = 10


def _shift(bits: Column) -> Column:
    """``1 << bits`` as a long, for a column of bit counts."""
    return F.pow(F.lit(2), bits).cast("long")


def enumerate_rules(itemsets: DataFrame, *, group_cols: list[str] | None = None) -> DataFrame:
    """Every split of each itemset of two or more items.

    Output: ``group_cols``, ``antecedent``, ``consequent`` (both sorted),
    ``support`` (the whole itemset's).
    """
    g = list(group_cols or [])
    k = F.size("items").cast("long")
    low_bits = F.least(k, F.lit(_CHUNK_BITS))
    high_bits = k - low_bits
    with_parts = (itemsets.where(F.size("items") >= 2)
                  .select(*g, "items", "support",
                          F.explode(F.sequence(F.lit(0).cast("long"),
                                               _shift(high_bits) - 1)).alias("_hi"),
                          low_bits.alias("_lb")))
    masks = (with_parts
             .select(*g, "items", "support", "_hi", "_lb",
                     F.explode(F.sequence(F.lit(0).cast("long"),
                                          _shift(F.col("_lb")) - 1)).alias("_lo"))
             .select(*g, "items", "support",
                     (F.col("_hi") * _shift(F.col("_lb")) + F.col("_lo")).alias("_mask"))
             .where((F.col("_mask") >= 1)
                    & (F.col("_mask") <= _shift(F.size("items")) - 2)))
    return masks.select(
        *g,
        F.expr("filter(items, (x, i) -> (shiftright(_mask, i) & 1) = 1)").alias("antecedent"),
        F.expr("filter(items, (x, i) -> (shiftright(_mask, i) & 1) = 0)").alias("consequent"),
        "support")


def rule_confidence(rules: DataFrame, itemsets: DataFrame, *,
                    group_cols: list[str] | None = None,
                    n_itemsets: int | None = None) -> DataFrame:
    """Add ``antecedent_support`` and ``confidence`` by joining the
    antecedent to the itemset table; a rule whose antecedent is missing
    from the table gives no row."""
    g = list(group_cols or [])
    lookup = (itemsets.select(*g, F.col("items").alias("antecedent"),
                        F.col("support").alias("antecedent_support")))
    return (rules.join(lookup, [*g, "antecedent"])
            .withColumn("confidence",
                        F.col("support").cast("double") / F.col("antecedent_support").cast("double")))


def association_rules(itemsets: DataFrame, min_confidence: float, *,
                      group_cols: list[str] | None = None,
                      n_itemsets: int | None = None, keep_supports: bool = False) -> DataFrame:
    """Rules with ``confidence >= min_confidence`` (inclusive)."""
    g = list(group_cols or [])
    scored = rule_confidence(enumerate_rules(itemsets, group_cols=g), itemsets,
                             group_cols=g, n_itemsets=n_itemsets)
    kept = scored.where(F.col("confidence") >= F.lit(float(min_confidence)))
    cols = [*g, "antecedent", "consequent"]
    if keep_supports:
        cols += ["support", "antecedent_support"]
    return kept.select(*cols, "confidence")


def top_rules_per_consequent(rules: DataFrame, n: int = 3) -> DataFrame:
    """Rules whose rank within their consequent is at most ``n``; the rank is
    1 + the number of rules of that consequent with a strictly higher
    confidence, so ties share a rank and are all kept.

    The ranking runs over ``(consequent, confidence)`` pairs counted on the
    map side first, so a consequent holding a large share of the rules
    sorts only its distinct confidences; the rules then join the kept
    pairs (at most ``n`` per consequent).
    """
    from pyspark.sql.window import Window

    values = rules.groupBy("consequent", "confidence").agg(F.count(F.lit(1)).alias("_n"))
    higher = (Window.partitionBy("consequent").orderBy(F.col("confidence").desc())
              .rowsBetween(Window.unboundedPreceding, -1))
    rank = (F.coalesce(F.sum("_n").over(higher), F.lit(0)) + 1).cast("int")
    kept = values.withColumn("rank", rank).where(F.col("rank") <= n).drop("_n")
    return (rules.join(kept, ["consequent", "confidence"])
            .select("consequent", "antecedent", "confidence", "rank"))


def recommend(baskets: DataFrame, rules: DataFrame, *, id_col: str = "basket_id") -> DataFrame:
    """Items that applying rules predict and the basket lacks.

    A rule applies when the basket holds all of its antecedent.  A basket meets
    the rules whose antecedent's rarest item it holds; the rest is tested on its
    array.  The score of an item is the highest confidence among applying rules
    whose consequent holds it.
    """
    keyed = materialize(with_rarest_item(
        rules.select("antecedent", "consequent", "confidence"), baskets, "antecedent"), "keyed-rules")
    held = baskets.select(id_col, "items", F.explode(F.array_distinct("items")).alias("_key"))
    return (held.join(keyed, "_key").where(holds_all("items", "antecedent"))
            .select(id_col, "confidence", F.explode(F.array_except("consequent", "items")).alias("item"))
            .groupBy(id_col, "item").agg(F.max("confidence").alias("score")))


def recommendation_hits(baskets: DataFrame, rules: DataFrame) -> DataFrame:
    """``item, baskets, hits, wrong``: how well rules suggest the items of baskets.

    Each item of a basket is hidden in turn.  A rule suggests an item of its
    consequent if the basket's other items hold its whole antecedent.  ``hits``
    are the baskets with the item to which it is suggested, ``wrong`` those
    without it.  An item counts once per basket.
    """
    keyed = materialize(with_rarest_item(rules.select("antecedent", "consequent").distinct(), baskets, "antecedent"), "keyed-rules")
    numbered = materialize(baskets.select(F.monotonically_increasing_id().alias("_basket"), F.array_distinct("items").alias("items")),
                           "numbered-baskets")
    # An item of the consequent is never in the antecedent, so hiding it leaves the antecedent whole.
    suggested = (numbered.select("_basket", "items", F.explode("items").alias("_key")).join(keyed, "_key")
                 .where(holds_all("items", "antecedent"))
                 .select("_basket", F.explode(F.transform("consequent", lambda x: F.struct(
                     x.alias("item"), F.array_contains("items", x).alias("held")))).alias("_s"))
                 .select("_basket", "_s.item", "_s.held").distinct())
    counts = suggested.groupBy("item").agg(F.count_if("held").alias("hits"), F.count_if(~F.col("held")).alias("wrong"))
    zero = F.lit(0).cast("long")
    return (item_counts(numbered).join(counts, "item", "full_outer")
            .select("item", F.coalesce("support", zero).alias("baskets"), F.coalesce("hits", zero).alias("hits"),
                    F.coalesce("wrong", zero).alias("wrong")))
