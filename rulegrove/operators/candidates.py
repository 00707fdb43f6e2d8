"""Candidate operators of level-wise mining, usable on their own.

* ``extend_candidates``: each frequent (k-1)-itemset followed by every
  frequent item sorting after its last item (ordered extension);
* ``prune_candidates``: keep candidates whose every (k-1)-subset is frequent;
* ``count_support``: the baskets containing each chosen itemset.

Ordered extension is an inequality between an itemset's last item and the
frequent items.  It is computed without a theta join: the frequent items get
consecutive ranks in a distributed sort, each itemset expands to the rank
range after its last item, and an equi-join on the rank gives the items.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rulegrove.operators.itemsets import item_counts
from rulegrove.operators.supports import count_itemsets
from rulegrove.session import materialize


def dense_index(df: DataFrame, col: str, name: str = "idx") -> DataFrame:
    """Number the distinct values of ``col`` 1, 2, ... in ascending order.

    The values are range-partitioned, numbered inside each partition, and
    shifted by the sizes of the earlier partitions; only the per-partition
    sizes (one row per partition) are combined in one place.
    """
    values = df.select(col).distinct()
    ranged = (values.repartitionByRange(col)
              .withColumn("_part", F.spark_partition_id()))
    local = materialize(
        ranged.withColumn("_local", F.row_number().over(
            Window.partitionBy("_part").orderBy(col))), "dense-index")
    sizes = local.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (local.join(F.broadcast(offsets), "_part")
            .select(col, (F.col("_offset") + F.col("_local")).alias(name)))


def extend_candidates(previous: DataFrame, items: DataFrame) -> DataFrame:
    """``previous.items`` followed by each item of ``items`` (column
    ``item``) that sorts after its last item; every candidate once."""
    ranked = materialize(dense_index(items, "item"), "ranked-items")
    n = ranked.count()
    ranks = ranked
    last = (previous.select("items", F.element_at("items", -1).alias("item"))
            .join(ranks, "item")
            .select("items", F.col("idx").alias("_last")))
    expanded = last.select(
        "items", F.explode(F.sequence(F.col("_last") + 1, F.greatest(F.lit(n), F.col("_last") + 1)))
        .alias("idx")).where(F.col("idx") <= n)
    return (expanded.join(ranks, "idx")
            .select(F.concat("items", F.array("item")).alias("items")))


def extension_counts(previous: DataFrame, items: DataFrame) -> int:
    """How many candidates ordered extension would give, without building them."""
    ranked = dense_index(items, "item")
    n = ranked.count()
    last = (previous.select(F.element_at("items", -1).alias("item"))
            .join(ranked, "item"))
    row = last.agg(F.sum(F.lit(n) - F.col("idx")).alias("c")).first()
    return int(row["c"] or 0)


def prune_candidates(candidates: DataFrame, previous: DataFrame,
                     group_cols: list[str] | None = None) -> DataFrame:
    """Candidates whose every subset without one item is in ``previous``."""
    g = list(group_cols or [])
    k = F.size("items")
    subsets = candidates.select(
        *g, "items",
        F.explode(F.transform(F.sequence(F.lit(1), k),
                              lambda i: F.concat(F.slice("items", 1, i - 1),
                                                 F.slice("items", i + 1, k)))).alias("_sub"))
    known = previous.select(*g, F.col("items").alias("_sub"))
    failing = subsets.join(known, [*g, "_sub"], "left_anti").select(*g, "items")
    return candidates.join(failing, [*g, "items"], "left_anti")


def with_rarest_item(sets: DataFrame, baskets: DataFrame, col: str,
                     group_cols: list[str] | None = None) -> DataFrame:
    """Add ``_key`` to rows with an item array: its item in the fewest baskets.

    A basket can only hold all of the array if it holds that item, so joining
    baskets on it alone meets every match and few others.
    """
    g = list(group_cols or [])
    counts = item_counts(baskets, group_cols=g)
    keys = (sets.select(*g, col).distinct().select(*g, col, F.explode(col).alias("item"))
            .join(counts, [*g, "item"], "left").groupBy(*g, col)
            .agg(F.min_by("item", F.struct(F.coalesce("support", F.lit(0)), "item")).alias("_key")))
    return sets.join(keys, [*g, col])


def holds_all(items: str, wanted: str) -> Column:
    """Whether array ``items`` holds every item of array ``wanted``."""
    return F.size(F.array_except(wanted, items)) == 0


def count_support(baskets: DataFrame, chosen: DataFrame, *,
                  group_cols: list[str] | None = None,
                  by: list[str] | None = None) -> DataFrame:
    """Support of each chosen itemset.

    ``group_cols`` pair chosen itemsets with the baskets of their own group
    (0 when no basket holds one).  ``by`` instead splits the count of each
    chosen itemset by basket columns with few values and gives only non-zero rows.

    All itemsets are counted in one pass with a bitmap of baskets for each item
    (``operators.supports``).  Only counts are shuffled.
    """
    g = list(group_cols or [])
    by = list(by or [])
    sets = chosen.select(*g, "items").where(F.size("items") > 0).distinct()
    if by:
        parts = baskets.select(*g, *by).distinct()
        sets = sets.join(parts, g) if g else sets.crossJoin(parts)
    counts = count_itemsets(baskets, materialize(sets, "chosen-itemsets"), group_cols=[*g, *by])
    counts = counts.select(*g, "items", *by, "support")
    return counts.where(F.col("support") > 0) if by else counts
