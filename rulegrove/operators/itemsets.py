"""Item counts and frequent itemsets of any size.

Support is an absolute count of baskets and every threshold is inclusive.
A basket is an ``items`` array; repeated items inside one basket count once.

The level-wise miner works for one table or for many groups at once (one
weekly batch, store or site per group, each with its own threshold), so a
table with many groups is mined in one distributed pass rather than one job
per group:

* level 1 counts ``explode(items)`` per group and item;
* candidates of level k come from joining the frequent (k-1)-itemsets on their
  first k-2 items; one survives only when every (k-1)-subset is frequent;
* all candidates of a level are counted in one pass over the baskets, with a
  bitmap of baskets for each item (``operators.supports``);
* where few itemsets are possible, those of all sizes above two share a pass.

Only itemsets and their counts are written between levels, never baskets or
occurrences, except where the groups have very many possible pairs: then the
baskets are first written without their infrequent items, and the pairs that
occur in them are counted.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rulegrove.operators.supports import BLOCK_SETS, FEW_SETS, count_itemsets, larger_candidates, next_candidates
from rulegrove.session import materialize, shuffle_partitions

ITEMS_TYPE = T.ArrayType(T.StringType())


def itemset_schema(group_fields: list[T.StructField] | None = None) -> T.StructType:
    return T.StructType(list(group_fields or []) + [
        T.StructField("items", ITEMS_TYPE), T.StructField("support", T.LongType())])


def min_support_count(n: int, fraction: float | str, floor: int = 5) -> int:
    """``max(floor, ceil(fraction * n))`` computed exactly in decimal."""
    frac = Decimal(str(fraction))
    product = Decimal(n) * frac
    ceil = int(product.to_integral_value(rounding="ROUND_CEILING"))
    return max(floor, ceil)


def min_support_column(n: Column, fraction: float | str, floor: int = 5) -> Column:
    """The same threshold as a column, in exact decimal arithmetic."""
    frac = F.lit(str(fraction)).cast("decimal(20,10)")
    return F.greatest(F.lit(floor).cast("bigint"),
                      F.ceil(n.cast("decimal(28,0)") * frac).cast("bigint"))


def basket_counts(baskets: DataFrame, group_cols: list[str]) -> DataFrame:
    """Number of baskets ``n`` per group (one row for no groups)."""
    if group_cols:
        return baskets.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("n"))
    return baskets.agg(F.count(F.lit(1)).alias("n"))


def relative_thresholds(baskets: DataFrame, group_cols: list[str],
                        fraction: float | str, floor: int = 5) -> DataFrame:
    """Per-group ``n`` and ``min_support = max(floor, ceil(fraction * n))``."""
    counts = basket_counts(baskets, group_cols)
    return counts.withColumn("min_support", min_support_column(F.col("n"), fraction, floor))


def item_counts(baskets: DataFrame, *, group_cols: list[str] | None = None,
                items_col: str = "items", min_support: int = 1) -> DataFrame:
    """Baskets containing each item, per group; counts are summed on the map
    side first and the threshold applies to the final sums only."""
    g = list(group_cols or [])
    counts = (baskets.select(*g, F.explode(F.array_distinct(items_col)).alias("item"))
              .groupBy(*g, "item").agg(F.count(F.lit(1)).alias("support")))
    return counts.where(F.col("support") >= min_support) if min_support > 1 else counts


def _apply_threshold(counts: DataFrame, thresholds: DataFrame | int, g: list[str]) -> DataFrame:
    if isinstance(thresholds, int):
        return counts.where(F.col("support") >= F.lit(thresholds))
    t = thresholds.select(*g, "min_support")
    return (counts.join(t, g).where(F.col("support") >= F.col("min_support"))
            .drop("min_support"))


@dataclass
class Level:
    """One level of level-wise mining."""

    size: int
    candidates: int      # candidates whose every (size-1)-subset is frequent
    frequent: DataFrame  # group cols, items, support
    n_frequent: int


class LevelwiseMiner:
    """Level-wise (Apriori) mining over groups of baskets.

    ``thresholds`` is an absolute support, or a frame of ``group_cols`` and
    ``min_support`` giving each group its own.  Iterating yields one
    :class:`Level` per itemset size, up to the first size with no candidate
    or no frequent itemset; ``max_size`` stops earlier when given.  With
    ``together`` a level may hold larger itemsets too: where few are possible,
    several sizes are counted in one pass over the baskets.
    """

    def __init__(self, baskets: DataFrame, thresholds: DataFrame | int, *,
                 group_cols: list[str] | None = None, items_col: str = "items",
                 max_size: int | None = None, together: bool = False):
        self.g = list(group_cols or [])
        if not self.g and not isinstance(thresholds, int):
            # One table, one threshold: a single row, read once.
            row = thresholds.select("min_support").first()
            thresholds = int(row[0]) if row is not None else 1
        self.baskets = baskets.select(*self.g, F.array_distinct(items_col).alias("items"))
        self.thresholds = thresholds
        self.max_size = max_size
        self.together = together and max_size is None

    def _frequent(self, counts: DataFrame, name: str) -> tuple[DataFrame, int]:
        freq = materialize(_apply_threshold(counts, self.thresholds, self.g), name)
        return freq, freq.count()

    def __iter__(self):
        g = self.g
        f1, n1 = self._frequent(item_counts(self.baskets, group_cols=g), "frequent-1")
        singles = f1.select(*g, F.array("item").alias("items"), "support")
        yield Level(1, -1, singles, n1)
        if n1 == 0 or self.max_size == 1:
            return
        # Pairs are counted as they occur only where more are possible than one pass counts.
        crowded = bool(g) and f1.groupBy(*g).count().agg(F.sum(F.expr("count * (count - 1) div 2"))).first()[0] > BLOCK_SETS
        if crowded:
            baskets, pairs = occurring_pairs(self.baskets, f1, g)
            prev, n_prev = self._frequent(pairs, "frequent-2")
            yield Level(2, -1, prev, n_prev)
        else:
            baskets, prev, n_prev = self.baskets, singles, n1
        k = 2 if crowded else 1
        while n_prev > 0 and (self.max_size is None or k < self.max_size):
            k += 1
            if self.together and k > 2 and n_prev <= FEW_SETS:
                cand, sizes, last = larger_candidates(prev, g)
                if cand is not None:
                    prev, n_prev = self._frequent(count_itemsets(baskets, cand, group_cols=g), f"frequent-{k}")
                    yield Level(k, -1, prev, n_prev)
                    k += sizes - 1
                    if not last:
                        prev = prev.where(F.size("items") == k)
                        n_prev = prev.count()
                if last:
                    return
                if cand is not None:
                    continue
            cand = materialize(next_candidates(prev, g), f"candidates-{k}")
            n_cand = cand.count()
            if n_cand == 0:
                yield Level(k, 0, prev.where(F.lit(False)), 0)
                return
            prev, n_prev = self._frequent(count_itemsets(baskets, cand, group_cols=g), f"frequent-{k}")
            yield Level(k, n_cand, prev, n_prev)


def occurring_pairs(baskets: DataFrame, items: DataFrame, group_cols: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """The baskets with nothing but the given ``items``, and the support of each pair in them.

    Many items, or many small groups, have far more possible pairs than their
    baskets hold, so the pairs are counted as they occur.
    """
    g = list(group_cols or [])
    held = (baskets.withColumn("_tid", F.monotonically_increasing_id())
            .select(*g, "_tid", F.explode("items").alias("item")).join(items.select(*g, "item"), [*g, "item"], "left_semi")
            .groupBy(*g, "_tid").agg(F.array_sort(F.collect_list("item")).alias("items")).where(F.size("items") > 1))
    baskets = materialize(held.drop("_tid"), "frequent-parts")
    pairs = (baskets.select(*g, "items", F.posexplode("items").alias("_i", "_a"))
             .select(*g, "_a", F.explode(F.slice("items", F.col("_i") + 2, F.size("items"))).alias("_b")))
    counts = pairs.groupBy(*g, "_a", "_b").agg(F.count(F.lit(1)).alias("support"))
    return baskets, counts.select(*g, F.array("_a", "_b").alias("items"), "support")


def frequent_itemsets(baskets: DataFrame, min_support: DataFrame | int, *,
                      group_cols: list[str] | None = None, items_col: str = "items",
                      method: str = "apriori", max_size: int | None = None,
                      with_level: bool = False) -> DataFrame:
    """Every itemset contained in at least ``min_support`` baskets.

    ``items`` are sorted ascending by code point; there is no size limit
    unless ``max_size`` is given.  ``method="fpgrowth"`` uses Spark's
    parallel FP-growth for a table without groups.
    """
    g = list(group_cols or [])
    spark = baskets.sparkSession
    if method == "fpgrowth":
        if g:
            raise ValueError("fpgrowth mines one table; use method='apriori' for groups")
        if not isinstance(min_support, int):
            raise ValueError("fpgrowth needs an absolute min_support")
        result = _fpgrowth(baskets, min_support, items_col)
    elif method == "apriori":
        levels = [lv.frequent for lv in LevelwiseMiner(baskets, min_support, group_cols=g,
                                                        items_col=items_col, max_size=max_size, together=True)
                  if lv.n_frequent > 0]
        if not levels:
            fields = [f for f in baskets.schema.fields if f.name in g]
            result = spark.createDataFrame([], itemset_schema(fields))
        else:
            result = levels[0]
            for lv in levels[1:]:
                result = result.unionByName(lv)
    else:
        raise ValueError(f"unknown method {method!r}")
    if with_level:
        result = result.withColumn("level", F.size("items"))
    return result


def _fpgrowth(baskets: DataFrame, min_support: int, items_col: str) -> DataFrame:
    from pyspark.ml.fpm import FPGrowth

    if min_support < 1:
        raise ValueError("min_support must be at least 1")
    spark = baskets.sparkSession
    data = materialize(baskets.select(F.array_distinct(items_col).alias("items")), "fpgrowth-input")
    n = data.count()
    if n == 0 or min_support > n:
        return spark.createDataFrame([], itemset_schema())
    # FP-growth takes a fraction and rounds its product with n up; half a
    # basket below the count keeps itemsets of support exactly min_support.
    model = FPGrowth(itemsCol="items", minSupport=(min_support - 0.5) / n,
                     numPartitions=shuffle_partitions(spark)).fit(data)
    found = model.freqItemsets.select(F.array_sort("items").alias("items"),
                                      F.col("freq").cast("bigint").alias("support"))
    return materialize(found.where(F.col("support") >= min_support), "fpgrowth-itemsets")
