"""An itemset state that stays exact while batches arrive and old ones expire.

Besides the frequent itemsets, the state carries its border: the itemsets that
are not frequent although all their subsets are.  An itemset can only become
frequent after one of the border did.  As long as none does, a batch is taken in
by counting the state's own itemsets in it, and earlier baskets stay unread.
When one does, the larger itemsets that it makes possible are counted in all
current baskets once.

With a window, the baskets that expire are counted with a minus sign, which
takes their supports back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulegrove.operators.incremental import SnapshotStore
from rulegrove.operators.itemsets import min_support_count
from rulegrove.operators.supports import count_itemsets, next_candidates, with_known_subsets
from rulegrove.session import materialize, scratch_path

STATE_COLUMNS = ("items", "support", "frequent", "promoted", "baskets", "min_support", "reread")


def by_batch(baskets: DataFrame, batch_col: str) -> DataFrame:
    """The baskets in one folder per batch, so that a batch is read without the others."""
    path = scratch_path(baskets.sparkSession, "baskets-by-batch")
    rows = baskets.select(F.col(batch_col).cast("int").alias(batch_col), F.array_sort(F.array_distinct("items")).alias("items"))
    rows.hint("rebalance", batch_col).write.partitionBy(batch_col).parquet(path)
    return baskets.sparkSession.read.schema(rows.schema).parquet(path)


def advance(old: DataFrame, changed: DataFrame, arrived: DataFrame, current: DataFrame,
            min_support: int) -> tuple[DataFrame, bool]:
    """The state after a batch, and whether ``current`` had to be read.

    ``old`` is the state before; ``changed`` holds the arriving baskets with
    ``weight`` 1 and the expiring ones with -1; ``current`` holds all baskets
    that now count, ``arrived`` among them.
    """
    old = old.select("items", "support", F.col("frequent").alias("was"))
    new = F.lit(None).cast("boolean").alias("was")
    singles = changed.select(F.explode("items").alias("item"), "weight").groupBy("item").agg(
        F.sum("weight").alias("support")).select(F.array("item").alias("items"), "support", new)
    larger = count_itemsets(changed, old.where(F.size("items") > 1), by="weight").select(
        "items", (F.col("support") * F.col("weight")).alias("support"), new)
    known = materialize(
        old.union(singles).union(larger).groupBy("items").agg(F.sum("support").alias("support"), F.max("was").alias("was"))
        .where((F.col("support") > 0) | (F.size("items") > 1)), "known-itemsets")
    is_frequent = F.col("support") >= min_support
    reread = not known.where(is_frequent & ~F.col("was")).isEmpty()
    # Without a promoted itemset, whatever is new holds an item that only the arriving baskets hold.
    source = current if reread else arrived
    while True:
        unknown = materialize(next_candidates(known.where(is_frequent)).join(known, "items", "left_anti"), "new-candidates")
        if unknown.isEmpty():
            break
        counted = materialize(count_itemsets(source, unknown).select("items", "support", new), "new-supports")
        known = known.union(counted)
        if counted.where(is_frequent).isEmpty():
            break
    state = known.where(F.size("items") == 1).unionByName(
        with_known_subsets(known, known.where(is_frequent), ["support", "was"]))
    return state.select("items", "support", is_frequent.alias("frequent"),
                        (is_frequent & F.coalesce(~F.col("was"), F.lit(False))).alias("promoted")), reread


def keep_exact(store: SnapshotStore, baskets: DataFrame, *, fraction: str, floor: int = 5,
               window: int | None = None, batch_col: str = "batch_no") -> None:
    """Carry the exact state through all batches of ``baskets``, oldest first.

    With N current baskets the minimum support is ``max(floor, ceil(fraction *
    N))``.  ``window`` limits them to the batches ``b - window + 1`` to ``b``;
    without it, all baskets so far count.

    ``store`` gets a snapshot of STATE_COLUMNS for each batch: the itemsets, and
    on every row the number of baskets, the minimum support and whether earlier
    baskets were read again.  A restart goes on after the last complete snapshot.
    """
    spark = baskets.sparkSession
    baskets = by_batch(baskets, batch_col)
    sizes = dict(baskets.groupBy(batch_col).count().collect())  # one row per batch
    batch, before = F.col(batch_col), None
    for b in sorted(sizes):
        if not store.has(b):
            first = min(sizes) if window is None else b - window + 1
            n = sum(size for other, size in sizes.items() if first <= other <= b)
            least = min_support_count(n, fraction, floor)
            arrived = baskets.where(batch == b).select("items")
            changed = arrived.withColumn("weight", F.lit(1))
            if before is not None and window is not None:
                expired = baskets.where((batch > before - window) & (batch <= before) & (batch < first)).select("items")
                changed = changed.union(expired.withColumn("weight", F.lit(-1)))
            old = store.read(before) if before is not None else spark.createDataFrame(
                [], "items array<string>, support bigint, frequent boolean, promoted boolean")
            state, reread = advance(old, changed, arrived, baskets.where(batch.between(first, b)).select("items"), least)
            store.write(b, state.select("*", F.lit(n).alias("baskets"), F.lit(least).alias("min_support"),
                                        F.lit(reread).alias("reread")))
        before = b


def batch_reports(store: SnapshotStore) -> DataFrame:
    """One row per batch: ``baskets``, ``min_support`` and whether earlier baskets were read again."""
    return store.history().select("batch_no", "baskets", "min_support", "reread").distinct()
