"""Counting many itemsets in one pass, with a bitmap of baskets for each item.

Every task turns some thousand baskets at a time into one bitmap per item.  The
baskets that hold an itemset are the AND of its items' bitmaps, so no pair of
items, no occurrence and no basket is ever written or shuffled: a task sends on
one number for each itemset.  The itemsets go to the tasks in blocks of bounded
size; more itemsets take more passes.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Itemsets counted in one pass, baskets whose bitmaps are made at a time, and bits of one group of bitmaps.
BLOCK_SETS = 500_000
BATCH_BASKETS = 1 << 16
BITMAP_BITS = 1 << 26
# Up to so many itemsets, those of all larger sizes are counted in one pass.
FEW_SETS = 20_000


class _Wanted:
    """The itemsets looked for in one group of baskets, by size, as rows of its items' bitmaps."""

    def __init__(self, places: np.ndarray, starts: np.ndarray, sizes: np.ndarray, codes: np.ndarray):
        used = [codes[starts[places[sizes[places] == k]][:, None] + np.arange(k)] for k in np.unique(sizes[places])]
        self.items = np.unique(np.concatenate([x.ravel() for x in used]))
        self.members = [(places[sizes[places] == x.shape[1]], np.searchsorted(self.items, x)) for x in used]

    def count(self, row: np.ndarray, item: np.ndarray, total: np.ndarray) -> None:
        """Add to ``total`` how many of the baskets ``row``, which hold ``item``, hold each itemset."""
        at = np.minimum(np.searchsorted(self.items, item), len(self.items) - 1)
        there = self.items[at] == item
        row, at = row[there], at[there]
        width = max(64, BITMAP_BITS // len(self.items) // 64 * 64)
        baskets, row = np.unique(row, return_inverse=True)
        for first in range(0, len(baskets), width):
            here = (row >= first) & (row < first + width)
            bits = np.zeros((len(self.items), -(-min(width, len(baskets) - first) // 64) * 64), bool)
            bits[at[here], row[here] - first] = True
            bitmaps = np.packbits(bits, axis=1).view(np.uint64)
            for places, members in self.members:
                step = max(1, (1 << 20) // bitmaps.shape[1])  # 8 MB of bitmaps at a time
                for start in range(0, len(members), step):
                    some = members[start:start + step]
                    both = bitmaps[some[:, 0]]
                    for column in some.T[1:]:
                        both &= bitmaps[column]
                    total[places[start:start + step]] += np.bitwise_count(both).sum(axis=1, dtype=np.int64)


def _count_block(baskets: DataFrame, sets: pa.Table) -> DataFrame:
    """``_group, items, _by, support`` of the itemsets in ``_group, items``, summed within each task."""
    lists = sets["items"].combine_chunks()
    names, groups = pc.unique(lists.flatten()), pc.unique(sets["_group"])
    codes, sizes = pc.index_in(lists.flatten(), value_set=names).to_numpy(), pc.list_value_length(lists).to_numpy()
    starts = np.cumsum(sizes) - sizes
    group = pc.index_in(sets["_group"], value_set=groups).to_numpy()
    by_group = np.argsort(group, kind="stable")
    borders = np.searchsorted(group[by_group], np.arange(len(groups) + 1))
    numbered = pa.ListArray.from_arrays(pa.array(np.append(starts, len(codes)), pa.int32()), pa.array(codes, pa.int32()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        wanted: dict[int, _Wanted] = {}

        def count(held: list[pa.RecordBatch]) -> None:
            batch = pa.Table.from_batches(held).combine_chunks()
            lists = batch["items"].combine_chunks()
            row = pc.list_parent_indices(lists).to_numpy()
            item = pc.fill_null(pc.index_in(lists.flatten(), value_set=names), -1).to_numpy()
            of_row = pc.fill_null(pc.index_in(batch["_group"], value_set=groups), -1).to_numpy()
            by = batch["_by"].to_numpy()
            there = (item >= 0) & (of_row[row] >= 0)
            row, item = row[there], item[there]
            order = np.lexsort((of_row[row], by[row]))
            row, item = row[order], item[order]
            cuts = np.flatnonzero((np.diff(of_row[row]) != 0) | (np.diff(by[row]) != 0)) + 1
            for row, item in zip(np.split(row, cuts), np.split(item, cuts)):
                if len(row):
                    g = int(of_row[row[0]])
                    if g not in wanted:
                        wanted[g] = _Wanted(by_group[borders[g]:borders[g + 1]], starts, sizes, codes)
                    wanted[g].count(row, item, totals.setdefault(int(by[row[0]]), np.zeros(len(sizes), np.int64)))

        held = []
        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) >= BATCH_BASKETS:
                count(held)
                held = []
        if held:
            count(held)
        for by, total in totals.items():
            found = pa.array(np.flatnonzero(total))
            held_sets = numbered.take(found)
            items = pa.ListArray.from_arrays(held_sets.offsets, names.take(held_sets.values))
            yield pa.RecordBatch.from_arrays(
                [groups.take(pa.array(group[found])), items, pa.array(np.full(len(found), by)), pa.array(total[found])],
                ["_group", "items", "_by", "support"])

    return baskets.mapInArrow(run, "_group string, items array<string>, _by long, support long")


def count_itemsets(baskets: DataFrame, sets: DataFrame, *, group_cols: list[str] | None = None,
                   by: str | None = None) -> DataFrame:
    """The number of baskets that hold each itemset of ``sets.items``, each given once.

    ``group_cols`` pair itemsets with the baskets of their own group.  Without
    ``by`` the result has every itemset, with 0 where no basket holds it.
    ``by`` names an integer column of the baskets with few values; then the
    result has ``by`` too, and no row where the count is 0.  ``sets`` is read
    several times, so it should be a stored table.
    """
    g = list(group_cols or [])
    group = (F.to_json(F.struct(*g)) if g else F.lit("")).alias("_group")
    rows = baskets.select("items", group, (F.col(by) if by else F.lit(0)).cast("long").alias("_by"))
    keyed = sets.select(*g, group, "items")
    n_blocks = max(1, -(-sets.count() // BLOCK_SETS))
    counts = reduce(DataFrame.unionByName, [
        _count_block(rows, keyed.where(F.pmod(F.xxhash64("_group", "items"), F.lit(n_blocks)) == block)
                     .select("_group", "items").toArrow())  # about BLOCK_SETS itemsets
        for block in range(n_blocks)])
    total = F.sum("support").alias("support")
    if by:
        counts = counts.groupBy("_group", "items", "_by").agg(total).withColumn(by, F.col("_by").cast(dict(baskets.dtypes)[by]))
        return (keyed.join(counts, ["_group", "items"]) if g else counts).select(*g, "items", by, "support")
    all_sets = keyed.withColumn("support", F.lit(0).cast("long"))
    found = all_sets.unionByName(counts.drop("_by"), allowMissingColumns=True).groupBy("_group", "items")
    return found.agg(*(F.max(c).alias(c) for c in g), total).select(*g, "items", "support")


def with_known_subsets(sets: DataFrame, known: DataFrame, keep: list[str] | None = None,
                       group_cols: list[str] | None = None) -> DataFrame:
    """The ``sets`` of two or more items whose every subset without one item is in ``known``; each set once."""
    size = F.size("items")
    subsets = F.transform(F.sequence(F.lit(1), size), lambda i: F.concat(
        F.slice("items", F.lit(1), i - 1), F.slice("items", i + 1, size)))
    g = list(group_cols or [])
    keep = [*g, "items", *(keep or [])]
    return (sets.where(size >= 2).select(*keep, F.explode(subsets).alias("_subset"))
            .join(known.select(*g, F.col("items").alias("_subset")), [*g, "_subset"])
            .groupBy(*keep).count().where(F.col("count") == size).drop("count"))


def next_candidates(frequent: DataFrame, group_cols: list[str] | None = None) -> DataFrame:
    """``items`` of every itemset one larger whose subsets are all in ``frequent``, for all sizes at once."""
    g = list(group_cols or [])
    heads = frequent.select(*g, F.slice("items", F.lit(1), F.size("items") - 1).alias("_head"), F.element_at("items", -1).alias("_x"))
    joined = (heads.join(heads.withColumnRenamed("_x", "_y"), [*g, "_head"]).where("_x < _y")
              .select(*g, F.concat("_head", F.array("_x", "_y")).alias("items")))
    return with_known_subsets(joined, frequent, group_cols=g)


def larger_candidates(frequent: DataFrame, group_cols: list[str] | None = None) -> tuple[DataFrame | None, int, bool]:
    """The candidates of several sizes above ``frequent``, which holds up to ``FEW_SETS`` itemsets of one size.

    A size is built from the candidates one smaller, as if all of them were
    frequent, so none that can be frequent is missing.  It stops before a size
    with which there might be more than ``FEW_SETS``.  Returns the candidates
    (None if there are none), their number of sizes, and whether no larger
    itemset can be frequent.
    """
    known = frequent.select(*(group_cols or []), "items")
    found = known.toArrow()
    level = {(group, tuple(items)) for *group, items in zip(*(c.to_pylist() for c in found.columns)) for group in [tuple(group)]}
    sets, sizes = [], 0
    while level:
        ends = defaultdict(list)
        for group, items in level:
            ends[group, items[:-1]].append(items[-1])
        if len(sets) + sum(len(x) * (len(x) - 1) // 2 for x in ends.values()) > FEW_SETS:
            break
        level = {(group, (*head, *pair)) for (group, head), last in ends.items() for pair in combinations(sorted(last), 2)
                 if all((group, (*head[:i], *head[i + 1:], *pair)) in level for i in range(len(head)))}
        sets += level
        sizes += bool(level)
    if not sets:
        return None, 0, not level
    columns = zip(*((*group, items) for group, items in sets))
    table = pa.table([pa.array(c, f.type) for c, f in zip(columns, found.schema)], names=found.column_names)
    return frequent.sparkSession.createDataFrame(table, known.schema), sizes, not level
