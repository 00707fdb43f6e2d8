"""Incremental maintenance of itemset supports across batches.

The state is a table of itemsets with absolute supports.  Each batch is
mined on its own; its frequent itemsets are added to the state and the sums
below the merged minimum support are dropped.  No earlier record is read
again, so the merge is lossy: a count below a batch's own threshold is never
added, and an itemset dropped from the state loses its count for good.

State is kept as one immutable snapshot per batch id in a folder on the
shared file system.  A snapshot is complete once its marker file exists;
a new snapshot is always written to a new folder, never over the one being
read, so a job stopped at any point resumes from the newest complete
snapshot, skips batches already done, and never merges a batch twice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rulegrove.functions.expressions import canonical_items
from rulegrove.functions.spec import ColumnSpec
from rulegrove.operators.itemsets import frequent_itemsets, itemset_schema, relative_thresholds
from rulegrove.operators.prepare import prepare, to_baskets
from rulegrove.operators.rules import association_rules
from rulegrove.session import materialize

_MARKER = "_SNAPSHOT_COMPLETE"
_PREFIX = "snapshot-"
# Names the delivery whose rows a snapshot holds; the underscore hides it from readers.
_SOURCE = "_SOURCE-"


def union_itemsets(stored: DataFrame | None, new: DataFrame | None) -> DataFrame:
    """Every row of both sides with its ``source``; either side may be missing."""
    parts = []
    if stored is not None:
        parts.append(stored.select(F.lit("stored").alias("source"),
                                   canonical_items("items").alias("items"), "support"))
    if new is not None:
        parts.append(new.select(F.lit("new").alias("source"),
                                canonical_items("items").alias("items"), "support"))
    if not parts:
        raise ValueError("union_itemsets needs at least one side")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def merge_itemsets(old: DataFrame | None, new: DataFrame | None,
                   merged_min_support: int) -> DataFrame:
    """Sum the supports of each itemset over both sides (a missing side adds
    0; rows repeated on one side all count) and keep sums reaching
    ``merged_min_support``.  Partial sums are combined before the shuffle."""
    both = union_itemsets(old, new)
    return (both.groupBy("items").agg(F.sum("support").cast("bigint").alias("support"))
            .where(F.col("support") >= F.lit(merged_min_support)))


def sum_itemsets(itemsets: DataFrame, group_cols: list[str] | None = None) -> DataFrame:
    """One row per itemset (per group), supports summed."""
    g = list(group_cols or [])
    return (itemsets.select(*g, canonical_items("items").alias("items"), "support")
            .groupBy(*g, "items").agg(F.sum("support").cast("bigint").alias("support")))


def mine_batch(records: DataFrame, spec: ColumnSpec, stored: DataFrame | None, *, min_support: int,
               merged_min_support: int, min_confidence: float) -> tuple[DataFrame, DataFrame]:
    """Take one batch of records into a state: the merged itemsets and their rules.

    The records are prepared by ``spec`` and mined with ``min_support``.  Their
    itemsets are added to ``stored`` (``items, support``; None for no earlier
    state), and sums below ``merged_min_support`` leave.
    """
    rows = to_baskets(prepare(records, spec), keep=[]).select("items")
    mined = frequent_itemsets(materialize(rows, "batch-baskets"), min_support)
    merged = materialize(merge_itemsets(stored, mined, merged_min_support), "merged-state")
    return merged, association_rules(merged, min_confidence)


def carry_state(state: DataFrame, mined: DataFrame, merged_min: dict[int, int], order: list[int],
                batch_col: str = "batch_no") -> DataFrame:
    """Merge the itemsets of the batches into ``state`` in the given order.

    ``merged_min`` is the minimum that sums must reach at each batch's merge.
    """
    for b in order:
        batch = mined.where(F.col(batch_col) == b).select("items", "support")
        state = materialize(merge_itemsets(state, batch, merged_min[b]), "carried-state")
    return state


class SnapshotStore:
    """Immutable snapshots, one per batch id, below ``path``.

    By default a snapshot holds ``items`` and ``support``; with
    ``columns=None`` it keeps whatever columns it is given, which makes the
    store an exactly-once sink for per-batch outputs of a stream.
    """

    def __init__(self, spark: SparkSession, path: str,
                 columns: tuple[str, ...] | None = ("items", "support")):
        self.spark = spark
        self.path = path.rstrip("/")
        self.columns = columns
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        root = self._Path(self.path)
        self._fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self._root = root

    def complete(self) -> dict[int, str]:
        """Batch id to folder, for every complete snapshot."""
        if not self._fs.exists(self._root):
            return {}
        found: dict[int, str] = {}
        for status in self._fs.listStatus(self._root):
            name = status.getPath().getName()
            if not (status.isDirectory() and name.startswith(_PREFIX)):
                continue
            try:
                batch_id = int(name[len(_PREFIX):].split("-")[0])
            except ValueError:
                continue
            if self._fs.exists(self._Path(status.getPath(), _MARKER)):
                folder = status.getPath().toString()
                if batch_id not in found or folder < found[batch_id]:
                    found[batch_id] = folder
        return found

    def has(self, batch_id: int) -> bool:
        return batch_id in self.complete()

    def read(self, batch_id: int) -> DataFrame:
        return self.spark.read.parquet(self.complete()[batch_id])

    def latest(self, before: int | None = None) -> tuple[int, DataFrame] | None:
        """The newest complete snapshot with an id below ``before``."""
        ids = [b for b in self.complete() if before is None or b < before]
        if not ids:
            return None
        b = max(ids)
        return b, self.read(b)

    def source(self, batch_id: int) -> str | None:
        """The delivery that wrote a complete snapshot, if it was named."""
        for status in self._fs.listStatus(self._Path(self.complete()[batch_id])):
            name = status.getPath().getName()
            if name.startswith(_SOURCE):
                return name[len(_SOURCE):]
        return None

    def refuse_late_rows(self, batch_ids: list[int], source: str) -> None:
        """Raise if ``source`` delivers rows for a batch that others finished.

        A snapshot never changes, so such rows could only be lost.  A repeated
        delivery has the same source and passes.
        """
        done = self.complete()
        for b in batch_ids:
            later = [x for x in done if x >= b and x > 0 and self.source(x) != source]
            if later:
                raise ValueError(
                    f"rows of batch {b} arrived in delivery {source}, but the state of batch "
                    f"{min(later)} is already complete; deliver each batch whole and in order")

    def write(self, batch_id: int, itemsets: DataFrame, source: str | None = None,
              text: DataFrame | None = None) -> DataFrame:
        """Write a snapshot to a new folder and mark it complete.

        ``text`` lines go to its subfolder ``_text``, which table readers skip.
        """
        folder = f"{self.path}/{_PREFIX}{batch_id:09d}-{uuid.uuid4().hex[:8]}"
        out = itemsets.select(*self.columns) if self.columns else itemsets
        out.write.mode("errorifexists").parquet(folder)
        if text is not None:
            text.write.text(f"{folder}/_text")
        if source is not None:
            self._fs.create(self._Path(folder, _SOURCE + source), False).close()
        self._fs.create(self._Path(folder, _MARKER), False).close()
        return self.spark.read.parquet(folder)

    def history(self, id_col: str = "batch_no") -> DataFrame:
        """All complete snapshots, each row tagged with its batch id."""
        complete = sorted(self.complete().items())
        if not complete:
            if self.columns != ("items", "support"):
                raise ValueError(f"no complete snapshot below {self.path}")
            return self.spark.createDataFrame(
                [], f"{id_col} int, items array<string>, support bigint")
        batch = F.regexp_extract("_metadata.file_path", _PREFIX + r"(\d+)-[^/]*/[^/]*$", 1)
        out = self.spark.read.parquet(*[folder for _, folder in complete]) \
            .withColumn(id_col, batch.cast("int"))
        return out.select(id_col, *[c for c in out.columns if c != id_col])


def empty_itemsets(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], itemset_schema())


def update_itemsets(store: SnapshotStore, batch_id: int, mined: DataFrame | None,
                    merged_min_support: int, *, n_baskets: int | None = None,
                    source: str | None = None) -> DataFrame:
    """Merge one batch's frequent itemsets into the newest earlier snapshot
    and write snapshot ``batch_id``.

    A batch whose snapshot is already complete is skipped; a batch with no
    baskets carries the state forward unchanged.
    """
    if store.has(batch_id):
        return store.read(batch_id)
    previous = store.latest(before=batch_id)
    old = previous[1] if previous else empty_itemsets(store.spark)
    if mined is None or n_baskets == 0:
        return store.write(batch_id, old, source)
    return store.write(batch_id, merge_itemsets(old, mined, merged_min_support), source)


def replay_batches(store: SnapshotStore, baskets: DataFrame, batch_ids: list[int], *,
                   fraction: str, floor: int = 5, initial: DataFrame | None = None,
                   batch_col: str = "batch_no", until: int | None = None,
                   merged_min_support: int | None = None, merged_factor: int = 1,
                   source: str | None = None) -> SnapshotStore:
    """Carry the state through ``batch_ids`` in ascending order.

    Snapshot 0 is ``initial`` (the imported state).  Batch b is mined with
    ``max(floor, ceil(fraction * N_b))``; sums below ``merged_min_support``,
    by default ``merged_factor`` times that value, leave the merged state.  The
    batches still to do are mined together in one grouped pass, since mining a batch does not depend on the state;
    the merges then run in batch order, each reading the newest complete
    snapshot before it.  Batches with a complete snapshot are skipped, and
    ``until`` stops after that batch.
    """
    spark = store.spark
    if not store.has(0):
        store.write(0, initial if initial is not None else empty_itemsets(spark))
    done = store.complete()
    pending = [b for b in sorted(batch_ids)
               if b not in done and b != 0 and (until is None or b <= until)]
    if not pending:
        return store
    todo = baskets.where(F.col(batch_col).isin(pending)).select(batch_col, "items")
    thresholds = materialize(relative_thresholds(todo, [batch_col], fraction, floor),
                             "batch-thresholds")
    # One row per batch still to do.
    limits = {r[batch_col]: (r["n"], r["min_support"]) for r in thresholds.collect()}
    mined = frequent_itemsets(todo, thresholds, group_cols=[batch_col])
    mined = materialize(mined, "batch-itemsets")
    for b in pending:
        n_b, m_b = limits.get(b, (0, floor))
        update_itemsets(store, b, mined.where(F.col(batch_col) == b).select("items", "support"),
                        merged_factor * int(m_b) if merged_min_support is None else merged_min_support,
                        n_baskets=int(n_b), source=source)
    return store
