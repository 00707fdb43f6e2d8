"""Near-duplicate documents: SimHash fingerprints linked through BK-trees.

A fingerprint has 64 bits.  Two fingerprints that differ in at most two bits
agree in at least six of their eight bytes, so each fingerprint goes to the 28
shards named by leaving out two of its bytes.  A shard holds fingerprints that
differ in those two bytes only: at most 65,536 of them, whatever the corpus.
Its BK-tree is built and searched in one task with that proven bound, and the
shards of one linked pair always include one that holds both.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rulegrove.llm.components import connected_components
from rulegrove.llm.tables import id_and_text, small_batches, table, utf8
from rulegrove.session import materialize, shuffle_partitions

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42


def fingerprint(text: str | None, words_per_shingle: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text's word shingles, repeats included.

    Only A-Z are lower-cased and only ASCII white space separates words.  A
    shorter text is one shingle; a text without words has fingerprint zero.
    """
    words = utf8(text).lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = ends - lengths
    k = min(words_per_shingle, len(words)) - 1
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(joined[a:b], SEED)
                       for a, b in zip(starts[:len(words) - k].tolist(), ends[k:].tolist())])
    n = len(hashes) // 8
    set_bits = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 8 * 65536):
        part = np.frombuffer(hashes, np.uint8, min(8 * 65536, len(hashes) - at), at)
        set_bits += np.unpackbits(part).reshape(-1, 64).sum(axis=0, dtype=np.uint32)
    return int.from_bytes(np.packbits(2 * set_bits > n).tobytes(), "big")


class BKTree:
    """Fingerprints in a tree whose children are keyed by Hamming distance."""

    def __init__(self) -> None:
        self.root: tuple[int, dict] | None = None

    def within(self, print_: int, radius: int) -> Iterator[int]:
        """Stored fingerprints at most ``radius`` bits away.

        By the triangle inequality only edges whose distance lies within the
        radius of the distance to the parent can lead to a match.
        """
        open_ = [self.root] if self.root else []
        while open_:
            value, children = open_.pop()
            distance = (value ^ print_).bit_count()
            if distance <= radius:
                yield value
            for edge in range(distance - radius, distance + radius + 1):
                child = children.get(edge)
                if child:
                    open_.append(child)

    def add(self, print_: int) -> None:
        if self.root is None:
            self.root = (print_, {})
            return
        value, children = self.root
        while distance := (value ^ print_).bit_count():
            if distance not in children:
                children[distance] = (print_, {})
                return
            value, children = children[distance]


def shard_links(members: Iterable[tuple[int, int]], radius: int) -> Iterator[tuple[int, int]]:
    """Links that connect what lies within ``radius`` bits inside one shard.

    ``members`` are (fingerprint, document).  Each component of k members
    yields k - 1 links, never all its pairs.
    """
    tree, owner, parent = BKTree(), {}, {}

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for print_, doc in members:
        owner[print_] = doc
        parent[print_] = print_
        for near in tree.within(print_, radius):
            a, b = root(near), root(print_)
            if a != b:
                parent[b] = a
                yield owner[near], doc
        tree.add(print_)


def fingerprints(docs: DataFrame, id_col: str, text_col: str, words_per_shingle: int) -> DataFrame:
    """(doc_id, print): the fingerprint as a signed long."""
    def run(batches):
        for batch in small_batches(batches):
            prints = [fingerprint(t, words_per_shingle) for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(np.array(prints, np.uint64).view(np.int64))], ["doc_id", "print"])

    return id_and_text(docs, id_col, text_col).mapInArrow(run, "doc_id long, print long")


def near_links(owners: DataFrame, radius: int) -> DataFrame:
    """Links between the documents of distinct fingerprints (print, rep)."""
    if radius > 2:
        raise ValueError("shards that leave out two bytes find distances up to 2")
    shards = F.array(*[
        F.struct(F.lit(i).alias("left_out"),
                 F.col("print").bitwiseAND(F.lit(mask)).alias("rest"))
        for i, mask in enumerate(_masks())])
    spread = owners.select("print", "rep", F.explode(shards).alias("s")).select("s.*", "print", "rep") \
        .repartition(shuffle_partitions(owners.sparkSession), "left_out", "rest") \
        .sortWithinPartitions("left_out", "rest", "print")

    def run(batches):
        held: list[np.ndarray] = []
        links: list[tuple[int, int]] = []

        def flush(rows: np.ndarray) -> None:
            change = np.flatnonzero((rows[1:, 0] != rows[:-1, 0]) | (rows[1:, 1] != rows[:-1, 1])) + 1
            edges = np.concatenate([[0], change, [len(rows)]])
            for i in np.flatnonzero(np.diff(edges) > 1):
                shard = rows[edges[i]:edges[i + 1]]
                links.extend(shard_links(
                    zip(shard[:, 2].view(np.uint64).tolist(), shard[:, 3].tolist()), radius))

        def out():
            found = pa.RecordBatch.from_pydict(
                {"x": pa.array([a for a, _ in links], pa.int64()), "y": pa.array([b for _, b in links], pa.int64())})
            links.clear()
            return found

        for batch in batches:
            if not batch.num_rows:
                continue
            rows = np.stack([batch[c].to_numpy().astype(np.int64) for c in ("left_out", "rest", "print", "rep")], 1)
            rows = np.concatenate([*held, rows])
            last = np.flatnonzero((rows[:, 0] != rows[-1, 0]) | (rows[:, 1] != rows[-1, 1]))
            cut = last[-1] + 1 if len(last) else 0  # the open shard waits for its remaining rows
            if cut:
                flush(rows[:cut])
            held = [rows[cut:]]
            yield out()
        if held:
            flush(held[0])
            yield out()

    return spread.mapInArrow(run, "x long, y long")


def _masks() -> list[int]:
    """For each pair of bytes, the signed mask that keeps the other six."""
    full = (1 << 64) - 1
    masks = [full ^ (255 << 8 * a) ^ (255 << 8 * b) for a, b in combinations(range(8), 2)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          words_per_shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per document: doc_id, fingerprint, component_id.

    ``component_id`` is the smallest id reachable over links of at most
    ``max_bits`` differing bits.  Texts that are NULL, empty or only white
    space share fingerprint zero and link like any other.  Equal fingerprints
    are reduced to their smallest id before the search.  An empty table gives
    an empty result.
    """
    prints = materialize(fingerprints(docs, id_col, text_col, words_per_shingle), "fingerprints")
    owners = materialize(prints.groupBy("print").agg(F.min("doc_id").alias("rep")), "owners")
    groups = connected_components(near_links(owners, max_bits), "x", "y")
    placed = materialize(
        owners.join(groups, owners.rep == groups.node, "left")
        .select("print", F.coalesce("component", "rep").alias("component_id")), "placed")
    return prints.join(placed, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents, all columns, with the smallest id of each group only."""
    dropped = near_duplicate_groups(docs, id_col, text_col).where("doc_id <> component_id")
    return docs.join(dropped.select(F.col("doc_id").alias(id_col)).distinct(), id_col, "left_anti") \
        .select(docs.columns)


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its fingerprint and near-duplicate group."""
    return near_duplicate_groups(table(spark, folder, "documents"))
