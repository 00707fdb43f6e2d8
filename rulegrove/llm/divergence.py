"""How the wording of each source differs from its language and from other sources.

Arrow's compute functions split and count the terms inside each task, so that
only partial counts are shuffled.  The merged counts of a language are cut into
shards by term.  Each shard compares all sources on its own terms, and the
shards' sums add up to the divergences.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rulegrove.llm.tables import small_batches, table
from rulegrove.llm.terms import row_counts, split_terms
from rulegrove.session import materialize

SEPARATORS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
MIN_DOCUMENTS = 30
TOP_TERMS = 50
SMOOTHING = 5
# Counts a task holds before it sends them on, and rows of counts in one shard.
HELD_COUNTS = 400_000
SHARD_COUNTS = 1_000_000
# Cells of one dense block of sources by terms.
BLOCK_CELLS = 2_000_000

_COUNTS = "lang string, source string, term string, count long, docs long"
_KEYS = ["lang", "source", "term"]


def _batch_counts(batch: pa.RecordBatch) -> pa.Table:
    """Occurrences and documents of each term by group; the empty term counts a group's documents."""
    groups = pa.table({"lang": batch["lang"], "source": batch["source"]}).group_by(["lang", "source"], use_threads=False) \
        .aggregate([([], "count_all")])
    names = pc.binary_join_element_wise(batch["lang"], batch["source"], "\x00")
    group_of = pc.index_in(names, value_set=pc.binary_join_element_wise(
        groups["lang"], groups["source"], "\x00").combine_chunks()).to_numpy()
    rows, terms = split_terms(batch["text"], SEPARATORS)
    coded = terms.dictionary_encode()
    row, code, count = row_counts(rows, coded.indices)
    sums = pa.table({"group": group_of[row], "code": code, "n": count}).group_by(["group", "code"]) \
        .aggregate([("n", "sum"), ("n", "count")])
    found = pa.table([groups["lang"].take(sums["group"]), groups["source"].take(sums["group"]),
                      coded.dictionary.take(sums["code"]), sums["n_sum"], sums["n_count"]], [*_KEYS, "count", "docs"])
    seen = pa.table([groups["lang"], groups["source"], pa.array([""] * len(groups)),
                     pa.array(np.zeros(len(groups), np.int64)), groups["count_all"]], [*_KEYS, "count", "docs"])
    return pa.concat_tables([found, seen])


def _merged(parts: list[pa.Table]) -> pa.Table:
    sums = pa.concat_tables(parts).group_by(_KEYS).aggregate([("count", "sum"), ("docs", "sum")])
    return sums.select([*_KEYS, "count_sum", "docs_sum"]).rename_columns([*_KEYS, "count", "docs"])


def _partial_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parts, held = [], 0
    for batch in small_batches(batches, 1024):
        parts.append(_batch_counts(batch))
        held += len(parts[-1])
        if held > HELD_COUNTS:
            parts = [_merged(parts)]
            held = len(parts[0])
            if held > HELD_COUNTS // 2:
                yield from parts[0].to_batches()
                parts, held = [], 0
    if parts:
        yield from _merged(parts).to_batches()


def billionths(count: np.ndarray, total: np.ndarray, terms: np.ndarray) -> np.ndarray:
    """``1 + floor(10^9 * (count + 5) / (total + 5 * terms))``, exact for totals below 9 * 10^15."""
    whole = total + SMOOTHING * terms
    share, rest = np.divmod(count + SMOOTHING, whole)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, whole)
        share = share * 1000 + digits
    return share + 1


def _compare(counts: pa.Table, groups: pa.Table, top: int) -> pa.Table:
    """A shard's part of the distances between sources, and its best terms of each source."""
    groups = groups.sort_by("source")
    names, totals = groups["source"].combine_chunks(), groups["total"].to_numpy()[:, None]
    n_terms = groups["terms"][0].as_py()
    source = pc.index_in(counts["source"], value_set=names).to_numpy()
    found = pc.unique(counts["term"])
    found = found.take(pc.sort_indices(found))  # by UTF-8 bytes
    term = pc.index_in(counts["term"], value_set=found).to_numpy()
    number = counts["count"].to_numpy()
    order = np.argsort(term, kind="stable")
    source, term, number = source[order], term[order], number[order]

    distance = np.zeros((len(names), len(names)), np.int64)
    picked = []
    width = max(1, BLOCK_CELLS // len(names))
    for first in range(0, len(found), width):
        here = slice(*np.searchsorted(term, [first, first + width]))
        dense = np.zeros((len(names), min(width, len(found) - first)), np.int64)
        dense[source[here], term[here] - first] = number[here]
        share = billionths(dense, totals, n_terms)
        for i in range(len(names)):
            distance[i] += np.abs(share - share[i]).sum(axis=1)
        gain = np.where(dense > 0, share - billionths(dense.sum(axis=0), totals.sum(), n_terms), 0)
        for i in range(len(names)):
            column = np.flatnonzero(gain[i] > 0)
            best = column[np.lexsort((column, -gain[i, column]))[:top]]
            picked.append((np.full(len(best), i), best + first, gain[i, best]))

    one, other = np.nonzero(~np.eye(len(names), dtype=bool))
    own, best, gain = (np.concatenate(x).astype(np.int64) for x in zip(*picked)) if picked else [np.array([], int)] * 3
    return pa.table({
        "lang": pa.repeat(groups["lang"][0], len(one) + len(own)),
        "source": pa.concat_arrays([names.take(pa.array(one)), names.take(pa.array(own))]),
        "part": pa.array(["pair"] * len(one) + ["term"] * len(own), pa.string()),
        "item": pa.concat_arrays([names.take(pa.array(other)), found.take(pa.array(best)).cast(pa.string())]),
        "value": np.concatenate([distance[one, other], gain]),
    })


def source_divergence(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """lang, source, part, item, value, rank for every source of every language.

    Compared are the terms in at least ``min_documents`` documents of the
    language, by their smoothed shares in billionths.  Part ``pair`` gives the
    summed differences to each other source of the language; part ``term`` the
    ``top`` terms that the source uses more than its language does.

    NULL text, lang and source count as empty.  Repeated rows count as often as
    they stand there.  Sources without a kept term take part with equal shares;
    a language without one has distances of 0.  An empty table gives an empty
    result.
    """
    texts = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    counts = materialize(texts.mapInArrow(_partial_counts, _COUNTS).groupBy(_KEYS).agg(
        F.sum("count").alias("count"), F.sum("docs").alias("docs")), "term-counts")
    kept = materialize(counts.where("term <> ''").groupBy("lang", "term").agg(F.sum("docs").alias("docs"))
                       .where(F.col("docs") >= min_documents).select("lang", "term"), "kept-terms")
    used = materialize(counts.join(kept, ["lang", "term"], "left_semi").drop("docs"), "kept-counts")
    groups = (counts.where("term = ''").select("lang", "source")
              .join(used.groupBy("lang", "source").agg(F.sum("count").alias("total")), ["lang", "source"], "left")
              .join(kept.groupBy("lang").agg(F.count("*").alias("terms")), "lang", "left").na.fill(0))
    shards = 1 + used.count() // SHARD_COUNTS
    by_shard = used.withColumn("shard", F.pmod(F.xxhash64("term"), F.lit(shards)).cast("int"))
    in_shards = groups.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)).cast("array<int>")))
    compared = by_shard.groupBy("lang", "shard").cogroup(in_shards.groupBy("lang", "shard")).applyInArrow(
        lambda left, right: _compare(left, right, top), "lang string, source string, part string, item string, value long")
    ranked = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return (compared.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
            .withColumn("rank", F.row_number().over(ranked)).where((F.col("part") == "pair") | (F.col("rank") <= top)))


def source_wording(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the wording of all sources of the documents."""
    return source_divergence(table(spark, folder, "documents"))
