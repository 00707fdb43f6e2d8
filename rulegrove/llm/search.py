"""Ranked lexical search: the best documents for each text of a query set.

One pass splits the documents and keeps, for each, its length and how often it
holds each term of the queries.  A second pass turns tiles of documents into
dense matrices of term impacts and multiplies them with tiles of query weights.
All values are whole numbers small enough for float64 to add exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rulegrove.llm.tables import small_batches, table
from rulegrove.llm.terms import row_counts, split_terms
from rulegrove.session import materialize

SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
TOP = 10
# Queries go to the tasks in blocks of about this many bytes and rows.
BLOCK_BYTES = 1_000_000
BLOCK_QUERIES = 512
# A tile's sums stay below 2^53: 2^11 terms, impacts below 2^20, weight digits below 2^22.
TILE_TERMS = 1 << 11
DIGIT = 1 << 22
TILE_DOCUMENTS = 1024


def impacts(tf: np.ndarray, length: np.ndarray, documents: int, terms: int) -> np.ndarray:
    """What ``tf`` occurrences are worth in a document of ``length`` terms, as whole numbers up to 10^6."""
    m = 100 - 75 + (75 * length * documents) // max(terms, 1)
    return (1_000_000_000 * tf) // (1000 * tf + 8 * m)


def weight(documents: int, df: int) -> int:
    """The weight of a term that ``df`` of all documents hold."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1)))


def exact_product(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """``values @ weights`` of whole numbers, by float64 products of one digit each."""
    total = np.zeros((len(values), weights.shape[1]), np.int64)
    dense, place = values.astype(np.float64), 1
    while weights.any():
        weights, digit = np.divmod(weights, DIGIT)
        total += (dense @ digit.astype(np.float64)).astype(np.int64) * place
        place *= DIGIT
    return total


def best(query: np.ndarray, doc: np.ndarray, score: np.ndarray, top: int):
    """The ``top`` highest scores of each query, equal ones by ascending document."""
    order = np.lexsort((doc, -score, query))
    query, doc, score = query[order], doc[order], score[order]
    kept = np.arange(len(query)) - np.searchsorted(query, query) < top
    return query[kept], doc[kept], score[kept]


def _found_terms(docs: DataFrame, vocabulary: pa.Array) -> DataFrame:
    """doc_id, length, and the numbers and occurrences of the vocabulary's terms."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            rows, terms = split_terms(batch["text"], SEPARATORS)
            codes = pc.index_in(terms, value_set=vocabulary)
            known = pc.is_valid(codes)
            row, code, tf = row_counts(rows[known.to_numpy(zero_copy_only=False)], codes.filter(known))
            order = np.argsort(row, kind="stable")
            cuts = pa.array(np.searchsorted(row[order], np.arange(batch.num_rows + 1)), pa.int32())
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"], pa.array(np.bincount(rows, minlength=batch.num_rows)),
                pa.ListArray.from_arrays(cuts, pa.array(code[order], pa.int32())),
                pa.ListArray.from_arrays(cuts, pa.array(tf[order], pa.int64()))], ["doc_id", "length", "terms", "tfs"])

    return docs.mapInArrow(run, "doc_id long, length long, terms array<int>, tfs array<long>")


def _search_block(docs: DataFrame, texts: list[str | None], top: int) -> DataFrame:
    """query (its place in ``texts``), doc_id, score: the best documents, ranked by task."""
    owner, terms = split_terms(pa.array(texts, pa.string()), SEPARATORS)
    coded = terms.dictionary_encode()
    owner, term, repeats = row_counts(owner, coded.indices)
    found = materialize(_found_terms(docs, coded.dictionary), "found-terms")
    size = found.agg(F.count_if(F.col("length") > 0), F.coalesce(F.sum("length"), F.lit(0))).first()
    n_docs, n_terms = int(size[0]), int(size[1])
    df = dict(found.select(F.explode("terms").alias("term")).groupBy("term").count().collect())  # the queries' terms
    weights = np.array([weight(n_docs, df.get(t, 0)) for t in range(len(coded.dictionary))], np.int64)
    value = weights[term] * repeats if len(term) else repeats
    n_queries = len(texts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = (np.array([], np.int64),) * 3
        least = np.ones(n_queries, np.int64)
        for batch in small_batches(batches, TILE_DOCUMENTS):
            ids, length = batch["doc_id"].to_numpy(), batch["length"].to_numpy()
            row = pc.list_parent_indices(batch["terms"]).to_numpy()
            code, tf = batch["terms"].flatten().to_numpy(), batch["tfs"].flatten().to_numpy()
            impact = impacts(tf, length[row], n_docs, n_terms)
            score = np.zeros((len(ids), n_queries), np.int64)
            for first in range(0, len(weights), TILE_TERMS):
                here = (code >= first) & (code < first + TILE_TERMS)
                asked = (term >= first) & (term < first + TILE_TERMS)
                rows, place = np.unique(row[here], return_inverse=True)
                tile = np.zeros((len(rows), TILE_TERMS))
                tile[place, code[here] - first] = impact[here]
                wanted = np.zeros((TILE_TERMS, n_queries), np.int64)
                wanted[term[asked] - first, owner[asked]] = value[asked]
                score[rows] += exact_product(tile, wanted)
            bar = least
            if len(ids) > top:
                bar = np.maximum(bar, np.partition(score, len(ids) - top, axis=0)[len(ids) - top])
            doc, query = np.nonzero(score >= bar)
            kept = best(*(np.concatenate(x) for x in zip(kept, (query, ids[doc], score[doc, query]))), top)
            full = np.bincount(kept[0], minlength=n_queries) == top
            least[full] = kept[2][np.searchsorted(kept[0], np.flatnonzero(full), "right") - 1]
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in kept], ["query", "doc_id", "score"])

    return found.where("size(terms) > 0 and doc_id is not null").mapInArrow(run, "query long, doc_id long, score long")


def search(docs: DataFrame, queries: DataFrame, top: int = TOP, id_col: str = "doc_id", text_col: str = "text",
           query_col: str = "item_id", query_text_col: str = "text") -> DataFrame:
    """``query_col``, rank, doc_id, score: the ``top`` documents of each query.

    Only scores above 0 count; equal scores go to the smaller id first.  A NULL
    or empty text holds no term: such queries find nothing and such documents
    are never found.  Repeated documents and queries are ranked as rows of
    their own.  Documents without an id count in the statistics only.  Empty
    tables give an empty result.

    Documents are read once for each block of queries.  A block holds the
    queries' terms on the driver and in every task, so its size is bounded.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    asked = queries.select(F.col(query_col), F.col(query_text_col).cast("string").alias("_text"))
    size = asked.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("_text")), F.lit(0))).first()
    n_blocks = 1 + max(size[0] // BLOCK_QUERIES, size[1] // BLOCK_BYTES)
    asked = materialize(asked.withColumn("_block", F.monotonically_increasing_id() % n_blocks), "queries")
    ranked = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    results = []
    for block in range(n_blocks):
        rows = asked.where(F.col("_block") == block).collect()  # bounded by the block's size
        names = docs.sparkSession.createDataFrame(
            [(i, r[0]) for i, r in enumerate(rows)], f"query long, `{query_col}` {asked.dtypes[0][1]}")
        found = _search_block(texts, [r["_text"] for r in rows], top)
        results.append(found.withColumn("rank", F.row_number().over(ranked))
                       .where(F.col("rank") <= top).join(names, "query").select(query_col, "rank", "doc_id", "score"))
    return reduce(DataFrame.unionByName, results)


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that come closest to each benchmark item."""
    return search(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
